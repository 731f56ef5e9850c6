-- uses: corrected_days
WITH both_versions AS (
    SELECT false AS is_after, matchup_id, team_id, lineup_slot_id, points
    FROM matchup_scoring_period_player WHERE agg_type = 'daily'
    UNION ALL
    SELECT true, matchup_id, team_id, lineup_slot_id, points FROM corrected_days
),
scores AS (
    SELECT matchup_id, league_id, matchup_period_id AS week_num,
           sum(if(team_id = home_team_id AND NOT is_after, points, 0))::DOUBLE AS home_before,
           sum(if(team_id = away_team_id AND NOT is_after, points, 0))::DOUBLE AS away_before,
           sum(if(team_id = home_team_id AND is_after, points, 0))::DOUBLE AS home_after,
           sum(if(team_id = away_team_id AND is_after, points, 0))::DOUBLE AS away_after
    FROM matchup JOIN both_versions USING (matchup_id)
    WHERE home_team_id <> away_team_id AND lineup_slot_id NOT IN (16, 17) AND points IS NOT NULL
    GROUP BY ALL
)
SELECT *, ['away', 'tie', 'home'][sign(home_before - away_before) + 2] AS result_before,
       ['away', 'tie', 'home'][sign(home_after - away_after) + 2] AS result_after
FROM scores
WHERE result_before <> result_after

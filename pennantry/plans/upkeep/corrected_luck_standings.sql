-- uses: corrected_days, scheduled_team_facts, luck_standings
WITH changes AS (
    SELECT matchup_id, team_id, sum(points) AS change
    FROM (SELECT matchup_id, team_id, lineup_slot_id, points FROM corrected_days
          UNION ALL
          SELECT matchup_id, team_id, lineup_slot_id, -points
          FROM matchup_scoring_period_player WHERE agg_type = 'daily')
    WHERE lineup_slot_id NOT IN (16, 17)
    GROUP BY ALL
),
scores AS (
    SELECT league_id, week_num, team_id, points + coalesce(change, 0) AS score,
           if(team_id = home_team_id, away_team_id, home_team_id) AS opponent_team_id,
           median(score::DECIMAL(18, 3)) OVER (PARTITION BY league_id, week_num) AS middle
    FROM scheduled_team_facts JOIN team USING (team_id) LEFT JOIN changes USING (matchup_id, team_id)
    WHERE agg_type = 'weekly' AND stated_league_id = league_id
),
pairs AS (
    SELECT league_id, own.team_id, sign(own.score - other.score) AS result,
           sign(own.score - own.middle) AS median_result,
           count(*) OVER week // 2 - rank() OVER (week ORDER BY own.score NULLS LAST) AS below_half
    FROM scores own JOIN scores other USING (league_id, week_num)
    WHERE other.team_id = own.opponent_team_id
    WINDOW week AS (PARTITION BY league_id, week_num)
),
corrected AS (
    SELECT league_id, team_id,
           count(*) FILTER (result = 1) AS wins,
           count(*) FILTER (result = -1) AS losses,
           count(*) FILTER (result = 0) AS ties,
           count(*) FILTER (median_result = 1) AS luck_wins,
           count(*) FILTER (median_result = -1) AS luck_losses,
           count(*) FILTER (median_result = 0) AS luck_ties,
           sum(CASE result WHEN 1 THEN greatest(below_half + 1, 0)
                           WHEN -1 THEN least(below_half, 0) ELSE 0 END)::BIGINT AS luck_pts
    FROM pairs GROUP BY ALL
)
SELECT league_id, team_id, team_name, corrected.* EXCLUDE (league_id, team_id),
       corrected.wins - earlier.wins AS wins_change,
       corrected.luck_pts - earlier.luck_pts AS luck_change
FROM corrected JOIN luck_standings earlier USING (league_id, team_id)

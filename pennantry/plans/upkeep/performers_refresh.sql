-- uses: corrected_days, winning_corrections, current_week
WITH this_week AS (
    SELECT matchup_id, league_id, week_num
    FROM matchup JOIN current_week USING (league_id) WHERE matchup_period_id = week_num
),
totals AS (
    SELECT league_id, week_num, team_id, team_name, player_id,
           concat(first_name, ' ', last_name) AS player_name,
           if(lineup_slot_id BETWEEN 13 AND 15, 'pitcher', 'hitter') AS position,
           sum(points)::DOUBLE AS point_total
    FROM corrected_days JOIN this_week USING (matchup_id)
    JOIN team USING (team_id) JOIN player USING (player_id)
    WHERE lineup_slot_id NOT IN (16, 17)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY league_id, team_id, position
                             ORDER BY point_total DESC NULLS LAST, player_id) AS performer_rank,
       league_id IN (SELECT league_id
                     FROM winning_corrections JOIN this_week USING (matchup_id)) AS refreshed
FROM totals
QUALIFY performer_rank <= 3

-- Weekly totals of known players and teams, ranked from both ends within the team-week.
-- uses: player_days
WITH totals AS (
    SELECT league_id, week_num, team_id, team_name, player_id,
           concat(first_name, ' ', last_name) AS player_name, position, sum(points) AS point_total
    FROM player_days JOIN team USING (team_id) JOIN player USING (player_id)
    WHERE position IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY league_id, week_num, team_id, position
                          ORDER BY point_total DESC NULLS LAST, player_id) AS best_rank,
       row_number() OVER (PARTITION BY league_id, week_num, team_id
                          ORDER BY point_total NULLS LAST, player_id, position) AS worst_rank
FROM totals

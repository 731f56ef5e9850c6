-- uses: player_days
WITH numbered AS (
    SELECT *, max(week_num) OVER (PARTITION BY league_id, team_id) AS team_last_week,
           week_num - dense_rank() OVER (PARTITION BY league_id, team_id, player_id
                                         ORDER BY week_num) AS stint
    FROM player_days
)
SELECT league_id, team_id, player_id, min(week_num) AS first_week, max(week_num) AS last_week,
       count(DISTINCT scoring_period_id) AS days,
       coalesce(sum(points) FILTER (position IS NOT NULL), 0)::DOUBLE AS point_total,
       max(week_num) = max(team_last_week) AS is_current
FROM numbered
GROUP BY league_id, team_id, player_id, stint

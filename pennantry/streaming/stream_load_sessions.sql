WITH paused AS (
    SELECT *, loaded_at > lag(loaded_at) OVER (PARTITION BY league_id ORDER BY loaded_at)
                          + INTERVAL 30 MINUTES AS is_new
    FROM matchup_scoring_period_team
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY league_id ORDER BY loaded_at) AS run
    FROM paused
)
SELECT league_id, min(loaded_at) AS started_at, max(loaded_at) AS ended_at,
       count(*) AS row_count, count(*) - count(points) AS null_points,
       min(scoring_period_id) FILTER (agg_type = 'daily') AS first_day,
       max(scoring_period_id) FILTER (agg_type = 'daily') AS last_day
FROM numbered
GROUP BY league_id, run

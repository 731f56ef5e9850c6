WITH totals AS (
    SELECT matchup_id, team_id,
           count(*) FILTER (agg_type = 'weekly') AS weekly_rows,
           count(*) FILTER (agg_type = 'daily') AS daily_rows,
           coalesce(sum(points) FILTER (agg_type = 'weekly'), 0) AS weekly,
           coalesce(sum(points) FILTER (agg_type = 'daily'), 0) AS daily
    FROM matchup_scoring_period_team
    WHERE agg_type IN ('daily', 'weekly')
    GROUP BY ALL
)
SELECT matchup_id, team_id, weekly_rows, daily_rows, weekly::DOUBLE AS weekly_points,
       daily::DOUBLE AS daily_points, (weekly - daily)::DOUBLE AS difference
FROM totals
WHERE weekly <> daily OR weekly_rows <> 1

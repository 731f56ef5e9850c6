-- uses: player_days
WITH weekly AS (
    SELECT league_id, week_num, team_id, player_id, position,
           coalesce(sum(points), 0)::DECIMAL(18, 3) AS points
    FROM player_days WHERE position IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, points - median(points) OVER (PARTITION BY league_id, week_num, position) AS surplus
    FROM weekly
)
SELECT league_id, team_id, player_id, position, count(*) AS weeks,
       sum(points)::DOUBLE AS point_total, sum(surplus)::DOUBLE AS value_over_median,
       count(*) FILTER (surplus > 0) AS weeks_above
FROM compared
GROUP BY ALL

-- uses: player_days
SELECT CASE grouping(league_id, position, lineup_slot_id)
            WHEN 0 THEN 'slot' WHEN 1 THEN 'position' WHEN 3 THEN 'league' ELSE 'all' END AS level,
       league_id, position, lineup_slot_id, count(*) AS row_count,
       count(DISTINCT player_id) AS players, coalesce(sum(points), 0)::DOUBLE AS point_total,
       avg(points) AS mean_points
FROM player_days
WHERE position IS NOT NULL
GROUP BY ROLLUP (league_id, position, lineup_slot_id)
HAVING count(*) > 0

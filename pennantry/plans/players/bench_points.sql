-- uses: player_days
WITH players AS (
    SELECT league_id, week_num, team_id, player_id, lineup_slot_id = 16 AS is_benched,
           coalesce(sum(points), 0) AS points
    FROM player_days WHERE lineup_slot_id <> 17 GROUP BY ALL
)
SELECT league_id, week_num, team_id,
       sum(if(is_benched, 0, points))::DOUBLE AS started_points,
       sum(if(is_benched, points, 0))::DOUBLE AS bench_points,
       first(player_id ORDER BY points DESC, player_id) FILTER (is_benched) AS best_bench_player_id,
       (max(points) FILTER (is_benched))::DOUBLE AS best_bench_points
FROM players
GROUP BY ALL

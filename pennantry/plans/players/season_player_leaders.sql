-- uses: player_days
WITH totals AS (
    SELECT league_id, position, player_id, team_id, coalesce(sum(points), 0)::DOUBLE AS point_total,
           count(DISTINCT scoring_period_id) AS days
    FROM player_days WHERE position IS NOT NULL GROUP BY ALL
)
SELECT league_id, position,
       row_number() OVER (PARTITION BY league_id, position
                          ORDER BY point_total DESC, player_id, team_id) AS leader_rank,
       player_id, team_id, point_total, days
FROM totals
QUALIFY leader_rank <= 10

-- uses: player_days
WITH players AS (
    SELECT league_id, team_id, player_id,
           coalesce(sum(points) FILTER (position IS NOT NULL), 0) AS points,
           min(scoring_period_id) >= min(min(scoring_period_id)) OVER same_team + 7 AS is_pickup
    FROM player_days WHERE scoring_period_id IS NOT NULL
    GROUP BY league_id, team_id, player_id
    WINDOW same_team AS (PARTITION BY league_id, team_id)
)
SELECT league_id, team_id, count(*) FILTER (is_pickup) AS pickups,
       sum(if(is_pickup, 0, points))::DOUBLE AS opening_points,
       sum(if(is_pickup, points, 0))::DOUBLE AS pickup_points,
       first(player_id ORDER BY points DESC, player_id) FILTER (is_pickup) AS best_pickup_id,
       (max(points) FILTER (is_pickup))::DOUBLE AS best_pickup_points
FROM players
GROUP BY ALL

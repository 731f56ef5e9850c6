-- uses: game_sides
WITH with_par AS (
    SELECT *, median(points::DECIMAL(18, 3)) OVER (PARTITION BY league_id, week_num) AS par
    FROM game_sides
),
teams AS (
    SELECT league_id, team_id, count(*) AS games,
           sum(points)::DOUBLE AS points_for, sum(par)::DOUBLE AS par_points,
           floor((sum(points) * 10000000)::BIGINT / (sum(par) * 1000)::BIGINT)::BIGINT AS strength
    FROM with_par
    GROUP BY ALL
    HAVING count(*) >= 3 AND sum(par) > 0
)
SELECT *, rank() OVER (ORDER BY strength DESC) AS overall_rank,
       (rank() OVER (ORDER BY strength) - 1) / count(*) OVER () AS share_below
FROM teams

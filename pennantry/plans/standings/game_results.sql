-- uses: games
SELECT * REPLACE (home_points::DOUBLE AS home_points, away_points::DOUBLE AS away_points),
       CASE sign(home_points - away_points)
            WHEN 1 THEN home_team_id WHEN -1 THEN away_team_id END AS winner_team_id,
       abs(home_points - away_points)::DOUBLE AS margin
FROM games

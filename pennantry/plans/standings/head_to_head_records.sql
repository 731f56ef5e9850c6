-- uses: game_sides
SELECT league_id, team_id, opponent_team_id, count(*) AS games,
       count(*) FILTER (margin > 0) AS wins, count(*) FILTER (margin < 0) AS losses,
       count(*) FILTER (margin = 0) AS ties, sum(points)::DOUBLE AS points_for,
       sum(opponent_points)::DOUBLE AS points_against, max(week_num) AS last_week
FROM game_sides
GROUP BY ALL

-- uses: game_sides, scheduled_sides
WITH measured AS (
    SELECT *, (SELECT avg(points) FROM game_sides other
               WHERE other.league_id = own.league_id AND other.team_id = own.opponent_team_id
                 AND other.opponent_team_id <> own.team_id) AS strength
    FROM game_sides own
),
teams AS (
    SELECT league_id, team_id, count(*) AS games, avg(points) AS mean_for,
           avg(opponent_points) AS mean_against, avg(strength) AS past_strength,
           max(week_num) AS last_week
    FROM measured GROUP BY ALL
)
SELECT * EXCLUDE (last_week),
       (SELECT avg(other.mean_for)
        FROM scheduled_sides s
        JOIN teams other ON other.league_id = s.league_id AND other.team_id = s.opponent_team_id
        WHERE s.league_id = own.league_id AND s.team_id = own.team_id
          AND s.week_num > own.last_week AND s.opponent_team_id <> s.team_id) AS coming_strength
FROM teams own

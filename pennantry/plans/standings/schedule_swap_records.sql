-- uses: game_sides
WITH pairs AS (
    SELECT DISTINCT league_id, team_id, opponent_team_id AS rival_team_id FROM game_sides
),
bests AS (SELECT league_id, team_id, week_num, max(points) AS best FROM game_sides GROUP BY ALL),
actual AS (
    SELECT league_id, team_id, count(*) FILTER (margin > 0) AS actual_wins
    FROM game_sides GROUP BY ALL
),
compared AS (
    SELECT pairs.*,
           best - if(g.opponent_team_id = pairs.team_id, g.points, g.opponent_points) AS margin
    FROM pairs JOIN bests USING (league_id, team_id)
    JOIN game_sides g ON g.league_id = pairs.league_id AND g.team_id = rival_team_id
                     AND g.week_num = bests.week_num
)
SELECT league_id, team_id, rival_team_id,
       count(*) FILTER (margin > 0) AS wins, count(*) FILTER (margin < 0) AS losses,
       count(*) FILTER (margin = 0) AS ties, actual_wins
FROM compared JOIN actual USING (league_id, team_id)
GROUP BY ALL

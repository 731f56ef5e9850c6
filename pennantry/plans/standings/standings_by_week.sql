-- uses: game_sides
WITH records AS (
    SELECT league_id, weeks.week_num, team_id,
           count(*) FILTER (margin > 0) AS wins, count(*) FILTER (margin < 0) AS losses,
           count(*) FILTER (margin = 0) AS ties, sum(points)::DOUBLE AS points_for
    FROM (SELECT DISTINCT league_id, week_num FROM game_sides) weeks
    JOIN game_sides USING (league_id)
    WHERE game_sides.week_num <= weeks.week_num
    GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY league_id, week_num
                                 ORDER BY 2 * wins + "ties" DESC, points_for DESC, team_id) AS place
    FROM records
)
SELECT *,
       lag(place) OVER (PARTITION BY league_id, team_id ORDER BY week_num) - place AS places_gained
FROM placed

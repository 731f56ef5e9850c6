-- uses: team_daily_points
WITH weeks AS (
    SELECT league_id, week_num, team_id, team_name, list(point_total ORDER BY day_of_week) AS d,
           sum(point_total::DECIMAL(12, 2)) FILTER (day_of_week > 14) AS later_points
    FROM team_daily_points
    GROUP BY ALL
)
SELECT league_id, week_num, team_id, team_name,
       d[1] AS day_1, d[2] AS day_2, d[3] AS day_3, d[4] AS day_4, d[5] AS day_5,
       d[6] AS day_6, d[7] AS day_7, d[8] AS day_8, d[9] AS day_9, d[10] AS day_10,
       d[11] AS day_11, d[12] AS day_12, d[13] AS day_13, d[14] AS day_14,
       len(d) AS num_days, later_points::DOUBLE AS later_points
FROM weeks

-- uses: complete_weeks
SELECT league_id, max(week_num) AS week_num FROM complete_weeks GROUP BY league_id

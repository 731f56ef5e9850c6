-- uses: scheduled_team_facts, current_week
SELECT league_id, week_num,
       row_number() OVER (PARTITION BY league_id, team_id
                          ORDER BY scoring_period_id NULLS LAST, points NULLS LAST) AS day_of_week,
       team_id, team_name, points::DOUBLE AS point_total
FROM scheduled_team_facts JOIN current_week USING (league_id, week_num) JOIN team USING (team_id)
WHERE agg_type = 'daily'

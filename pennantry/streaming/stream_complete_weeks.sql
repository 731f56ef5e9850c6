-- uses: scheduled_team_facts
WITH first_loads AS (
    SELECT league_id, week_num, scoring_period_id, min(loaded_at) AS first_load
    FROM scheduled_team_facts WHERE scoring_period_id IS NOT NULL GROUP BY ALL
)
SELECT league_id, week_num, count(*) AS num_days,
       list(first_load ORDER BY first_load)[7] AS completed_at,
       week_num = max(week_num) OVER (PARTITION BY league_id) AS is_current
FROM first_loads
GROUP BY league_id, week_num
HAVING count(*) >= 7

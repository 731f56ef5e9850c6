-- The league-weeks with at least seven distinct days.
-- uses: scheduled_team_facts
SELECT league_id, week_num
FROM scheduled_team_facts
GROUP BY ALL
HAVING count(DISTINCT scoring_period_id) >= 7

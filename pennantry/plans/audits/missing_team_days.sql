-- uses: scheduled_team_facts, scheduled_sides
WITH present AS (
    FROM scheduled_team_facts WHERE agg_type = 'daily' AND scoring_period_id IS NOT NULL
),
league_days AS (
    SELECT league_id, week_num, scoring_period_id, count(DISTINCT team_id) AS teams_present
    FROM present GROUP BY ALL
)
SELECT DISTINCT league_id, week_num, team_id, scoring_period_id, teams_present
FROM scheduled_sides JOIN league_days USING (league_id, week_num)
ANTI JOIN present USING (league_id, week_num, team_id, scoring_period_id)

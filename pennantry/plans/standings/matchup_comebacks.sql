-- uses: scheduled_team_facts
WITH facts AS (
    FROM scheduled_team_facts
    WHERE agg_type = 'daily' AND scoring_period_id IS NOT NULL
      AND home_team_id <> away_team_id AND team_id IN (home_team_id, away_team_id)
    QUALIFY count(DISTINCT team_id) OVER (PARTITION BY matchup_id) = 2
),
course AS (
    SELECT DISTINCT matchup_id, league_id, week_num, home_team_id, away_team_id, scoring_period_id,
           sum(coalesce(if(team_id = home_team_id, points, -points), 0))
               OVER (PARTITION BY matchup_id ORDER BY scoring_period_id) AS home_lead
    FROM facts
),
judged AS (
    SELECT *, sign(arg_max(home_lead, scoring_period_id) OVER (PARTITION BY matchup_id)) AS outcome
    FROM course
),
held AS (
    SELECT *, min(outcome * home_lead)
                  OVER (PARTITION BY matchup_id ORDER BY scoring_period_id DESC) > 0 AS is_decided
    FROM judged
)
SELECT matchup_id, league_id, week_num, count(*) AS days,
       greatest(len(regexp_extract_all(
           string_agg(['A', '', 'H'][sign(home_lead) + 2], '' ORDER BY scoring_period_id), 'A+|H+'
       )) - 1, 0) AS lead_changes,
       any_value([away_team_id, NULL, home_team_id][outcome + 2]) AS winner_team_id,
       (max(greatest(-outcome * home_lead, 0)) FILTER (outcome <> 0))::DOUBLE AS deficit_overcome,
       min(scoring_period_id) FILTER (is_decided) AS decided_day
FROM held
GROUP BY ALL

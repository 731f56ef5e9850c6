-- uses: scheduled_team_facts
WITH centred AS (
    SELECT *, median(points::DECIMAL(18, 4)) OVER (PARTITION BY league_id) AS middle
    FROM scheduled_team_facts WHERE agg_type = 'daily' AND points IS NOT NULL
),
spread AS (
    SELECT *, median(abs(points - middle)) OVER (PARTITION BY league_id) AS deviation FROM centred
)
SELECT league_id, matchup_id, team_id, scoring_period_id, points::DOUBLE AS points,
       middle::DOUBLE AS league_median, deviation::DOUBLE AS league_mad
FROM spread
WHERE deviation > 0 AND abs(points - middle) > 6 * deviation

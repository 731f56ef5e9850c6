-- uses: scheduled_team_facts
WITH team_days AS (
    SELECT league_id, team_id, scoring_period_id, coalesce(sum(points), 0) AS points
    FROM scheduled_team_facts WHERE agg_type = 'daily' AND scoring_period_id IS NOT NULL
    GROUP BY ALL
),
history AS (
    SELECT league_id, team_id, today.scoring_period_id, earlier.points,
           today.scoring_period_id - earlier.scoring_period_id AS age
    FROM team_days today JOIN team_days earlier USING (league_id, team_id)
    WHERE age >= 0
)
SELECT league_id, team_id, scoring_period_id,
       (sum(points) FILTER (age = 0))::DOUBLE AS day_points,
       (sum(points) FILTER (age < 7))::DOUBLE AS last_7_points,
       count(*) FILTER (age < 7) AS last_7_days,
       (sum(points) FILTER (age BETWEEN 7 AND 13))::DOUBLE AS prior_7_points,
       sum(points)::DOUBLE AS season_points
FROM history
GROUP BY ALL

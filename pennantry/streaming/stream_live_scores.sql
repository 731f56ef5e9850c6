-- uses: scheduled_team_facts
WITH latest AS (
    FROM scheduled_team_facts
    WHERE agg_type = 'daily' AND scoring_period_id IS NOT NULL
      AND team_id IN (home_team_id, away_team_id)
    QUALIFY row_number() OVER (PARTITION BY matchup_id, team_id, scoring_period_id
                               ORDER BY loaded_at DESC, points DESC NULLS LAST) = 1
)
SELECT matchup_id, league_id, week_num,
       coalesce(sum(points) FILTER (team_id = home_team_id), 0)::DOUBLE AS home_points,
       coalesce(sum(points) FILTER (team_id = away_team_id), 0)::DOUBLE AS away_points,
       ['away', 'level', 'home'][sign(home_points - away_points) + 2] AS leader,
       max(scoring_period_id) AS last_day, max(loaded_at) AS updated_at
FROM latest
GROUP BY matchup_id, league_id, week_num

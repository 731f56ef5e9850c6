SELECT * REPLACE (points::DOUBLE AS points), count(*) OVER same_key AS versions
FROM matchup_scoring_period_team
WINDOW same_key AS (PARTITION BY matchup_id, team_id, scoring_period_id, agg_type)
QUALIFY row_number() OVER (same_key ORDER BY loaded_at DESC, points DESC NULLS LAST,
                           league_id DESC) = 1

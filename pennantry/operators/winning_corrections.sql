-- Per player-day, the valid correction that was issued last.
SELECT *, 'daily' AS agg_type
FROM score_correction
WHERE change_type IN ('upsert', 'delete') AND scoring_period_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY matchup_id, team_id, player_id, scoring_period_id
                           ORDER BY issued_at DESC, correction_id DESC) = 1

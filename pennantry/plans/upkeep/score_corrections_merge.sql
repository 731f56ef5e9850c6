-- uses: winning_corrections, corrected_days
WITH present AS (
    SELECT DISTINCT matchup_id, team_id, player_id, scoring_period_id, agg_type, true AS was_there
    FROM matchup_scoring_period_player
),
changes AS (
    SELECT matchup_id, team_id,
           count(*) FILTER (change_type = 'upsert' AND was_there IS NULL) AS inserted,
           count(*) FILTER (change_type = 'upsert' AND was_there) AS updated,
           count(*) FILTER (change_type = 'delete' AND was_there) AS deleted
    FROM winning_corrections
    LEFT JOIN present USING (matchup_id, team_id, player_id, scoring_period_id, agg_type)
    GROUP BY ALL
),
afterwards AS (
    SELECT matchup_id, team_id, count(*) AS row_count,
           sum(points) FILTER (lineup_slot_id NOT IN (16, 17)) AS point_total
    FROM corrected_days
    GROUP BY ALL
)
SELECT matchup_id, team_id, coalesce(inserted, 0) AS inserted, coalesce(updated, 0) AS updated,
       coalesce(deleted, 0) AS deleted, coalesce(row_count, 0) AS row_count,
       coalesce(point_total, 0)::DOUBLE AS point_total
FROM changes FULL JOIN afterwards USING (matchup_id, team_id)

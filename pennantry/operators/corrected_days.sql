-- The daily player facts after the corrections.
-- uses: winning_corrections
SELECT matchup_id, team_id, player_id, lineup_slot_id, points
FROM matchup_scoring_period_player
ANTI JOIN winning_corrections USING (matchup_id, team_id, player_id, scoring_period_id)
WHERE agg_type = 'daily'
UNION ALL
SELECT matchup_id, team_id, player_id, lineup_slot_id, points
FROM winning_corrections WHERE change_type = 'upsert'

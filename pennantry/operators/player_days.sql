-- The daily player facts of known matchups. Position is null in slots that don't score.
SELECT m.league_id, m.matchup_period_id AS week_num, f.* EXCLUDE (league_id),
       CASE WHEN lineup_slot_id BETWEEN 13 AND 15 THEN 'pitcher'
            WHEN lineup_slot_id NOT IN (16, 17) THEN 'hitter' END AS position
FROM matchup_scoring_period_player f JOIN matchup m USING (matchup_id)
WHERE agg_type = 'daily'

-- uses: player_facts_compaction
WITH used AS (
    SELECT m.league_id, matchup_id, team_id, player_id, scoring_period_id, points,
           count(points) OVER peers AS peer_count,
           median(points::DECIMAL(18, 3)) OVER peers AS exact_par
    FROM player_facts_compaction JOIN matchup m USING (matchup_id)
    WHERE agg_type = 'daily' AND scoring_period_id IS NOT NULL AND lineup_slot_id NOT IN (16, 17)
    WINDOW peers AS (PARTITION BY player_id, scoring_period_id)
),
scales AS (
    SELECT league_id, sum(abs(points)::DECIMAL(18, 2)) / nullif(sum(abs(exact_par)), 0) AS scale
    FROM used WHERE points IS NOT NULL GROUP BY league_id
)
SELECT league_id, matchup_id, team_id, player_id, scoring_period_id, peer_count,
       exact_par::DOUBLE AS par, scale, par * scale AS estimate
FROM used LEFT JOIN scales USING (league_id)
WHERE points IS NULL

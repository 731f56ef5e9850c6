SELECT correction_id, c.matchup_id, c.team_id, c.player_id, c.scoring_period_id, change_type,
       f.loaded_at IS NOT NULL AS matched, f.points::DOUBLE AS old_points,
       if(change_type = 'upsert', c.points, NULL)::DOUBLE AS new_points
FROM score_correction c
LEFT JOIN matchup_scoring_period_player f
    ON f.matchup_id = c.matchup_id AND f.team_id = c.team_id AND f.player_id = c.player_id
   AND f.scoring_period_id = c.scoring_period_id AND f.agg_type = 'daily'
   AND f.loaded_at BETWEEN issued_at - INTERVAL 168 HOURS AND issued_at
WHERE change_type IN ('upsert', 'delete') AND c.scoring_period_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY correction_id
                           ORDER BY f.loaded_at DESC, f.points DESC NULLS LAST) = 1

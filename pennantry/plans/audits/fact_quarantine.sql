WITH facts AS (
    SELECT 'player' AS source, * FROM matchup_scoring_period_player
    UNION ALL BY NAME
    SELECT 'team' AS source, * FROM matchup_scoring_period_team
)
SELECT source,
       CASE WHEN m.matchup_id IS NULL THEN 'unknown_matchup'
            WHEN m.league_id <> f.league_id THEN 'wrong_league'
            WHEN t.team_id IS NULL THEN 'unknown_team'
            WHEN f.team_id IS DISTINCT FROM home_team_id
             AND f.team_id IS DISTINCT FROM away_team_id THEN 'team_not_in_matchup'
            WHEN source = 'player' AND p.player_id IS NULL THEN 'unknown_player'
            WHEN agg_type NOT IN ('daily', 'weekly') THEN 'bad_agg_type'
            WHEN agg_type = 'daily' AND scoring_period_id IS NULL THEN 'missing_day'
            WHEN source = 'player' AND lineup_slot_id IS NULL THEN 'missing_slot'
            WHEN points IS NULL
             AND coalesce(lineup_slot_id, 0) NOT IN (16, 17) THEN 'missing_points'
       END AS reason,
       f.league_id, f.matchup_id, f.team_id, f.player_id, scoring_period_id, agg_type,
       points::DOUBLE AS points
FROM facts f
LEFT JOIN matchup m ON m.matchup_id = f.matchup_id
LEFT JOIN team t ON t.team_id = f.team_id
LEFT JOIN player p ON p.player_id = f.player_id
WHERE reason IS NOT NULL

-- With the cut-off at 5 June 2025.
WITH entries AS (
    SELECT 'matchup_scoring_period_team' AS table_name, matchup_id, team_id, points, loaded_at
    FROM matchup_scoring_period_team
    UNION ALL
    SELECT 'matchup_scoring_period_player', matchup_id, team_id, points, loaded_at
    FROM matchup_scoring_period_player
    UNION ALL
    SELECT 'score_correction', matchup_id, team_id, points, NULL FROM score_correction
),
owned AS (
    SELECT table_name, league_id, [team_id] AS team_ids, points, loaded_at
    FROM entries LEFT JOIN matchup USING (matchup_id)
    UNION ALL
    SELECT 'matchup', league_id, [home_team_id, away_team_id], NULL, NULL FROM matchup
    UNION ALL
    SELECT 'league', league_id, [], NULL, NULL FROM league
),
retired AS (
    SELECT league_id FROM league WHERE is_active IS DISTINCT FROM 1
    EXCEPT
    SELECT league_id FROM owned WHERE loaded_at >= '2025-06-05'
),
placed AS (SELECT if(league_id IN (FROM retired), 'archive', 'live') AS store, * FROM owned)
SELECT store, table_name, league_id, count(*) AS row_count, sum(points)::DOUBLE AS point_sum
FROM placed GROUP BY ALL
UNION ALL
SELECT coalesce(store, 'live'), 'team', NULL, count(*), NULL
FROM team LEFT JOIN (SELECT DISTINCT store, unnest(team_ids) AS team_id FROM placed) USING (team_id)
GROUP BY 1

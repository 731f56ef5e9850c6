-- Three loads into an empty store: up to 2 June 2025, up to 3 June, and all the rest.
WITH facts AS (
    SELECT *, CASE WHEN loaded_at < '2025-06-02' THEN 1 WHEN loaded_at < '2025-06-03' THEN 2
                   ELSE 3 END::BIGINT AS load_no
    FROM (SELECT 'team' AS source, * FROM matchup_scoring_period_team
          UNION ALL BY NAME
          SELECT 'player' AS source, * FROM matchup_scoring_period_player)
),
marked AS (
    SELECT load_no, source, matchup_id,
           load_no > min(load_no) OVER (PARTITION BY source, matchup_id, team_id, player_id,
                                                     scoring_period_id, agg_type) AS is_reloaded
    FROM facts
)
SELECT load_no, source, league_id, matchup_period_id AS week_num, count(*) AS added_rows,
       count(*) FILTER (is_reloaded) AS reloaded_rows,
       (sum(count(*)) OVER (PARTITION BY source, league_id, matchup_period_id ORDER BY load_no)
        )::BIGINT AS stored_rows
FROM marked LEFT JOIN matchup USING (matchup_id)
GROUP BY load_no, source, league_id, matchup_period_id

WITH held AS (
    SELECT (scoring_period_id - 1) // 7 + 1 AS period, player_id, team_id, lineup_slot_id
    FROM matchup_scoring_period_player WHERE agg_type = 'daily' AND scoring_period_id >= 1
),
periods AS (SELECT period, count(DISTINCT team_id) AS teams FROM held GROUP BY period),
players AS (
    SELECT period, player_id, count(DISTINCT team_id) AS teams_holding,
           count(DISTINCT team_id) FILTER (lineup_slot_id NOT IN (16, 17)) AS teams_starting
    FROM held GROUP BY ALL
)
SELECT own.*, own.teams_holding / teams AS held_share,
       if(own.period > 1, own.teams_holding - coalesce(earlier.teams_holding, 0), NULL)
           AS holding_change
FROM players own JOIN periods USING (period)
LEFT JOIN players earlier ON earlier.player_id = own.player_id AND earlier.period = own.period - 1

WITH teams AS (
    SELECT matchup_id, team_id, scoring_period_id, sum(points) AS points
    FROM matchup_scoring_period_team WHERE agg_type = 'daily' GROUP BY ALL
),
players AS (
    SELECT matchup_id, team_id, scoring_period_id, sum(points) AS points
    FROM matchup_scoring_period_player
    WHERE agg_type = 'daily' AND lineup_slot_id NOT IN (16, 17) GROUP BY ALL
)
SELECT matchup_id, team_id, scoring_period_id,
       teams.points::DOUBLE AS team_points, players.points::DOUBLE AS player_points,
       (coalesce(teams.points, 0) - coalesce(players.points, 0))::DOUBLE AS difference
FROM teams FULL JOIN players USING (matchup_id, team_id, scoring_period_id)
WHERE difference <> 0 AND scoring_period_id IS NOT NULL

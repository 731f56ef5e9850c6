-- Matchups of two different teams that both have a weekly score; the last loaded one counts.
WITH scores AS (
    SELECT matchup_id, team_id, first(points ORDER BY loaded_at DESC, points DESC) AS points
    FROM matchup_scoring_period_team
    WHERE agg_type = 'weekly' AND points IS NOT NULL
    GROUP BY ALL
)
SELECT m.matchup_id, league_id, matchup_period_id AS week_num, home_team_id, away_team_id,
       home.points AS home_points, away.points AS away_points
FROM matchup m
JOIN scores home ON home.matchup_id = m.matchup_id AND home.team_id = home_team_id
JOIN scores away ON away.matchup_id = m.matchup_id AND away.team_id = away_team_id
WHERE home_team_id <> away_team_id

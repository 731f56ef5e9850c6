-- Each game from the side of each team.
-- uses: games
SELECT matchup_id, league_id, week_num, home_team_id AS team_id, away_team_id AS opponent_team_id,
       home_points AS points, away_points AS opponent_points, home_points - away_points AS margin
FROM games
UNION ALL
SELECT matchup_id, league_id, week_num, away_team_id, home_team_id,
       away_points, home_points, away_points - home_points
FROM games

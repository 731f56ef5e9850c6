-- One row per matchup and team in it.
SELECT matchup_id, league_id, matchup_period_id AS week_num,
       home_team_id AS team_id, away_team_id AS opponent_team_id
FROM matchup WHERE home_team_id IS NOT NULL
UNION
SELECT matchup_id, league_id, matchup_period_id, away_team_id, home_team_id
FROM matchup WHERE away_team_id IS NOT NULL

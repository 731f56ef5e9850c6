-- uses: current_week
SELECT league_id, week_num, matchup_id,
       home_team_id, home.team_name AS home_team_name,
       away_team_id, away.team_name AS away_team_name
FROM current_week JOIN matchup USING (league_id)
JOIN team home ON home.team_id = home_team_id
JOIN team away ON away.team_id = away_team_id
WHERE matchup_period_id = week_num

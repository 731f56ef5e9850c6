-- The team facts of known matchups, in their matchup's league and week.
SELECT m.league_id, m.matchup_period_id AS week_num, m.home_team_id, m.away_team_id,
       f.league_id AS stated_league_id, f.* EXCLUDE (league_id)
FROM matchup_scoring_period_team f JOIN matchup m USING (matchup_id)

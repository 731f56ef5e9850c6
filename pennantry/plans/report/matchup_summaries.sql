-- uses: matchups, team_scoring, performer_lines
WITH sides AS (
    SELECT league_id, week_num, matchup_id, concat(home_team_name, ' vs ', away_team_name) AS title,
           unnest(['home', 'away']) AS side, unnest([home_team_id, away_team_id]) AS team_id,
           unnest([home_team_name, away_team_name]) AS team_name
    FROM matchups
)
SELECT sides.*, team_scoring.* EXCLUDE (league_id, week_num, team_id, team_name),
       top_hitters, top_pitchers, worst
FROM sides
LEFT JOIN team_scoring USING (league_id, team_id)
LEFT JOIN performer_lines USING (league_id, team_id)

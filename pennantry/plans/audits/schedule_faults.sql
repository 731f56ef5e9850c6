-- uses: scheduled_sides
SELECT matchup_id,
       CASE WHEN home_team_id IS NULL THEN 'unset'
            WHEN away_team_id IS NULL THEN 'bye'
            WHEN home_team_id = away_team_id THEN 'self_match' END AS fault,
       league_id, matchup_period_id AS week_num
FROM matchup WHERE fault IS NOT NULL
UNION
SELECT matchup_id, 'unknown_team', league_id, week_num
FROM scheduled_sides ANTI JOIN team USING (team_id)
UNION
SELECT own.matchup_id, 'double_booked', league_id, week_num
FROM scheduled_sides own JOIN scheduled_sides other USING (league_id, week_num, team_id)
WHERE own.matchup_id <> other.matchup_id

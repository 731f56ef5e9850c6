-- Every weekly score with its opponent and the exact median of its league-week.
-- uses: scheduled_team_facts
WITH scores AS (
    SELECT league_id, week_num, team_id, team_name, points,
           if(team_id = home_team_id, away_team_id, home_team_id) AS opponent_team_id
    FROM scheduled_team_facts JOIN team USING (team_id)
    WHERE agg_type = 'weekly' AND stated_league_id = league_id
),
middles AS (
    SELECT league_id, week_num, median(points::DECIMAL(18, 3)) AS median_points
    FROM scores GROUP BY ALL
)
SELECT * FROM scores JOIN middles USING (league_id, week_num)

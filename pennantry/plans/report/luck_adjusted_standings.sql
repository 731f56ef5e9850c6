-- uses: luck_standings
WITH placed AS (
    SELECT league_id, team_id, team_name,
           row_number() OVER (league ORDER BY 2 * wins + "ties" DESC, team_id) AS actual_place,
           row_number() OVER (league ORDER BY 2 * luck_wins + luck_ties DESC, team_id)
               AS adjusted_place
    FROM luck_standings
    WINDOW league AS (PARTITION BY league_id)
)
SELECT *, if(actual_place <= 4, if(adjusted_place <= 4, 'in', 'lucky'),
             if(adjusted_place <= 4, 'robbed', 'out')) AS verdict
FROM placed

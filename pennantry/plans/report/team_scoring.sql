-- uses: daily_pivot, team_totals, position_totals
SELECT daily_pivot.*, team_totals.point_total AS total,
       hitters.point_total AS offense, pitchers.point_total AS pitching
FROM daily_pivot
JOIN team_totals USING (league_id, team_id)
JOIN position_totals hitters USING (league_id, team_id)
JOIN position_totals pitchers USING (league_id, team_id)
WHERE hitters.position = 'hitter' AND pitchers.position = 'pitcher'

-- uses: luck_standings
SELECT league_id, team_id,
       row_number() OVER (PARTITION BY league_id ORDER BY wins DESC, team_id) AS chart_order,
       team_name, concat_ws('-', wins, losses, "ties") AS actual_record,
       concat_ws('-', luck_wins, luck_losses, luck_ties) AS adjusted_record, luck_pts
FROM luck_standings

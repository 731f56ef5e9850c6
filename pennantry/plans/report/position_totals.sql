-- uses: ranked_totals, current_week
SELECT league_id, week_num, team_id, position, coalesce(sum(point_total), 0)::DOUBLE AS point_total
FROM ranked_totals SEMI JOIN current_week USING (league_id, week_num)
GROUP BY ALL

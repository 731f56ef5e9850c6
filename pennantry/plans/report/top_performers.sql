-- uses: ranked_totals, current_week
SELECT * EXCLUDE (best_rank, worst_rank) REPLACE (point_total::DOUBLE AS point_total),
       best_rank AS performer_rank
FROM ranked_totals SEMI JOIN current_week USING (league_id, week_num)
WHERE best_rank <= 3

-- uses: ranked_totals
SELECT * EXCLUDE (best_rank, worst_rank) REPLACE (point_total::DOUBLE AS point_total)
FROM ranked_totals
WHERE week_num = 3

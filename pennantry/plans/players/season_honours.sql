-- uses: ranked_totals
SELECT player_id, player_name, count(*) AS entries,
       count(*) FILTER (best_rank = 1) AS times_first,
       count(*) FILTER (best_rank <= 3) AS times_top_three,
       count(*) FILTER (worst_rank = 1) AS times_worst
FROM ranked_totals
GROUP BY ALL

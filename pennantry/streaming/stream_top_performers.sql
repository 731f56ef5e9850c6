-- uses: ranked_totals
SELECT league_id, week_num, team_id, position, best_rank AS performer_rank, player_id,
       point_total::DOUBLE AS point_total
FROM ranked_totals
WHERE best_rank <= 3

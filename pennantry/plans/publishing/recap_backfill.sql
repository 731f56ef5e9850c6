-- uses: ranked_totals, complete_weeks, score_pairs
WITH figures AS (
    SELECT league_id, week_num, team_id, coalesce(sum(point_total), 0)::DOUBLE AS total,
           arg_min(player_id, best_rank) FILTER (position = 'hitter') AS top_hitter_id,
           arg_min(player_id, best_rank) FILTER (position = 'pitcher') AS top_pitcher_id,
           arg_min(player_id, worst_rank) AS worst_player_id
    FROM ranked_totals SEMI JOIN complete_weeks USING (league_id, week_num)
    GROUP BY ALL
)
SELECT f.*,
       concat_ws('-', count(*) FILTER (result = 1), count(*) FILTER (result = -1),
                 count(*) FILTER (result = 0)) AS actual_record,
       coalesce(sum(luck), 0)::BIGINT AS luck_pts
FROM figures f
LEFT JOIN score_pairs p
    ON p.league_id = f.league_id AND p.team_id = f.team_id AND p.week_num <= f.week_num
GROUP BY ALL

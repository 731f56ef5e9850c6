-- uses: ranked_totals, current_week
WITH entries AS (
    SELECT *, concat(player_name.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;'),
                     ' (', point_total, ' pts)') AS entry
    FROM ranked_totals SEMI JOIN current_week USING (league_id, week_num)
)
SELECT league_id, week_num, team_id,
       string_agg(entry, '<br>' ORDER BY best_rank)
           FILTER (position = 'hitter' AND best_rank <= 3) AS top_hitters,
       string_agg(entry, '<br>' ORDER BY best_rank)
           FILTER (position = 'pitcher' AND best_rank <= 3) AS top_pitchers,
       arg_min(entry, worst_rank) AS worst
FROM entries
GROUP BY ALL

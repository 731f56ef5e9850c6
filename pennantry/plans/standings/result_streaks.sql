-- uses: game_sides
WITH seasons AS (
    SELECT league_id, team_id,
           string_agg(['L', 'T', 'W'][sign(margin) + 2], '' ORDER BY week_num, matchup_id)
               AS results
    FROM game_sides GROUP BY ALL
)
SELECT league_id, team_id,
       coalesce(length(list_max(regexp_extract_all(results, 'W+'))), 0) AS longest_win_streak,
       coalesce(length(list_max(regexp_extract_all(results, 'L+'))), 0) AS longest_loss_streak,
       results[-1] AS current_result,
       length(results) - length(rtrim(results, results[-1])) AS current_length
FROM seasons

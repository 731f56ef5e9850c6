-- uses: score_pairs
SELECT league_id, team_id, team_name,
       count(*) FILTER (result = 1) AS wins,
       count(*) FILTER (result = -1) AS losses,
       count(*) FILTER (result = 0) AS ties,
       count(*) FILTER (median_result = 1) AS luck_wins,
       count(*) FILTER (median_result = -1) AS luck_losses,
       count(*) FILTER (median_result = 0) AS luck_ties,
       sum(luck)::BIGINT AS luck_pts
FROM score_pairs
GROUP BY ALL

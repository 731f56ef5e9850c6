-- uses: score_pairs
SELECT league_id, week_num, team_id, sum(luck)::BIGINT AS luck_pts,
       (sum(sum(luck)) OVER so_far)::BIGINT AS running_luck
FROM score_pairs
GROUP BY league_id, week_num, team_id
WINDOW so_far AS (PARTITION BY league_id, team_id ORDER BY week_num)

-- uses: score_pairs
SELECT league_id, week_num, team_id, team_name, week_rank, num_teams,
       if(result = 1, 1, 0)::BIGINT AS wins,
       if(result = -1, 1, 0)::BIGINT AS losses,
       if(result = 0, 1, 0)::BIGINT AS ties,
       if(median_result = 1, 1, 0)::BIGINT AS luck_wins,
       if(median_result = -1, 1, 0)::BIGINT AS luck_losses,
       if(median_result = 0, 1, 0)::BIGINT AS luck_ties
FROM score_pairs

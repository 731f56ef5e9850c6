-- uses: weekly_scores
SELECT league_id, week_num, team_id, team_name, points::DOUBLE AS points,
       median_points::DOUBLE AS median_points,
       (points - median_points)::DOUBLE AS distance_from_median, opponent_team_id
FROM weekly_scores

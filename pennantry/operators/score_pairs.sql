-- Every score paired with every score of its opponent. A result is 1, -1, 0 or null.
-- uses: weekly_scores
WITH pairs AS (
    SELECT own.league_id, own.week_num, own.team_id, own.team_name, own.points,
           sign(own.points - other.points) AS result,
           sign(own.points - own.median_points) AS median_result
    FROM weekly_scores own JOIN weekly_scores other USING (league_id, week_num)
    WHERE other.team_id = own.opponent_team_id
),
ranked AS (
    SELECT *, rank() OVER (week ORDER BY points NULLS LAST) AS week_rank,
           count(*) OVER week AS num_teams
    FROM pairs
    WINDOW week AS (PARTITION BY league_id, week_num)
)
SELECT *, CASE result WHEN 1 THEN greatest(num_teams // 2 + 1 - week_rank, 0)
                      WHEN -1 THEN least(num_teams // 2 - week_rank, 0)
                      ELSE 0 END AS luck
FROM ranked

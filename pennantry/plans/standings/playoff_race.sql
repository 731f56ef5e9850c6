-- uses: scheduled_sides, game_sides, current_week
WITH race AS (
    SELECT s.league_id, s.team_id,
           coalesce(sum(sign(margin) + 1) FILTER (s.week_num <= c.week_num), 0)::BIGINT
               AS table_points,
           count(*) FILTER (s.week_num > c.week_num AND s.opponent_team_id <> s.team_id)
               AS remaining
    FROM scheduled_sides s JOIN current_week c USING (league_id)
    LEFT JOIN game_sides USING (matchup_id, team_id)
    GROUP BY ALL
),
bounded AS (SELECT *, table_points + 2 * remaining AS best_case FROM race)
SELECT own.*,
       CASE WHEN count(*) FILTER (other.best_case >= own.table_points) < 4 THEN 'clinched'
            WHEN count(*) FILTER (other.table_points > own.best_case) >= 4 THEN 'eliminated'
            ELSE 'open' END AS status
FROM bounded own
LEFT JOIN bounded other ON other.league_id = own.league_id AND other.team_id <> own.team_id
GROUP BY ALL

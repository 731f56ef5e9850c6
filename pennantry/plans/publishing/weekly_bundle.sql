-- uses: current_week, luck_chart, top_performers, worst_performers, team_scoring
WITH stored AS (
    SELECT 'current_week' AS dataset, league_id, week_num::DECIMAL(18, 2) AS value FROM current_week
    UNION ALL
    SELECT 'luck_chart', league_id, luck_pts::DECIMAL(18, 2) FROM luck_chart
    UNION ALL
    SELECT 'top_performers', league_id, point_total::DECIMAL(18, 2) FROM top_performers
    UNION ALL
    SELECT 'worst_performers', league_id, point_total::DECIMAL(18, 2) FROM worst_performers
    UNION ALL
    SELECT 'team_scoring', league_id, total::DECIMAL(18, 2) FROM team_scoring
)
SELECT dataset, league_id, count(*) AS row_count, coalesce(sum(value), 0)::DOUBLE AS value_sum
FROM stored
GROUP BY ALL

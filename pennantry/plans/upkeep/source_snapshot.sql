WITH cells AS (
    SELECT 'team' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM team)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'player', * FROM (SELECT COLUMNS(*)::VARCHAR FROM player)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'matchup', * FROM (SELECT COLUMNS(*)::VARCHAR FROM matchup)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'matchup_scoring_period_team', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM matchup_scoring_period_team)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'matchup_scoring_period_player', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM matchup_scoring_period_player)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'email_list', * FROM (SELECT COLUMNS(*)::VARCHAR FROM email_list)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count
FROM cells
GROUP BY ALL

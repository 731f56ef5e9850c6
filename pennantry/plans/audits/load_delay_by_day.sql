WITH delays AS (
    SELECT scoring_period_id,
           floor((epoch_us(loaded_at) - epoch_us(TIMESTAMP '2025-03-27')) / 1e6)::BIGINT
               - scoring_period_id * 86400::BIGINT AS delay
    FROM matchup_scoring_period_player
    WHERE agg_type = 'daily' AND scoring_period_id IS NOT NULL
),
sorted AS (
    SELECT scoring_period_id, count(*) AS row_count, count(*) FILTER (delay > 86400) AS late_rows,
           list(delay ORDER BY delay) AS ascending
    FROM delays GROUP BY ALL
)
SELECT scoring_period_id, row_count, late_rows, ascending[(row_count + 1) // 2] AS median_delay,
       ascending[(99 * row_count + 99) // 100] AS p99_delay, ascending[row_count] AS max_delay
FROM sorted

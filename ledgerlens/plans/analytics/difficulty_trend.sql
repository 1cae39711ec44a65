SELECT *,
    lag(period) OVER by_period AS previous_period,
    100 * (difficulty - lag(difficulty) OVER by_period)::DOUBLE / lag(difficulty) OVER by_period AS change_percent
FROM (
    SELECT floor(block_height / 2016)::BIGINT AS period, count(DISTINCT block_height) AS heights,
        max(difficulty) AS difficulty
    FROM bitcoin_blocks
    WHERE difficulty >= 1
    GROUP BY 1
)
WINDOW by_period AS (ORDER BY period)

SELECT *,
    sum(transactions) OVER (PARTITION BY chain ORDER BY hour RANGE INTERVAL 23 HOUR PRECEDING) / 24 AS moving_avg
FROM (
    SELECT chain, date_trunc('hour', timestamp) AS hour, count(*) AS transactions
    FROM {{all_transactions}}
    WHERE timestamp IS NOT NULL
    GROUP BY ALL
)

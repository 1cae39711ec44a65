SELECT *, gas_used / nullif(gas_limit, 0) AS utilization
FROM (
    SELECT date_trunc('hour', timestamp) AS hour, count(*) AS blocks, sum(gas_used)::BIGINT AS gas_used,
        sum(gas_limit)::BIGINT AS gas_limit
    FROM ethereum_blocks
    GROUP BY 1
)

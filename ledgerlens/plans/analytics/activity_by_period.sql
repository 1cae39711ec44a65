SELECT chain, grain, date_trunc(grain, timestamp) AS period_start, count(*) AS transactions,
    row_number() OVER (PARTITION BY chain, grain ORDER BY count(*) DESC, period_start)::INT AS peak_rank
FROM (SELECT chain, timestamp, unnest(['minute', 'hour', 'day', 'week']) AS grain FROM {{all_transactions}})
WHERE timestamp IS NOT NULL
GROUP BY 1, 2, 3

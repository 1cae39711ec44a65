WITH daily AS (
    SELECT table_name, collected_at::DATE - DATE '1970-01-01' AS day, count(*) AS added
    FROM (
        SELECT chain || '_blocks' AS table_name, collected_at FROM {{all_blocks}}
        UNION ALL SELECT chain || '_transactions', collected_at FROM {{all_transactions}}
    )
    GROUP BY ALL
),
growth AS (
    SELECT table_name, day, sum(added) OVER (PARTITION BY table_name ORDER BY day) AS rows_so_far
    FROM (SELECT table_name, unnest(generate_series(min(day), max(day))) AS day FROM daily GROUP BY table_name)
    LEFT JOIN daily USING (table_name, day)
)
SELECT table_name, count(*) AS days, max(rows_so_far)::BIGINT AS current_rows,
    if(count(*) > 1, regr_slope(rows_so_far, day), NULL) AS rows_per_day,
    current_rows + 365 * rows_per_day AS projected_rows
FROM growth
GROUP BY table_name

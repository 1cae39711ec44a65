SELECT *, round(10000 * passed / nullif(total, 0)) / 100 AS pass_rate,
    round(10000 * failed / nullif(total, 0)) / 100 AS fail_rate
FROM (
    SELECT chain AS source, record_type,
        count(quality_level) AS total,
        count(*) FILTER (quality_level = 'high') AS passed,
        count(*) FILTER (quality_level = 'medium') AS with_warnings,
        count(*) FILTER (NOT is_valid) AS failed
    FROM (
        VALUES ('bitcoin', 'block'), ('bitcoin', 'transaction'), ('solana', 'block'), ('solana', 'transaction')
    ) AS graded_tables (chain, record_type)
    LEFT JOIN {{graded_records}} USING (chain, record_type)
    GROUP BY chain, record_type
)

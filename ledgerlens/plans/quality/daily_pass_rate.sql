SELECT timestamp::DATE AS day, chain AS source,
    count(*) FILTER (is_valid) AS passed,
    count(*) FILTER (NOT is_valid) AS failed,
    100 * count(*) FILTER (is_valid) / count(*) AS pass_rate_percent
FROM {{graded_records}}
GROUP BY 1, 2

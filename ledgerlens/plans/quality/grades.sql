-- The grade that follows from the issues and warnings of each row in checked.
SELECT *,
    len(issues) = 0 AS is_valid,
    CASE
        WHEN len(issues) > 2 THEN 'invalid'
        WHEN len(issues) > 0 THEN 'low'
        WHEN len(warnings) > 0 THEN 'medium'
        ELSE 'high'
    END AS quality_level,
    greatest(0, 100 - 20 * len(issues) - 5 * len(warnings)) / 100 AS quality_score
FROM checked

SELECT source, record_type, quality_level, count(*) AS occurrences,
    round(10 * sum(round(quality_score * 100)) / count(*)) / 1000 AS avg_quality_score
FROM data_quality
GROUP BY ALL

SELECT source, rule, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, source, rule)::INT AS rule_rank
FROM (
    SELECT source, split_part(unnest(string_split(issues, '; ')), ':', 1) AS rule
    FROM data_quality
    WHERE issue_count > 0
)
WHERE rule != ''
GROUP BY source, rule

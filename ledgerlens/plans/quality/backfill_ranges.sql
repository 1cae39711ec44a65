SELECT *, to_position - from_position + 1 AS positions
FROM (
    SELECT chain,
        lag(position) OVER (PARTITION BY chain ORDER BY position) + 1 AS from_position,
        coalesce(max(parent_position) FILTER (parent_position < position), position - 1) AS to_position
    FROM {{all_blocks}}
    GROUP BY chain, position
)
WHERE to_position >= from_position

WITH positions AS (
    SELECT chain, position, epoch(min(timestamp)) AS second,
        max(parent_position) FILTER (parent_position < position) AS parent_position
    FROM {{all_blocks}}
    GROUP BY chain, position
),
intervals AS (
    SELECT child.chain, child.second - parent.second AS seconds
    FROM positions AS child
    JOIN positions AS parent ON parent.chain = child.chain AND parent.position = child.parent_position
)
SELECT *, row_number() OVER (ORDER BY variation, chain)::INT AS consistency_rank
FROM (
    SELECT chain, count(*) AS intervals, avg(seconds) AS mean_seconds, median(seconds) AS median_seconds,
        stddev_pop(seconds) AS stddev_seconds, if(mean_seconds > 0, stddev_seconds / mean_seconds, NULL) AS variation
    FROM intervals
    WHERE abs(seconds) <= 7200
    GROUP BY chain
)

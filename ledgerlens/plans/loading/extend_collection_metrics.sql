WITH taken (source, cycle_id, position) AS (
    SELECT 'bitcoin', cycle_id, block_height FROM {{accepted_bitcoin_blocks}}
    UNION ALL SELECT 'solana', cycle_id, slot FROM {{accepted_solana_blocks}}
    UNION ALL SELECT 'ethereum', arg_min(cycle_id, response_id), number FROM {{usable_ethereum_blocks}} GROUP BY number
),
cycles AS (
    SELECT *, max(position) OVER (PARTITION BY source ORDER BY metric_time, cycle_id) AS latest_position
    FROM {{cycle_figures}}
    JOIN (
        SELECT chain AS source, cycle_id, max(duration_ms) AS slowest_response_ms FROM {{readable_responses}} GROUP BY ALL
    ) USING (source, cycle_id)
    LEFT JOIN (SELECT source, cycle_id, max(position) AS position FROM taken GROUP BY ALL) USING (source, cycle_id)
    LEFT JOIN (SELECT chain AS source, cycle_id, max(tip) AS tip FROM {{reported_tips}} GROUP BY ALL) USING (source, cycle_id)
)
SELECT metric_time, source, records_collected, collection_duration_ms, error_count, cycle_id, latest_position,
    if(tip < latest_position, 0, tip - latest_position) AS blocks_behind, slowest_response_ms
FROM (FROM collection_metrics UNION ALL BY NAME FROM cycles)

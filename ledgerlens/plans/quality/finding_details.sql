WITH broken AS (SELECT *, unnest(issues || warnings) AS rule FROM {{graded_records}})
SELECT chain AS source, record_type, record_id, if(list_contains(issues, rule), 'issue', 'warning') AS severity, rule,
    list_filter(
        CASE chain || ' ' || record_type
            WHEN 'bitcoin block' THEN [
                'block_hash', 'timestamp', 'previous_block_hash', 'merkle_root', 'difficulty', 'nonce', 'size', 'weight',
                'transaction_count'
            ]
            WHEN 'bitcoin transaction' THEN ['fee', 'input_count', 'output_count']
            WHEN 'solana block' THEN ['block_height', 'block_hash', 'parent_slot', 'transaction_count']
            ELSE ['fee', 'status']
        END,
        lambda name: rule = 'missing_fields' AND json_extract_string(to_json(broken), name) IS NULL
    ) AS missing,
    CASE
        WHEN rule IN ('bad_height', 'height_above_slot') THEN coalesce(block_height, 0)::VARCHAR
        WHEN rule LIKE '%size' THEN coalesce(size, 0)::VARCHAR
        WHEN rule LIKE '%weight' THEN coalesce(weight, 0)::VARCHAR
        WHEN rule = 'bad_difficulty' THEN coalesce(difficulty, 0)::VARCHAR
        WHEN rule LIKE '%transactions' OR rule = 'negative_tx_count' THEN coalesce(transaction_count, 0)::VARCHAR
        WHEN rule IN ('negative_fee', 'low_fee') THEN coalesce(fee, -1)::VARCHAR
        WHEN rule = 'bad_parent_slot' THEN coalesce(parent_slot, 0)::VARCHAR
        WHEN rule = 'many_skipped_slots' THEN skipped_slots::VARCHAR
        WHEN rule = 'negative_counts' THEN coalesce(input_count, 0) || '/' || coalesce(output_count, 0)
        WHEN rule IN ('future_timestamp', 'old_timestamp') THEN strftime(timestamp, '%Y-%m-%d %H:%M:%S')
        WHEN rule = 'bad_block_hash' THEN left(coalesce(block_hash, ''), 20) || '...'
        WHEN rule = 'bad_status' THEN coalesce(status, '')
        WHEN rule = 'odd_signature_length' THEN length(signature)::VARCHAR
    END AS value
FROM broken

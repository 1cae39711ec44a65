-- The rules that each Bitcoin transaction breaks.
SELECT * EXCLUDE (present), 'bitcoin' AS chain, 'transaction' AS record_type, tx_hash AS record_id,
    present / 5 AS completeness,
    list_filter([
        if(present < 5, 'missing_fields', NULL),
        if(coalesce(fee, -1) < 0, 'negative_fee', NULL),
        if(input_count < 0 OR output_count < 0, 'negative_counts', NULL),
        if(coalesce(output_count, 0) = 0, 'no_outputs', NULL),
        if(regexp_full_match(tx_hash, '[0-9a-fA-F]{64}'), NULL, 'bad_tx_hash')
    ], lambda code: code IS NOT NULL) AS issues,
    list_filter([
        if(fee = 0, 'zero_fee', NULL),
        if(coalesce(input_count, 0) = 0 AND output_count > 0, 'no_inputs', NULL)
    ], lambda code: code IS NOT NULL) AS warnings
FROM (SELECT *, 2 + list_count([fee, input_count, output_count]) AS present FROM bitcoin_transactions)

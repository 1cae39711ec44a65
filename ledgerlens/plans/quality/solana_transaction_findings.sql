-- The rules that each Solana transaction breaks.
SELECT * EXCLUDE (present), 'solana' AS chain, 'transaction' AS record_type, signature AS record_id,
    present / 4 AS completeness,
    list_filter([
        if(present < 4, 'missing_fields', NULL),
        if(coalesce(fee, -1) < 0, 'negative_fee', NULL),
        if(status IN ('success', 'failed'), NULL, 'bad_status')
    ], lambda code: code IS NOT NULL) AS issues,
    list_filter([
        if(fee BETWEEN 1 AND 4999, 'low_fee', NULL),
        if(length(signature) BETWEEN 80 AND 90, NULL, 'odd_signature_length')
    ], lambda code: code IS NOT NULL) AS warnings
FROM (SELECT *, 2 + list_count([fee, length(status)]) AS present FROM solana_transactions)

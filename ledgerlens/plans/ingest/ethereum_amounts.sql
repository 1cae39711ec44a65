-- The decimal text of every wide hex amount: the sum of its set bits' powers of two.
WITH RECURSIVE
usable AS {{usable_ethereum_blocks}},
amounts AS (
    SELECT coalesce(block ->> '$.totalDifficulty', '0x0') AS hex FROM usable
    UNION SELECT unnest(json_extract_string(block, '$.transactions[*].value')) FROM usable WHERE sound
    UNION SELECT unnest(json_extract_string(block, '$.transactions[*].gasPrice')) FROM usable WHERE sound
),
powers (exponent, worth) AS (
    SELECT 0, 1::BIGNUM
    UNION ALL
    SELECT exponent + 1, worth + worth FROM powers WHERE exponent < (SELECT 4 * max(length(hex)) FROM amounts)
),
bits AS (SELECT hex, unnest(range(4 * (length(hex) - 2))) AS exponent FROM amounts)
SELECT hex,
    sum(if(('0x' || hex[-1 - exponent // 4])::INT >> (exponent % 4) & 1 = 1, worth, 0::BIGNUM))::VARCHAR AS digits
FROM bits
JOIN powers USING (exponent)
GROUP BY hex

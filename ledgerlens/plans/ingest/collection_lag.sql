WITH tips AS (SELECT chain, max(tip) AS tip FROM {{reported_tips}} GROUP BY chain)
SELECT chain, last_stored, tip, greatest(coalesce(tip - last_stored, 1), 0) AS blocks_behind
FROM tips
LEFT JOIN (SELECT chain, max(position) AS last_stored FROM {{all_blocks}} GROUP BY chain) USING (chain)
WHERE tip IS NOT NULL

SELECT chain, tip - unnest(range(blocks_behind)) AS position, last_stored, tip, blocks_behind
FROM {{collection_lag}}

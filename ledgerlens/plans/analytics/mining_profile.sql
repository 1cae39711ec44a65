SELECT avg(difficulty) AS avg_difficulty, max(nonce) AS max_nonce, count(DISTINCT merkle_root) AS unique_merkle_roots
FROM bitcoin_blocks

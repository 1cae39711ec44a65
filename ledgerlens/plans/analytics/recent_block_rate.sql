SELECT name AS chain, count(position) AS blocks, min(timestamp) AS first_block, max(timestamp) AS last_block,
    date_diff('minute', first_block, last_block) AS minutes_spanned,
    round(6000 * count(position) / nullif(minutes_spanned, 0)) / 100 AS blocks_per_hour
FROM (VALUES ('Bitcoin'), ('Solana')) AS chains (name)
LEFT JOIN {{recent_blocks}} AS recent ON recent.chain = lower(name)
GROUP BY name

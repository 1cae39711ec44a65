SELECT slot, timestamp,
    lag(slot) OVER (ORDER BY slot) AS previous_slot,
    (epoch(timestamp) - epoch(lag(timestamp) OVER (ORDER BY slot)))::BIGINT AS seconds_since_previous
FROM (SELECT slot, min(timestamp) AS timestamp FROM solana_blocks GROUP BY slot)

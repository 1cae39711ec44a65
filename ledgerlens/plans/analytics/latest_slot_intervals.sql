SELECT * FROM {{slot_intervals}} ORDER BY slot DESC LIMIT 100

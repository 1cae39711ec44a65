WITH counts AS (
    SELECT
        (SELECT count(*) FROM bitcoin_blocks) AS bitcoin_blocks,
        (SELECT count(*) FROM bitcoin_transactions) AS bitcoin_transactions,
        (SELECT count(*) FROM solana_blocks) AS solana_blocks,
        (SELECT count(*) FROM solana_transactions) AS solana_transactions,
        (SELECT max(records) FROM {{record_counts}}) AS total_records,
        total_size_bytes AS data_size_bytes,
        records_per_second
    FROM {{run_status}}
    WHERE id = 1
),
scaled AS (
    SELECT *,
        len(list_filter([1, 2, 3], lambda step: total_records >= pow(1000, step))) AS count_step,
        len(list_filter([1, 2, 3, 4], lambda step: data_size_bytes >= pow(1024, step))) AS size_step
    FROM counts
)
SELECT * EXCLUDE (count_step, size_step),
    if(count_step = 0, total_records::VARCHAR, printf(
        '%.2f%s', round(100 * total_records / pow(1000, count_step)) / 100, ['K', 'M', 'B'][count_step]
    )) AS total_records_text,
    if(size_step = 0, data_size_bytes || ' B', printf(
        '%.2f %s', round(100 * data_size_bytes / pow(1024, size_step)) / 100, ['KB', 'MB', 'GB', 'TB'][size_step]
    )) AS data_size_text,
    printf('%.2f records/sec', records_per_second) AS rate_text
FROM scaled

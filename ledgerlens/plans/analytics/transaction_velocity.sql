SELECT chain AS source, count(*) AS transactions, round(100 * count(*) / 60) / 100 AS tx_per_second
FROM {{all_transactions}}
WHERE chain != 'ethereum' AND timestamp > {{report_time}} - INTERVAL 60 SECOND
GROUP BY chain

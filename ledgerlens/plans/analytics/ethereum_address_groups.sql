WITH RECURSIVE
links AS (
    SELECT lower(from_address) AS address, lower(to_address) AS other FROM ethereum_transactions
    UNION SELECT lower(to_address), lower(from_address) FROM ethereum_transactions
),
labels (address, group_id) USING KEY (address) AS (
    SELECT DISTINCT address, address FROM links WHERE address != ''
    UNION ALL
    SELECT links.other, min(changed.group_id)
    FROM labels AS changed
    JOIN links USING (address)
    JOIN recurring.labels AS known ON known.address = links.other
    WHERE changed.group_id < known.group_id
    GROUP BY links.other
)
SELECT address, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels

SELECT * FROM bitcoin_blocks WHERE block_height > 800000 AND transaction_count > 100

SELECT * EXCLUDE (cycle_id, txids) FROM {{accepted_bitcoin_blocks}}

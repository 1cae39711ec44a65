SELECT * EXCLUDE (cycle_id, transactions) FROM {{accepted_solana_blocks}}

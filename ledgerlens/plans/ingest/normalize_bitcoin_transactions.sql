SELECT * EXCLUDE (doc) FROM {{bitcoin_transaction_bodies}}

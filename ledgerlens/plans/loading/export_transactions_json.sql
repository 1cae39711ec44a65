SELECT * FROM bitcoin_transactions

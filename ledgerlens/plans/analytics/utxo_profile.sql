SELECT
    round(100 * sum(input_count) / count(input_count)) / 100 AS avg_inputs,
    round(100 * sum(output_count) / count(output_count)) / 100 AS avg_outputs,
    round(100 * sum(fee) / count(fee)) / 100 AS avg_fee,
    round(avg(fee / size) FILTER (size > 0 AND weight > 0), 4) AS satoshi_per_byte,
    round(avg(fee / weight) FILTER (size > 0 AND weight > 0), 4) AS satoshi_per_weight_unit
FROM bitcoin_transactions

"""Bitcoin UTXO tracking: the outputs of landed transactions and the inputs that spend them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import first_per_key
from ledgerlens.ingest.bitcoin import PAYLOADS, Bitcoin
from ledgerlens.sources.tables import Table

UTXO_LEDGER = Table(
    name="bitcoin_utxo_ledger",
    schema="tx_hash string, output_index int, block_height bigint, value bigint, spends bigint, status string, "
    "spent_by string, spent_height bigint",
    sort_key=("status", "tx_hash", "output_index"),
)

# Variant fields preserve their JSON type, so a type mismatch does not invalidate the whole transaction.
_UTXO_TRANSACTION_SCHEMA = (
    "struct<txid:string, size:bigint, weight:bigint, fee:bigint, "
    "vin:array<struct<txid:variant, vout:variant>>, vout:array<struct<value:variant>>>"
)


def _cast_variant_strict(data_type: str, field: str) -> str:
    return f"if(schema_of_variant({field}) = '{data_type}', try_cast({field} AS {data_type}), NULL)"


class _BitcoinWithUtxos(Bitcoin):
    """Bitcoin parser that also extracts each transaction's output values (``outputs``) and outpoints (``inputs``)."""

    payloads = PAYLOADS | {"tx": _UTXO_TRANSACTION_SCHEMA}

    def extract(self, parsed_df: DataFrame) -> DataFrame:
        outpoint_sql = f"struct({_cast_variant_strict('STRING', 'input.txid')} AS tx_hash, {_cast_variant_strict('BIGINT', 'input.vout')} AS output_index)"
        utxo_columns = {
            "inputs": F.expr(f"transform(tx.vin, input -> {outpoint_sql})"),
            "outputs": F.expr(
                f"transform(tx.vout, output -> {_cast_variant_strict('BIGINT', 'output.value')})"
            ),
        }
        enriched_tx = (
            F.col("tx")
            .withField("inputs", F.col("inputs"))
            .withField("outputs", F.col("outputs"))
        )
        return (
            super()
            .extract(parsed_df.withColumns(utxo_columns))
            .withColumn("tx", enriched_tx)
        )


def extract_utxo_transactions(responses_df: DataFrame) -> DataFrame:
    """Return transactions with their ``inputs`` and ``outputs``, deduplicated by hash to the lowest block."""
    transactions_df = _BitcoinWithUtxos().normalize_transactions(responses_df)
    order_columns = ["block_height", "tx_index"]
    return first_per_key(
        transactions_df.select("tx_hash", *order_columns, "inputs", "outputs"),
        ["tx_hash"],
        order_columns,
    )


def build_utxo_ledger(transactions_df: DataFrame) -> DataFrame:
    """Return each output with its spend count and first spending transaction, by block height and transaction index.

    The status is 'unspent', 'spent', or 'conflict' if multiple inputs reference the output. Inputs referencing unknown
    outputs are ignored. Outputs and inputs are matched by aggregation, so hot keys are counted across many tasks.
    """
    outputs_sql = """transform(outputs, (value, index) -> struct(
        tx_hash, bigint(index) AS output_index, block_height AS created_at, value
    ))"""
    inputs_sql = "transform(inputs, input -> struct(input.tx_hash, input.output_index, NULL AS created_at, NULL AS value))"
    events_df = transactions_df.selectExpr(
        "struct(block_height, tx_index, tx_hash) AS own",
        f"inline({outputs_sql} || {inputs_sql})",
    )
    outputs_df = events_df.groupBy("tx_hash", "output_index").agg(
        F.expr("max(created_at) AS block_height"),
        F.expr("max(value) AS value"),
        F.expr("count_if(created_at IS NULL) AS spends"),
        F.expr("min(if(created_at IS NULL, own, NULL)) AS spender"),
    )
    return outputs_df.filter("block_height IS NOT NULL").selectExpr(
        "tx_hash",
        "int(output_index) AS output_index",
        "block_height",
        "value",
        "spends",
        "CASE spends WHEN 0 THEN 'unspent' WHEN 1 THEN 'spent' ELSE 'conflict' END AS status",
        "spender.tx_hash AS spent_by",
        "spender.block_height AS spent_height",
    )

"""Transactions from all chains in a common schema, so cross-chain queries need no joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import (
    ChainFrames,
    rebalance_by_day,
    select_chain_columns,
    union_all,
)
from ledgerlens.distributed.joins import deduplicating_join
from ledgerlens.operators.validation import RULES, grade
from ledgerlens.sources.tables import ChainTable, Table

_COMMON_FIELDS = (
    "chain string, position bigint, block_hash string, tx_id string, timestamp timestamp, collected_at timestamp, "
    "fee bigint, status string, value string, quality_score double"
)
UNIFIED_TRANSACTIONS = Table(
    name="unified_transactions",
    schema=f"{_COMMON_FIELDS}, has_block boolean, block_transactions bigint, block_size bigint",
    sort_key=("timestamp", "position"),
    time_column="timestamp",
    split_by=("chain",),
)
UNIDENTIFIED_TRANSACTIONS = Table(
    name="unidentified_transactions",
    schema=f"{_COMMON_FIELDS}, reason string",
    sort_key=("chain", "position"),
)

# Deduplication keeps each transaction's first row in ascending order of these columns.
_DEDUP_ORDER_COLUMNS = (
    "collected_at",
    "timestamp",
    "fee",
    "status",
    "value",
    "quality_score",
)


def normalize_transactions(transactions: ChainFrames) -> DataFrame:
    """Union the three transaction tables into a common schema, adding quality scores where validation rules exist.

    Columns that a chain does not have are null.
    """

    def normalize_table(table: ChainTable, df: DataFrame) -> DataFrame:
        scored = (
            grade(df, RULES[table], F.col("collected_at")) if table in RULES else df
        )
        columns = (name for name in _DEDUP_ORDER_COLUMNS if name in scored.columns)
        return select_chain_columns(
            table,
            scored,
            "block_hash",
            F.col(table.hash_column).alias("tx_id"),
            *columns,
        )

    return union_all(normalize_table(table, df) for table, df in transactions.items())


def get_unidentified_transactions(transactions: DataFrame) -> DataFrame:
    """Return the rows from `normalize_transactions` that have an empty ID and so cannot be deduplicated."""
    return transactions.filter("tx_id = ''").withColumn("reason", F.lit("empty_id"))


def unify_transactions(transactions: DataFrame, blocks: ChainFrames) -> DataFrame:
    """Deduplicate the output of `normalize_transactions` by block and ID, dropping rows without an ID.

    Each row is enriched with the maximum transaction count and size stored for its block.
    """
    # A struct join key is null-safe: structs compare equal even when both hashes are null.
    block_key = F.struct("chain", "position", "block_hash").alias("block")
    stored_blocks = union_all(
        select_chain_columns(
            table,
            df,
            "block_hash",
            "transaction_count",
            *{"size"}.intersection(table.columns),
        )
        for table, df in blocks.items()
    )
    block_stats = stored_blocks.groupBy(block_key).agg(
        F.expr("true AS has_block"),
        F.expr("max(transaction_count) block_transactions"),
        F.expr("max(size) block_size"),
    )
    identified = transactions.filter("tx_id != ''").select(
        block_key, "tx_id", *_DEDUP_ORDER_COLUMNS
    )
    joined = deduplicating_join(
        identified, block_stats, "block", "tx_id", _DEDUP_ORDER_COLUMNS
    ).select("block.*", "*")
    return rebalance_by_day(
        joined.fillna({"has_block": False}).select(UNIFIED_TRANSACTIONS.columns)
    )

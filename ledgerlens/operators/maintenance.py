"""Deduplication and upserts for incremental loads into stored tables.

Results are roughly ordered by time, so they can be written directly to a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import first_per_key, rebalance_by_day, union_all
from ledgerlens.distributed.pruning import build_pruning_filter
from ledgerlens.functions.times import month_number
from ledgerlens.sources.tables import SOLANA_TRANSACTIONS, ChainTable


def find_new_blocks(
    table: ChainTable, incoming: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return incoming blocks whose (position, hash) is not yet stored, including fork blocks at a stored position.

    The scan of stored blocks is pruned to positions near the incoming ones.
    """
    join_keys = [table.position, "block_hash"]
    stored_keys = (
        stored.filter(build_pruning_filter(incoming, table.position))
        .select(join_keys)
        .distinct()
    )
    return rebalance_by_day(incoming.join(stored_keys, join_keys, "left_anti"))


def get_affected_months(
    table: ChainTable, incoming: DataFrame, stored: DataFrame
) -> list[int]:
    """Return the months of the incoming rows and of any stored rows they might replace."""
    candidates = stored.filter(build_pruning_filter(incoming, table.position))
    months = (
        union_all([incoming, candidates]).select(month_number("timestamp")).distinct()
    )
    return sorted(month for (month,) in months.collect())


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Deduplicate Bitcoin transactions by hash and block, recording the original row count in ``copies``.

    Keeps the earliest collected row. Ties are broken by the highest fee, because a missing fee is stored as 0.
    """
    key = ["tx_hash", "block_height", "block_hash"]
    order = [
        "collected_at",
        "_fee_descending",
        "size",
        "weight",
        "input_count",
        "output_count",
        "timestamp",
    ]
    deduped = first_per_key(
        transactions.selectExpr("*", "~fee AS _fee_descending"),
        key,
        order,
        copies=F.count("*"),
    )
    return rebalance_by_day(deduped.drop("_fee_descending"))


def upsert_solana_transactions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert to one row per slot and signature, setting ``action`` to 'inserted', 'updated' or 'kept'.

    Incoming rows replace stored rows, with the lowest ``tx_index`` taking precedence. Among stored rows, the most
    recently collected is kept. Rows without a signature cannot be deduplicated and are excluded.
    """
    key = ["signature", "slot"]
    signed = union_all([stored, incoming]).filter("signature != ''")
    merged = first_per_key(
        signed.selectExpr("*", "~unix_micros(collected_at) AS _newest_first"),
        key,
        ["tx_index", "_newest_first", "block_hash", "fee", "status", "timestamp"],
        action=F.expr(
            "CASE count(tx_index) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END"
        ),
    )
    return rebalance_by_day(merged.select(*stored.columns, "action"))


def unsigned_transactions(*frames: DataFrame) -> DataFrame:
    """Return the distinct Solana transactions that the upsert excludes for an empty signature, with a ``reason``."""
    unsigned = (
        union_all(frames)
        .filter("signature = ''")
        .withColumn("source", F.lit(SOLANA_TRANSACTIONS.source))
    )
    return unsigned.selectExpr(
        *SOLANA_TRANSACTIONS.columns, "'empty_signature' AS reason"
    ).distinct()

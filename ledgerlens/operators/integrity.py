"""Cross-row integrity checks: duplicates, missing transactions, broken parent links and gaps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import ChainFrames, select_chain_columns, union_all
from ledgerlens.distributed.joins import lookup_join
from ledgerlens.distributed.sequences import with_previous
from ledgerlens.functions.numbers import total
from ledgerlens.sources.tables import SAMPLE_SIZES


def duplicate_records(frames: ChainFrames) -> DataFrame:
    """Find record IDs stored more than once. ``versions`` is 1 for exact duplicates and higher for conflicting rows."""
    key = ["table_name", "record_id"]
    records = union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            f"string({table.record_id}) AS record_id",
            "* EXCEPT (source)",
        )
        for table, df in frames.items()
    )
    content_columns = [name for name in records.columns if name != "collected_at"]
    versions = records.groupBy(content_columns).agg(
        F.expr("count(*) AS copies"),
        F.expr("min(collected_at) AS first"),
        F.expr("max(collected_at) AS last"),
    )
    per_id = versions.groupBy(key).agg(
        F.expr("sum(copies) AS copies"),
        F.expr("count(*) AS versions"),
        F.expr("min(first) AS first_collected_at"),
        F.expr("max(last) AS last_collected_at"),
    )
    return per_id.filter("copies > 1")


def reconcile_transaction_counts(
    blocks: ChainFrames,
    transactions: ChainFrames,
    sample_sizes: Mapping[str, int] = SAMPLE_SIZES,
) -> DataFrame:
    """Compare each block's count of distinct stored transactions with its expected count, and flag missing blocks.

    For chains in ``sample_sizes``, the expected count per block is capped at the sample size. Uses a union and
    aggregation instead of a join, so counting a skewed block is spread across many tasks.
    """
    block_hash = F.expr("nvl(block_hash, '') AS block_hash")
    declared = (
        select_chain_columns(
            table, df, block_hash, "transaction_count", F.lit(True).alias("is_block")
        )
        for table, df in blocks.items()
    )
    stored = union_all(
        select_chain_columns(
            table, df, block_hash, F.col(table.hash_column).alias("transaction")
        )
        for table, df in transactions.items()
    )
    sizes = F.create_map(
        *(F.lit(part) for entry in sample_sizes.items() for part in entry)
    ).cast("map<string,bigint>")
    status = """
        CASE WHEN NOT has_block THEN 'no_block'
             WHEN expected IS NULL THEN 'unknown'
             WHEN stored < expected THEN 'short'
             WHEN stored > expected THEN 'excess'
             ELSE 'complete' END AS status"""
    return (
        union_all([*declared, stored.distinct().withColumn("tally", F.lit(1))])
        .groupBy("chain", "position", "block_hash")
        .agg(
            F.expr("count(is_block) > 0 AS has_block"),
            F.max("transaction_count").alias("declared"),
            total("tally").alias("stored"),
        )
        .withColumn(
            "expected",
            F.when(
                F.isnotnull("declared"),
                F.least("declared", F.try_element_at(sizes, "chain")),
            ),
        )
        .selectExpr(
            "chain", "position", "block_hash", "declared", "expected", "stored", status
        )
    )


def transaction_audit(blocks: ChainFrames, transactions: ChainFrames) -> DataFrame:
    """Count the ``cases`` and affected ``transactions`` per chain and ``finding``.

    A finding is 'copied' (exact duplicates of an ID), 'conflicting' (differing versions of an ID), or a status from
    `reconcile_transaction_counts`. Tables are checked separately because a union would lose their partitioning.
    """
    results = []
    for table, df in transactions.items():
        chain_blocks = {
            other: block_df
            for other, block_df in blocks.items()
            if other.source == table.source
        }
        counts = reconcile_transaction_counts(chain_blocks, {table: df})
        finding = "if(versions > 1, 'conflicting', 'copied') AS finding"
        results.append(counts.selectExpr("chain", "status AS finding", "stored"))
        results.append(
            duplicate_records({table: df}).selectExpr(
                f"'{table.source}' chain", finding, "copies AS stored"
            )
        )
    totals = F.count("*").alias("cases"), F.sum("stored").alias("transactions")
    return union_all(results).groupBy("chain", "finding").agg(*totals)


def broken_chain_links(blocks: ChainFrames) -> DataFrame:
    """Find blocks whose parent is missing, or whose parent hash matches no block at the parent position.

    Each chain's lowest position is excluded, since its parent precedes the collected range.
    """
    links = union_all(
        select_chain_columns(
            table,
            df,
            "block_hash",
            F.expr(f"{table.parent_position} AS parent_position"),
            F.col(table.parent_hash).alias("parent_hash"),
        )
        for table, df in blocks.items()
    )
    missing_positions = _find_unmatched_links(
        links, "missing", parent_position="position"
    )
    unknown_parents = _find_unmatched_links(
        links, "unknown", parent_position="position", parent_hash="block_hash"
    )
    min_positions = F.broadcast(
        links.groupBy("chain").agg(F.min("position").alias("position"))
    )

    flagged = lookup_join(
        links, unknown_parents, ["chain", "parent_position", "parent_hash"], "left"
    )
    broken = flagged.filter("unknown OR parent_position IS NULL OR parent_hash IS NULL")
    return (
        lookup_join(broken, missing_positions, ["chain", "parent_position"], "left")
        .join(min_positions, ["chain", "position"], "left_anti")
        .selectExpr(
            *links.columns,
            "if(missing OR parent_position IS NULL, 'parent_missing', 'hash_mismatch') problem",
        )
        .distinct()
    )


def _find_unmatched_links(links: DataFrame, flag: str, **key_mapping: str) -> DataFrame:
    """Find parent references that match no block in the same chain.

    ``key_mapping`` maps each parent column to the block column it references. Matching uses an aggregation: blocks
    are stored next to their parents, so partial aggregation does most of the work before the shuffle.
    """
    parent_key = ", ".join(key_mapping)
    block_key = ", ".join(key_mapping.values())
    stacked = links.selectExpr(
        "chain",
        f"stack(2, {parent_key}, true, {block_key}, false) AS ({parent_key}, {flag})",
    )
    return (
        stacked.groupBy("chain", *key_mapping)
        .agg(F.bool_and(flag).alias(flag))
        .filter(flag)
    )


def stored_positions(blocks: ChainFrames) -> DataFrame:
    """Return one row per chain and position, with its earliest ``timestamp`` and the highest ``parent`` below it."""
    positions = union_all(
        select_chain_columns(
            table, df, "timestamp", F.expr(f"{table.parent_position} AS parent")
        )
        for table, df in blocks.items()
    )
    return positions.groupBy("chain", "position").agg(
        F.min("timestamp").alias("timestamp"),
        F.expr("max(if(parent < position, parent, NULL)) AS parent"),
    )


def backfill_ranges(blocks: ChainFrames) -> DataFrame:
    """Return the gaps between stored positions that need a backfill.

    Each range ends at the next stored block's parent, since any Solana slots after that were skipped by the chain.
    """
    lagged = with_previous(
        stored_positions(blocks).drop("timestamp"), ["chain"], "position"
    )
    ranges = lagged.filter("previous IS NOT NULL").selectExpr(
        "chain",
        "previous.position + 1 AS from_position",
        "coalesce(parent, position - 1) AS to_position",
    )
    return ranges.filter("to_position >= from_position").selectExpr(
        "*", "to_position - from_position + 1 AS positions"
    )

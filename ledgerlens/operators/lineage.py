"""Block lineage from parent links: fork resolution, orphan detection and ancestry."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.distributed.forest import block_node, build_forest
from ledgerlens.distributed.frames import ChainFrames, first_per_key, union_all
from ledgerlens.distributed.joins import lookup_join
from ledgerlens.functions.times import month_number
from ledgerlens.sources.scratch import Snapshot, create_snapshot
from ledgerlens.sources.tables import BITCOIN_BLOCKS

_BLOCK_KEY = ["block_height", "block_hash"]


class OrphanSplit(NamedTuple):
    kept: DataFrame
    orphaned: DataFrame


def resolve_forks(blocks: DataFrame) -> DataFrame:
    """Classify Bitcoin blocks as canonical or orphaned, and count their confirmations.

    Blocks linked by parent hash form a tree; a gap or hash mismatch starts a new one. A tree's tip is its highest
    block, with ties broken by the smallest hash. Its canonical chain is the tip and all of the tip's ancestors.
    """
    links = (
        blocks.filter("block_hash IS NOT NULL")
        .groupBy("block_height", "block_hash")
        .agg(F.min("previous_block_hash").alias("parent_hash"))
        .select(
            block_node("block_height", "block_hash").alias("node"),
            block_node(F.expr(BITCOIN_BLOCKS.parent_position), "parent_hash").alias(
                "parent"
            ),
        )
    )
    forest = build_forest(links)
    tips = create_snapshot(
        forest.roots()
        .groupBy("root")
        .agg(F.expr("min_by(node, struct(-depth, node.hash)) AS tip"))
    )
    flagged = forest.paths_to(tips.rows.selectExpr("tip AS node"))
    return lookup_join(flagged, tips, ["root"]).selectExpr(
        "node.position AS block_height",
        "node.hash AS block_hash",
        "root.position AS root_height",
        "tip.position AS tip_height",
        "on_path AS is_canonical",
        "if(on_path, tip.position - node.position + 1, 0) AS confirmations",
    )


def get_orphaned_blocks(forks: DataFrame) -> Snapshot:
    """Return a snapshot of the blocks that `resolve_forks` marked as non-canonical."""
    return create_snapshot(
        forks.filter("NOT is_canonical").select(*_BLOCK_KEY, "is_canonical")
    )


def split_orphans(df: DataFrame, orphans: Snapshot) -> OrphanSplit:
    """Split block or transaction rows into kept and orphaned, without modifying them.

    Rows with no block hash or no stored block are kept.
    """
    flagged = lookup_join(df, orphans, _BLOCK_KEY, "left")
    return OrphanSplit(
        *(
            flagged.filter(cond).select(df.columns)
            for cond in ("is_canonical IS NULL", "NOT is_canonical")
        )
    )


def months_with_orphans(frames: ChainFrames, orphans: Snapshot) -> list[int] | None:
    """Return the months containing orphaned rows, or None (meaning all months) if any has a null timestamp."""
    records = union_all(
        df.select(*_BLOCK_KEY, month_number("timestamp").alias("month"))
        for df in frames.values()
    )
    months = [
        month
        for (month,) in split_orphans(records, orphans)
        .orphaned.select("month")
        .distinct()
        .collect()
    ]
    return None if None in months else months


def classify_reorg_outcomes(transactions: OrphanSplit, forks: DataFrame) -> DataFrame:
    """Label each row's reorg outcome in ``fate``: 'kept', 'reconfirmed' (at ``reconfirmed_height``) or 'dropped'."""
    orphan_hashes = (
        transactions.orphaned.filter("tx_hash != ''").select("tx_hash").distinct()
    )
    candidates = lookup_join(
        transactions.kept.select("tx_hash", *_BLOCK_KEY), orphan_hashes, ["tx_hash"]
    ).distinct()
    confirmed = candidates.join(forks.filter("is_canonical"), _BLOCK_KEY, "left_semi")
    heights = confirmed.groupBy("tx_hash").agg(
        F.min("block_height").alias("reconfirmed_height")
    )
    orphans_with_height = lookup_join(
        transactions.orphaned, heights, ["tx_hash"], "left"
    )
    return union_all(
        [
            transactions.kept.selectExpr("*", "'kept' AS fate"),
            orphans_with_height.selectExpr(
                "*", "if(reconfirmed_height IS NULL, 'dropped', 'reconfirmed') AS fate"
            ),
        ]
    )


def trace_ancestry(blocks: DataFrame) -> DataFrame:
    """Return each Solana block's root ancestor, its depth and the number of slots skipped in between.

    A parent link is followed only if both slot and hash match. If a block's rows have conflicting parents, the
    earliest collected row is used.
    """
    order_columns = ["collected_at", "parent_slot", "previous_block_hash"]
    blocks_with_hash = blocks.filter("block_hash != ''").select(
        "slot", "block_hash", *order_columns
    )
    links = first_per_key(
        blocks_with_hash, ["slot", "block_hash"], order_columns
    ).select(
        block_node("slot", "block_hash").alias("node"),
        F.when(
            F.expr("parent_slot < slot"),
            block_node("parent_slot", "previous_block_hash"),
        ).alias("parent"),
    )
    node_roots = build_forest(links).roots()
    return node_roots.selectExpr(
        "node.position AS slot",
        "node.hash AS block_hash",
        "root.position AS root_slot",
        "root.hash AS root_hash",
        "depth",
        "node.position - root.position - depth AS skipped_slots",
    )

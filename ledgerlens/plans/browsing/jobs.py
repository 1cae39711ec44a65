"""Jobs for pagination, previews and dashboard metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.distributed.frames import union_chains, union_all
from ledgerlens.functions.named import register_functions
from ledgerlens.operators import browsing, dashboard, digests
from ledgerlens.plans.defaults import AS_OF, output_store
from ledgerlens.session import run_in_parallel
from ledgerlens.sources.json_lines import publish
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import (
    BITCOIN_AND_SOLANA_TABLES,
    BITCOIN_BLOCKS,
    BLOCK_TABLES,
    COLLECTION_STATE,
    SOLANA_BLOCKS,
    ChainTable,
)


def latest_blocks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ten highest Bitcoin blocks, flagging timestamps in the future or more than a day old."""
    blocks_df = Store(spark, data_dir).read(BITCOIN_BLOCKS)
    display_df = blocks_df.select(
        "block_height", "block_hash", "timestamp", "transaction_count", "size", "weight"
    )
    return browsing.latest_blocks(display_df, "block_height", as_of)


def latest_solana_blocks(
    spark: SparkSession,
    data_dir: str,
    below_slot: int | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the ten highest Solana blocks, optionally below ``below_slot``, flagging future and stale timestamps."""
    return browsing.latest_blocks(
        Store(spark, data_dir).read(SOLANA_BLOCKS), "slot", as_of, below_slot
    )


def recent_blocks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, hours: int = 1
) -> DataFrame:
    """List blocks from all chains since ``hours`` hours before ``as_of``. Earlier month partitions are pruned."""
    recent_frames = Store(spark, data_dir).read_each(
        *BLOCK_TABLES, after=as_of - timedelta(hours=hours)
    )
    return union_chains(recent_frames, "block_hash", "timestamp", "transaction_count")


def filter_blocks(
    spark: SparkSession,
    data_dir: str,
    above_height: int = 800_000,
    above_transactions: int = 100,
) -> DataFrame:
    """Return Bitcoin blocks whose height and transaction count exceed the given thresholds."""
    return browsing.busy_blocks(
        Store(spark, data_dir).read(BITCOIN_BLOCKS), above_height, above_transactions
    )


def offset_page(
    spark: SparkSession, data_dir: str, pages: Sequence[int] = (1, 2, 3, 1001)
) -> DataFrame:
    """Return the requested pages of ten Bitcoin blocks using offset pagination, newest first."""
    blocks_df = Store(spark, data_dir).read(BITCOIN_BLOCKS)
    display_df = blocks_df.select(
        "block_height", "block_hash", "timestamp", "transaction_count"
    )
    return browsing.paginate(display_df, "timestamp", pages)


def keyset_page(
    spark: SparkSession, data_dir: str, below_height: int = 825_000
) -> DataFrame:
    """Return the next ten Bitcoin blocks below ``below_height`` using keyset pagination."""
    return browsing.keyset_page(
        Store(spark, data_dir).read(BITCOIN_BLOCKS), "block_height", below_height
    )


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored Bitcoin and Solana blocks and transactions, including totals."""
    return dashboard.record_counts(
        Store(spark, data_dir).read_each(*BITCOIN_AND_SOLANA_TABLES)
    )


def dashboard_overview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish summary count, size and rate metrics to ``overview`` as a single JSON object."""
    store = Store(spark, data_dir)
    metrics_df = dashboard.overview(
        store.read_each(*BITCOIN_AND_SOLANA_TABLES), store.read(COLLECTION_STATE), as_of
    )
    return publish(
        metrics_df,
        output_store(spark, out_dir, "dashboard_overview").folder.path("overview"),
    )


def dashboard_previews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the latest 550 rows of each Bitcoin and Solana table to ``previews/<table>`` and return their union."""
    store = Store(spark, data_dir)
    output_folder = output_store(spark, out_dir, "dashboard_previews").folder

    def publish_preview(table: ChainTable) -> DataFrame:
        preview_df = publish(
            dashboard.preview(table, store.read(table)),
            output_folder.path(f"previews/{table.name}"),
        )
        return preview_df.selectExpr(
            f"'{table.name}' AS table_name",
            "row_no",
            "page",
            f"{table.hash_column} AS record_id",
            "short_id",
            f"{table.position} AS position",
            "timestamp",
        )

    return union_all(run_in_parallel(spark, publish_preview, BITCOIN_AND_SOLANA_TABLES))


def render_preview_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format preview cells for display with truncated IDs, thousands separators and sizes in KB."""
    frames = Store(spark, data_dir).read_each(*dashboard.PREVIEW_COLUMNS)
    return union_all(
        run_in_parallel(
            spark, lambda table: dashboard.preview_cells(table, frames[table]), frames
        )
    )


def sql_block_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a human-readable daily block summary per chain using Spark SQL and the registered functions.

    The block views and functions remain registered in the session for later queries.
    """
    Store(spark, data_dir).register_views(BLOCK_TABLES)
    register_functions(spark)
    return spark.sql(digests.DAILY_BLOCK_DIGEST)

"""Streaming jobs that replay a store's full history. Each job resumes when rerun with the same ``out_dir``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import union_chains, union_all
from ledgerlens.functions.numbers import total
from ledgerlens.ingest import CHAINS, chains_named
from ledgerlens.operators import run_state
from ledgerlens.plans.defaults import output_store
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import (
    BLOCK_TABLES,
    COLLECTION_METRICS,
    COLLECTION_STATE,
    TRANSACTION_TABLES,
    Table,
)
from ledgerlens.streaming import views
from ledgerlens.streaming.collection import CollectionOptions
from ledgerlens.streaming.replay import replay_responses, replay_view

LIVE_VIEWS = (views.CHAIN_TOTALS, views.HourlyRollup(), views.SourceHealth())
VIEW_SNAPSHOTS = Table(
    name="view_readings",
    schema="stage int, view_name string, chain string, period timestamp, blocks bigint, transactions bigint, "
    "records bigint, errors bigint, avg_duration_ms double, healthy boolean",
    sort_key=("stage", "view_name", "chain", "period"),
)


def _replay_view(
    spark: SparkSession, data_dir: str, out_dir: str | None, view: views.View
) -> DataFrame:
    target = output_store(spark, out_dir, view.name)
    replay_view(view, Store(spark, data_dir), target)
    return view.result(target)


def _read_live_views(store: Store) -> DataFrame:
    """Return the current contents of `LIVE_VIEWS` in a common schema. Chains with no rows have totals of 0."""
    totals_df, hourly_df, health_df = (
        view.result(store).withColumnRenamed("source", "chain") for view in LIVE_VIEWS
    )
    chains_df = store.spark.range(1).select(
        F.explode(F.lit([chain.name for chain in CHAINS])).alias("chain")
    )
    agg_exprs = (
        total(name).alias(name.removeprefix("total_"))
        for name in ("blocks", "transactions", "total_records")
    )
    view_dfs = {
        "totals": union_all([totals_df, chains_df]).groupBy("chain").agg(*agg_exprs),
        "hourly": hourly_df.toDF("chain", "period", "blocks", "transactions"),
        "health": health_df.withColumnRenamed("period_end", "period"),
    }
    return union_all(
        df.withColumn("view_name", F.lit(name)) for name, df in view_dfs.items()
    )


def stream_collect_chains(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Collect all three chains as streams, without limits, and list the stored blocks with their transaction counts."""
    target = output_store(spark, out_dir, "stream_collect_chains")
    replay_responses(Store(spark, data_dir), target, CollectionOptions(limits=None))
    blocks_df = union_chains(target.read_each(*BLOCK_TABLES), "block_hash", "timestamp")
    counts_df = (
        union_chains(target.read_each(*TRANSACTION_TABLES))
        .groupBy("chain", "position")
        .count()
    )
    joined_df = blocks_df.join(counts_df, ["chain", "position"], "left")
    return joined_df.selectExpr(
        *blocks_df.columns, "nvl(`count`, 0) AS stored_transactions"
    )


def collect_with_live_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stages: Sequence[Sequence[str]] = (("bitcoin",), ("bitcoin", "solana", "ethereum")),
) -> DataFrame:
    """Run collection while maintaining the totals, hourly and health views, and snapshot them after each stage.

    Each entry in ``stages`` lists the chains for a separate run. Responses arrive out of order, so later batches
    complete cycles and replace blocks, forcing the views to retract earlier counts.
    """
    source = Store(spark, data_dir)
    target = output_store(spark, out_dir, "collect_with_live_views")
    for stage, chain_names in enumerate(stages, 1):
        if not target.has_batch(f"stage-{stage}"):
            options = CollectionOptions(
                chains=chains_named(chain_names), limits=None, views=LIVE_VIEWS
            )
            replay_responses(source, target, options, orderly=False)
            target.append(
                f"stage-{stage}",
                {
                    VIEW_SNAPSHOTS: _read_live_views(target).withColumn(
                        "stage", F.lit(stage)
                    )
                },
            )
    return target.read(VIEW_SNAPSHOTS)


def supervised_collection_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_seconds: float = run_state.SAFETY_LIMITS.duration.total_seconds(),
    max_bytes: int = run_state.SAFETY_LIMITS.size_bytes,
) -> DataFrame:
    """Run the main collector once under the safety limits, continuing its state history, and return a run summary.

    The run is rejected if the history shows the collector is still active. It stops after 10 minutes ('time'), at 5 GiB
    ('size'), or when all responses are loaded ('exhausted'). Each chain's row includes the final state and stop reason.
    """
    source = Store(spark, data_dir)
    target = output_store(spark, out_dir, "supervised_collection_run")
    options = CollectionOptions(
        limits=run_state.Limits(timedelta(seconds=max_seconds), max_bytes)
    )
    target.append("history", {COLLECTION_STATE: source.read(COLLECTION_STATE)})
    run = replay_responses(source, target, options, least_batches=1)
    state = run_state.latest_state(
        target.read(COLLECTION_STATE).filter(F.col("id") == options.collector_id)
    ).first()
    counts_df = union_all(
        [
            target.read(COLLECTION_METRICS).selectExpr(
                "source AS chain", "1 AS cycles", "error_count AS failed_cycles"
            ),
            union_chains(target.read_each(*BLOCK_TABLES), F.expr("1 AS blocks")),
            union_chains(
                target.read_each(*TRANSACTION_TABLES), F.expr("1 AS transactions")
            ),
        ]
    )
    return counts_df.groupBy("chain").agg(
        *(
            total(name).alias(name)
            for name in ("cycles", "failed_cycles", "blocks", "transactions")
        ),
        F.lit(state.id).cast("bigint").alias("collector_id"),
        F.lit(state.is_running).alias("is_running"),
        F.lit(state.total_records).cast("bigint").alias("total_records"),
        F.lit(state.total_size_bytes).cast("bigint").alias("total_size_bytes"),
        F.lit(run.stop_reason).alias("stop_reason"),
    )


def latest_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each micro-batch of state versions into a table with one current row per collector."""
    return _replay_view(spark, data_dir, out_dir, views.CurrentState())


def stream_deduplicate_blocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate blocks from all three chains, appending only the first occurrence of each to a table."""
    return _replay_view(spark, data_dir, out_dir, views.DistinctBlocks())


def stream_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest Bitcoin and Solana rows, saving each chain's running record and byte totals after every micro-batch."""
    return _replay_view(spark, data_dir, out_dir, views.RUNNING_TOTALS)


def stream_hourly_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly block and transaction counts per chain, assigning late blocks to their event-time hour."""
    return _replay_view(spark, data_dir, out_dir, views.HourlyRollup())


def stream_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each source's health over five-minute windows with a one-minute slide."""
    return _replay_view(spark, data_dir, out_dir, views.SourceHealth())


def stream_quality_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record an alert for each five-minute window in which a chain had five or more invalid records."""
    return _replay_view(spark, data_dir, out_dir, views.QualityAlerts())


def stream_block_completeness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table tracking which Solana slots have their block and all expected transactions."""
    return _replay_view(spark, data_dir, out_dir, views.SlotCompleteness())

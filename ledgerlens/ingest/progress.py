"""Track the progress of each collection cycle as additional columns in the metrics table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import rebalance_by_day, union_all
from ledgerlens.distributed.sequences import with_preceding_aggregates
from ledgerlens.functions.times import HOUR, period_number
from ledgerlens.ingest import CHAINS
from ledgerlens.ingest.cycles import ResponseFrames, get_reported_tips
from ledgerlens.ingest.loader import CYCLE_METRICS, get_receipts_table
from ledgerlens.sources.retractions import new_load_id, retractions_of
from ledgerlens.sources.scratch import create_snapshot
from ledgerlens.sources.store import Store, new_batch_name
from ledgerlens.sources.tables import COLLECTION_METRICS

PROGRESS_COLUMNS = ("latest_position", "blocks_behind", "slowest_response_ms")
EXTENDED_METRICS = COLLECTION_METRICS.extended(
    ", ".join(f"{name} bigint" for name in ("cycle_id", *PROGRESS_COLUMNS))
)

_CYCLE_KEY = ["source", "cycle_id"]


def with_progress(cycles: DataFrame, responses: ResponseFrames) -> DataFrame:
    """Add ``latest_position`` and ``blocks_behind`` to the output of `compute_cycle_metrics`.

    These are the highest position collected up to and including each cycle, and its lag behind that cycle's chain tip.
    Each source's cycles are ordered by start time, then ID. Both columns are null until their inputs are known.
    """
    tips = (
        get_reported_tips(responses)
        .withColumnRenamed("chain", "source")
        .groupBy(_CYCLE_KEY)
        .agg(F.max("tip").alias("tip"))
    )
    with_sort_key = cycles.withColumn("turn", F.struct("metric_time", "cycle_id"))
    hour_bucket = period_number("metric_time", HOUR)
    running_max = with_preceding_aggregates(
        with_sort_key,
        ["source"],
        "turn",
        hour_bucket,
        reached=(F.max, F.col("highest_position")),
    )
    return running_max.join(tips, _CYCLE_KEY, "left").selectExpr(
        *cycles.columns,
        "greatest(reached, highest_position) AS latest_position",
        "if(tip < latest_position, 0, try_subtract(tip, latest_position)) AS blocks_behind",
    )


def record_progress(store: Store, cycles: DataFrame) -> None:
    """Upsert the cycles from `with_progress` into the metrics table in a single commit.

    New cycles are appended. An existing cycle's row is retracted and rewritten only if its progress values changed.
    The loader is unaware of cycles first inserted here, so landed responses should be loaded beforehand.
    """
    table = CYCLE_METRICS.extended(EXTENDED_METRICS.schema)
    batch_name = new_batch_name("progress")
    stored = store.read(table)
    new_cycles = cycles.join(stored, _CYCLE_KEY, "anti")
    if not any(store.live_parts(get_receipts_table(chain)) for chain in CHAINS):
        store.append(
            batch_name, {EXTENDED_METRICS: rebalance_by_day(new_cycles, "metric_time")}
        )
        return
    matched = stored.join(
        cycles.select(*_CYCLE_KEY, F.struct(*PROGRESS_COLUMNS).alias("progress")),
        _CYCLE_KEY,
    )
    outdated = create_snapshot(
        matched.filter(F.col("progress") != F.struct(*PROGRESS_COLUMNS))
    ).rows
    updated = (
        outdated.drop(*PROGRESS_COLUMNS)
        .select("*", "progress.*")
        .withColumn("load_id", F.lit(new_load_id()))
    )
    outputs = {table: union_all([new_cycles, updated]), retractions_of(table): outdated}
    store.append(
        batch_name,
        {target: rebalance_by_day(df, "metric_time") for target, df in outputs.items()},
    )

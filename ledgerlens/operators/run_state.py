"""Current state, ingest rate, safety limits and history of collection runs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import last_per_key, union_all
from ledgerlens.distributed.sequences import with_session_start
from ledgerlens.functions.columns import first_match
from ledgerlens.functions.numbers import rounded_ratio
from ledgerlens.functions.times import (
    as_timestamp_column,
    format_iso_timestamp,
    seconds_between,
)
from ledgerlens.sources.tables import CURRENT_STATE

MAIN_COLLECTOR = 1
MAX_RUN_AGE = timedelta(hours=24)


@dataclass(frozen=True)
class Limits:
    """Safety limits: a run must stop once its age exceeds ``duration`` or the stored data reaches ``size_bytes``."""

    duration: timedelta = timedelta(minutes=10)
    size_bytes: int = 5 * 1024**3

    def breach(self, age: timedelta, size_bytes: int) -> str | None:
        """Return the limit an active run has breached: 'time' (checked first), 'size' or None."""
        if age > self.duration:
            return "time"
        return "size" if size_bytes >= self.size_bytes else None


SAFETY_LIMITS = Limits()


def latest_state(versions: DataFrame) -> DataFrame:
    """Return the latest state version for each collector."""
    return last_per_key(versions, CURRENT_STATE.key, CURRENT_STATE.version)


def with_ingest_rate(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``end_time``, ``elapsed_seconds`` and ``records_per_second`` to each version, without validating them."""
    return (
        versions.withColumn(
            "end_time",
            F.when(F.col("is_running"), as_timestamp_column(as_of)).otherwise(
                F.col("stopped_at")
            ),
        )
        .withColumn("elapsed_seconds", seconds_between("started_at", "end_time"))
        .withColumn(
            "records_per_second", rounded_ratio("total_records", "elapsed_seconds")
        )
    )


def run_status(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each collector's current state and ingest rate. The main collector defaults to idle if it has no state.

    The rate is 0 unless the run started within the last 24 hours and has a positive elapsed time and record count.
    """
    # This default row has no timestamp, so any saved version takes precedence.
    idle_state = versions.sparkSession.sql(
        f"SELECT {MAIN_COLLECTOR}L AS id, false AS is_running, 0L AS total_records, 0L AS total_size_bytes"
    )
    state_with_rate = with_ingest_rate(
        latest_state(union_all([versions, idle_state])), as_of
    )
    started_recently = F.col("started_at").between(
        as_timestamp_column(as_of - MAX_RUN_AGE), as_timestamp_column(as_of)
    )
    is_valid_rate = started_recently & F.expr(
        "total_records > 0 AND elapsed_seconds > 0"
    )
    return state_with_rate.select(
        "id",
        "is_running",
        format_iso_timestamp("started_at").alias("started_at"),
        format_iso_timestamp("stopped_at").alias("stopped_at"),
        "total_records",
        "total_size_bytes",
        F.when(is_valid_rate, F.col("records_per_second"))
        .otherwise(0.0)
        .alias("records_per_second"),
    )


def limit_breaches(
    versions: DataFrame, as_of: datetime, limits: Limits = SAFETY_LIMITS
) -> DataFrame:
    """Check each collector's current state against the limits. ``reason`` is 'time' (checked first), 'size' or ''."""
    reason = first_match(
        (F.col("started_at") < as_timestamp_column(as_of - limits.duration), "time"),
        (F.col("total_size_bytes") >= limits.size_bytes, "size"),
        otherwise="",
    )
    return latest_state(versions).select(
        "id",
        "is_running",
        (reason == "").alias("within_limits"),
        reason.alias("reason"),
    )


def run_history(metrics: DataFrame, max_gap: int = 60) -> DataFrame:
    """Reconstruct state versions from cycle metrics, to recover a lost state table.

    A gap longer than ``max_gap`` seconds ends a run. After a single 'initial' row, each run has a 'start' row, one
    'progress' row per cycle with the cumulative record count across all runs, and a 'stop' row.
    """
    cycles = metrics.groupBy(F.col("metric_time").alias("updated_at")).agg(
        F.sum("records_collected").alias("records")
    )
    running_totals = {"total_records": F.col("records"), "cycle_number": F.lit(1)}
    events = with_session_start(
        cycles, [], "updated_at", "updated_at", max_gap, **running_totals
    ).selectExpr(
        """
        stack(4,
            if(cycle_number = 1, 'initial', NULL),      updated_at, false, NULL,       NULL,       0L,
            if(updated_at = started_at, 'start', NULL), updated_at, true,  started_at, NULL,       0L,
            'progress',                                 updated_at, true,  started_at, NULL,       total_records,
            if(ends_session, 'stop', NULL),             updated_at, false, started_at, updated_at, total_records
        ) AS (event, updated_at, is_running, started_at, stopped_at, total_records)"""
    )
    return events.filter("event IS NOT NULL")

"""Health and performance reports based on collection cycle metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import top_n, union_all
from ledgerlens.distributed.joins import lookup_join
from ledgerlens.distributed.medians import compute_medians
from ledgerlens.distributed.sequences import with_session_start
from ledgerlens.functions.columns import ColumnOrName, as_column
from ledgerlens.functions.numbers import (
    rounded_mean,
    rounded_percent,
    rounded_ratio,
    total,
    wide_sum,
)
from ledgerlens.functions.times import (
    MINUTE,
    elapsed_seconds,
    as_timestamp_column,
    period_number,
    seconds_between,
    utc_date,
)
from ledgerlens.operators.run_state import MAIN_COLLECTOR, latest_state
from ledgerlens.sources.scratch import create_snapshot

ENABLED_SOURCES = ("bitcoin", "solana")
HEALTH_WINDOW_SECONDS = 5 * MINUTE
SILENCE_SECONDS = 60


def is_healthy(staleness_seconds: ColumnOrName, errors: ColumnOrName) -> Column:
    """Return whether a source reported within the last minute and had no errors. Never null."""
    return F.coalesce(
        (as_column(staleness_seconds) < SILENCE_SECONDS) & (as_column(errors) == 0),
        F.lit(False),
    )


def health_report(
    recent_metrics: DataFrame,
    state: DataFrame,
    as_of: datetime,
    enabled: Sequence[str] = ENABLED_SOURCES,
) -> DataFrame:
    """Report each source's health and the overall service status.

    The service is 'degraded' if collection is running and any enabled source is unhealthy. An enabled source with no
    metrics is reported as unhealthy.
    """
    main_state = latest_state(state.filter(F.col("id") == MAIN_COLLECTOR))
    collecting = main_state.selectExpr("bool_or(is_running) AS collecting")
    expected = collecting.select(
        F.explode(F.lit(list(enabled)).cast("array<string>")).alias("source"),
        "collecting",
    )
    source_stats = (
        union_all([recent_metrics, expected])
        .groupBy("source")
        .agg(
            F.bool_or("collecting").alias("collecting"),
            F.max("metric_time").alias("last_collect"),
            F.round(
                elapsed_seconds(F.max("metric_time"), as_timestamp_column(as_of)), 1
            ).alias("seconds_since_collect"),
            total("records_collected").alias("records_5min"),
            total("error_count").alias("errors_5min"),
            rounded_mean("collection_duration_ms").alias("avg_duration_ms"),
        )
    )
    healthy = is_healthy("seconds_since_collect", "errors_5min")
    degraded = F.bool_or(F.col("collecting") & ~healthy).over(Window.partitionBy())
    return source_stats.select(
        "source",
        healthy.alias("healthy"),
        *source_stats.drop("source", "collecting").columns,
        F.when(degraded, "degraded").otherwise("healthy").alias("overall_status"),
    )


def source_performance(metrics: DataFrame) -> DataFrame:
    """Summarize each source's time range, cycles, records, duration and errors, sorted by record count descending."""
    source_stats = metrics.groupBy("source").agg(
        F.min("metric_time").alias("first_collection"),
        F.max("metric_time").alias("last_collection"),
        F.count("*").alias("cycles"),
        F.sum("records_collected").alias("total_records"),
        rounded_mean("records_collected").alias("avg_records"),
        rounded_mean("collection_duration_ms").alias("avg_duration_ms"),
        F.sum("error_count").alias("total_errors"),
        rounded_percent(F.sum("error_count"), F.count("*")).alias("error_rate_percent"),
    )
    return source_stats.orderBy(F.desc("total_records"), "source")


def source_throughput(metrics: DataFrame) -> DataFrame:
    """Compute each source's records per second, excluding idle time between cycles."""
    rate = rounded_ratio(
        wide_sum("records_collected"), wide_sum("collection_duration_ms"), times=1000
    )
    return metrics.groupBy("source").agg(
        rounded_mean("collection_duration_ms").alias("avg_duration_ms"),
        rounded_mean("records_collected").alias("avg_records"),
        rate.alias("records_per_second"),
    )


def overall_ingest_rate(metrics: DataFrame) -> DataFrame:
    """Compute records per second from the first cycle to the last, including idle time."""
    return metrics.agg(
        total("records_collected").alias("total_records"),
        seconds_between(F.min("metric_time"), F.max("metric_time")).alias(
            "duration_seconds"
        ),
    ).withColumn(
        "events_per_second", rounded_ratio("total_records", "duration_seconds")
    )


def recent_errors(metrics: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest failed cycles with their full error messages."""
    return top_n(
        metrics.filter("error_count > 0").select(
            "metric_time", "source", "error_message"
        ),
        limit,
        "metric_time",
    )


def slow_cycles(
    metrics: DataFrame, limit: int = 10, threshold_ms: int = 1000
) -> DataFrame:
    """Return the slowest cycles that took longer than ``threshold_ms``."""
    cycles = metrics.select(
        "metric_time", "source", "collection_duration_ms", "records_collected"
    )
    return top_n(
        cycles.filter(F.col("collection_duration_ms") > threshold_ms),
        limit,
        by="collection_duration_ms",
    )


def collection_incidents(metrics: DataFrame, max_gap: int = 60) -> DataFrame:
    """Sessionize each source's failed cycles into incidents, each with its most frequent error message.

    Failures at most ``max_gap`` seconds apart belong to the same incident. This always holds within a time bucket of
    ``max_gap`` seconds, so only the buckets need to be sorted.
    """
    failed = metrics.filter("error_count > 0").withColumn(
        "tick", period_number("metric_time", max_gap)
    )
    buckets = failed.groupBy("source", "tick").agg(
        F.min("metric_time").alias("first"), F.max("metric_time").alias("last")
    )
    starts = with_session_start(buckets, ["source"], "first", "last", max_gap).select(
        "source", "tick", "started_at"
    )
    message_stats = (
        lookup_join(failed, starts, ["source", "tick"])
        .groupBy("source", "started_at", "error_message")
        .agg(
            F.max("metric_time").alias("ended_at"),
            F.count("*").alias("cycles"),
            F.sum("collection_duration_ms").alias("lost_ms"),
        )
    )
    return message_stats.groupBy("source", "started_at").agg(
        F.max("ended_at").alias("ended_at"),
        F.sum("cycles").alias("failed_cycles"),
        F.sum("lost_ms").alias("lost_ms"),
        F.expr("min(struct(-cycles, error_message)).error_message AS top_message"),
    )


def cycle_duration_anomalies(metrics: DataFrame, mad_threshold: int = 5) -> DataFrame:
    """Find cycles more than ``mad_threshold`` median absolute deviations (MAD) slower than their group's median.

    Cycles are grouped by source, day and whether they collected any records, since idle cycles are always fast.
    """
    keys = ["source", "day", "busy"]
    cycles = metrics.withColumns(
        {"day": utc_date("metric_time"), "busy": F.expr("records_collected > 0")}
    )
    histogram = create_snapshot(
        cycles.groupBy(*keys, "collection_duration_ms").count()
    ).rows
    with_median = lookup_join(
        histogram,
        compute_medians(histogram, keys, "collection_duration_ms", "median_ms"),
        keys,
    )
    deviations = with_median.withColumn(
        "distance", F.expr("abs(collection_duration_ms - median_ms)")
    )
    baselines = compute_medians(
        deviations, [*keys, "median_ms"], "distance", "deviation_ms"
    ).filter("deviation_ms > 0")
    return (
        lookup_join(cycles, baselines, keys)
        .filter(f"collection_duration_ms > median_ms + {mad_threshold} * deviation_ms")
        .select(
            "metric_time",
            "source",
            "collection_duration_ms",
            "records_collected",
            "median_ms",
            "deviation_ms",
        )
    )

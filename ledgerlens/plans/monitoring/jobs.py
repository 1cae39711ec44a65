"""Jobs that report on collection health and run history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import monitoring, run_state
from ledgerlens.plans.defaults import AS_OF, output_store
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import COLLECTION_METRICS, COLLECTION_STATE, Table

STATE_LOG = Table(
    name="state_log",
    schema="event string, updated_at timestamp, is_running boolean, started_at timestamp, stopped_at timestamp, "
    "total_records bigint",
    sort_key=("updated_at",),
)


def run_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each collector's run status, stored totals and ingest rate."""
    return run_state.run_status(Store(spark, data_dir).read(COLLECTION_STATE), as_of)


def audit_ingest_rate(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the raw, unguarded ingest rate of every state version, to debug a rate reported by `run_status`."""
    df = run_state.with_ingest_rate(
        Store(spark, data_dir).read(COLLECTION_STATE), as_of
    )
    return df.select(
        "id",
        "seq",
        "total_records",
        "started_at",
        "end_time",
        "elapsed_seconds",
        "records_per_second",
    )


def limit_breaches(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check each collector against the safety limits of 10 minutes and 5 GiB."""
    return run_state.limit_breaches(
        Store(spark, data_dir).read(COLLECTION_STATE), as_of
    )


def state_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive run start and stop events from the cycle metrics, and write them to the state log table."""
    target = output_store(spark, out_dir, "state_log")
    target.replace(
        {
            STATE_LOG: run_state.run_history(
                Store(spark, data_dir).read(COLLECTION_METRICS)
            )
        }
    )
    return target.read(STATE_LOG)


def health_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report per-source and overall collection health over the last five minutes."""
    store = Store(spark, data_dir)
    recent_df = store.read(
        COLLECTION_METRICS,
        after=as_of - timedelta(seconds=monitoring.HEALTH_WINDOW_SECONDS),
    )
    return monitoring.health_report(recent_df, store.read(COLLECTION_STATE), as_of)


def source_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each source's cycles, records, durations and errors over the full history."""
    return monitoring.source_performance(
        Store(spark, data_dir).read(COLLECTION_METRICS)
    )


def recent_source_performance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate each source's cycles, records, durations and errors since an hour before ``as_of``."""
    recent_df = Store(spark, data_dir).read(
        COLLECTION_METRICS, after=as_of - timedelta(hours=1)
    )
    return monitoring.source_performance(recent_df)


def source_throughput(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each source's records per second of collection time, since ten minutes before ``as_of``."""
    recent_df = Store(spark, data_dir).read(
        COLLECTION_METRICS, after=as_of - timedelta(minutes=10)
    )
    return monitoring.source_throughput(recent_df)


def overall_ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall ingest rate: total records divided by the time between the first and last cycles."""
    return monitoring.overall_ingest_rate(
        Store(spark, data_dir).read(COLLECTION_METRICS)
    )


def recent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent failed cycles with their errors."""
    return monitoring.recent_errors(Store(spark, data_dir).read(COLLECTION_METRICS))


def slow_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest cycles that took more than one second."""
    return monitoring.slow_cycles(Store(spark, data_dir).read(COLLECTION_METRICS))


def collection_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures within a minute of each other into incidents, with their duration and main cause."""
    return monitoring.collection_incidents(
        Store(spark, data_dir).read(COLLECTION_METRICS)
    )


def cycle_duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles that were much slower than comparable cycles for the same source and day."""
    return monitoring.cycle_duration_anomalies(
        Store(spark, data_dir).read(COLLECTION_METRICS)
    )

"""Materialized views, updated incrementally with each batch of changes.

A view aggregates change rows with a ``sign`` of 1 for an insert and -1 for a retraction. Aggregates and deduplication
keys are kept in Spark's state store. There is no watermark, because rows count however late they arrive and some are
timestamped days ahead. State is stored in RocksDB, so its size does not drive memory use or batch duration.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import (
    union_chains,
    last_per_key,
    select_chain_columns,
    union_all,
)
from ledgerlens.distributed.pruning import build_pruning_filter
from ledgerlens.functions.numbers import rounded_ratio
from ledgerlens.functions.times import DAY, HOUR, elapsed_seconds, period_start
from ledgerlens.operators.monitoring import HEALTH_WINDOW_SECONDS, is_healthy
from ledgerlens.session import compute_metrics
from ledgerlens.sources import tables
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import ChainTable, Table

Frames = Mapping[Table, DataFrame]


@dataclass(frozen=True)
class ViewBatch:
    """A view's micro-batch of changes from ``source``, to be committed to ``target`` under ``name``."""

    name: str
    number: int
    source: Store
    target: Store


class View(ABC):
    """Incrementally maintain ``table`` and any ``helper_tables`` from changes to ``sources``."""

    table: Table
    sources: tuple[Table, ...]
    helper_tables: tuple[Table, ...] = ()
    # Maximum useful number of state partitions; 0 if the view keeps no state in Spark.
    state_partitions = 0
    # Whether the view also reports on stored files, so rows landed as plain Parquet must be written to a store first.
    needs_store = False

    @property
    def name(self) -> str:
        """The name used for the view's checkpoint and batches. Must be unique within a store."""
        return self.table.name

    @abstractmethod
    def contributions(self, changes: Frames) -> DataFrame:
        """Select the view's input from changes to any of its sources. Must not aggregate, as they may be streams."""

    def condensed(self, contributions_df: DataFrame) -> DataFrame:
        """Pre-aggregate the contributions into fewer rows with the same columns and the same effect on the view."""
        return contributions_df

    def updates(self, contributions_df: DataFrame, retracting: bool) -> DataFrame:
        """Return the stream of updates to pass to `save`. If ``retracting`` is False, every sign is 1."""
        return contributions_df

    def save(self, batch: ViewBatch, updates_df: DataFrame) -> None:
        """Commit a batch of updates. Evaluating them advances the state, so they must be evaluated exactly once."""
        batch.target.append(
            batch.name,
            {self.table: updates_df.withColumn("version", F.lit(batch.number))},
        )

    def result(self, store: Store) -> DataFrame:
        return store.read(self.table)


class Rollup(View):
    """A streaming aggregation in update mode: each batch writes a new version of only the keys it changed.

    The ``sums`` columns of the contributions must already be multiplied by ``sign``. A key's ``row_count`` is the sum
    of its signs, and keys whose rows have all been retracted are excluded from the result.
    """

    sums: tuple[str, ...]
    greatest: tuple[str, ...] = ()
    least: tuple[str, ...] = ()
    # The keys are time windows, so their cardinality does not grow with the row count.
    state_partitions = 16

    @abstractmethod
    def keys(self) -> list[Column | str]:
        """Return the grouping keys for the aggregation."""

    def condensed(self, contributions_df: DataFrame) -> DataFrame:
        sum_columns = (*self.sums, "sign")
        grouped = contributions_df.groupBy(
            [name for name in contributions_df.columns if name not in sum_columns]
        )
        return grouped.agg(*(F.sum(name).alias(name) for name in sum_columns))

    def updates(self, contributions_df: DataFrame, retracting: bool) -> DataFrame:
        max_exprs = (
            (
                _unretracted_min_or_max(name, rising=False)
                if retracting
                else F.max(name).alias(name)
            )
            for name in self.greatest
        )
        min_exprs = (
            (
                _unretracted_min_or_max(name, rising=True)
                if retracting
                else F.min(name).alias(name)
            )
            for name in self.least
        )
        sum_exprs = (F.sum(name).alias(name) for name in self.sums)
        return contributions_df.groupBy(*self.keys()).agg(
            F.sum("sign").alias("row_count"), *sum_exprs, *max_exprs, *min_exprs
        )

    def result(self, store: Store) -> DataFrame:
        return store.read(self.table).filter("row_count > 0")


def _unretracted_min_or_max(name: str, rising: bool) -> Column:
    """Return the minimum (if ``rising``) or maximum of the values inserted more often than retracted.

    Min and max are not invertible, so the state lists each batch's values with their net sign. When these are sorted by
    value with retractions first, the running total of the signs turns positive at the first value still present.
    """
    entries_sql = f"collect_list(if({name} IS NULL, NULL, struct({name} AS value, (sign > 0) = {rising} AS turn, sign)))"
    first_present_sql = f"""aggregate(
        sort_array({entries_sql}, {rising}),
        struct(0L AS total, nullif(max({name}), max({name})) AS value),
        (found, entry) -> if(found.total > 0, found, struct(found.total + entry.sign AS total, entry.value AS value)),
        found -> if(found.total > 0, found.value, NULL)
    )"""
    return F.expr(first_present_sql).alias(name)


def _versioned_table(name: str, key_schema: str, value_schema: str) -> Table:
    key_columns = tuple(field.split()[0] for field in key_schema.split(","))
    schema = f"{key_schema}, {value_schema}, version bigint"
    return Table(
        name=name,
        schema=schema,
        sort_key=key_columns,
        key=key_columns,
        version=("version",),
    )


class CurrentState(View):
    """The latest state of each collector. A late-arriving version does not overwrite a newer one."""

    table = tables.CURRENT_STATE
    sources = (tables.COLLECTION_STATE,)

    def contributions(self, changes: Frames) -> DataFrame:
        return changes[tables.COLLECTION_STATE].filter("sign > 0").drop("sign")

    def condensed(self, contributions_df: DataFrame) -> DataFrame:
        return last_per_key(contributions_df, self.table.key, self.table.version)

    def save(self, batch: ViewBatch, updates_df: DataFrame) -> None:
        super().save(batch, self.condensed(updates_df))


class DistinctBlocks(View):
    """Deduplicate blocks, however late a duplicate arrives, without reading back the output table.

    Competing blocks at the same position are distinct, so an emitted block is retained even if the source replaces it.
    """

    table = Table(
        name="distinct_blocks",
        schema="chain string, position bigint, block_hash string, timestamp timestamp, transaction_count bigint, "
        "collected_at timestamp",
        sort_key=("position", "chain"),
    )
    sources = tables.BLOCK_TABLES
    state_partitions = 1024

    def contributions(self, changes: Frames) -> DataFrame:
        inserts = {table: df.filter("sign > 0") for table, df in changes.items()}
        return union_chains(
            inserts, "block_hash", "timestamp", "transaction_count", "collected_at"
        )

    def condensed(self, contributions_df: DataFrame) -> DataFrame:
        return contributions_df.dropDuplicates(["chain", "position", "block_hash"])

    def updates(self, contributions_df: DataFrame, retracting: bool) -> DataFrame:
        return self.condensed(contributions_df)


class HourlyRollup(Rollup):
    """Block counts and declared transaction totals per chain and hour."""

    table = _versioned_table(
        "hourly_rollup",
        "hour timestamp, chain string",
        "row_count bigint, total_transactions bigint",
    )
    sources = tables.BLOCK_TABLES
    sums = ("total_transactions",)

    def contributions(self, changes: Frames) -> DataFrame:
        timestamped_df = union_chains(
            changes, "timestamp", "transaction_count", "sign"
        ).filter("timestamp IS NOT NULL")
        signed_transactions = F.expr(
            "sign * nvl(transaction_count, 0) AS total_transactions"
        )
        return timestamped_df.select(
            "chain",
            period_start("timestamp", HOUR).alias("hour"),
            signed_transactions,
            "sign",
        )

    def keys(self) -> list[Column | str]:
        return ["chain", F.window("hour", "1 hour")]

    def updates(self, contributions_df: DataFrame, retracting: bool) -> DataFrame:
        return (
            super()
            .updates(contributions_df, retracting)
            .withColumn("hour", F.col("window.start"))
        )

    def result(self, store: Store) -> DataFrame:
        return (
            super()
            .result(store)
            .selectExpr(
                "chain", "hour", "row_count AS block_count", "total_transactions"
            )
        )


class SourceHealth(Rollup):
    """Health metrics per source over a five-minute window that slides every minute."""

    table = _versioned_table(
        "source_health",
        "period_end timestamp, source string",
        "row_count bigint, last_collect timestamp, records bigint, errors bigint, duration_ms bigint",
    )
    sources = (tables.COLLECTION_METRICS,)
    sums = ("records", "errors", "duration_ms")
    greatest = ("last_collect",)

    def contributions(self, changes: Frames) -> DataFrame:
        return changes[tables.COLLECTION_METRICS].selectExpr(
            "source",
            "metric_time AS last_collect",
            "sign * records_collected AS records",
            "sign * error_count AS errors",
            "sign * collection_duration_ms AS duration_ms",
            "sign",
        )

    def keys(self) -> list[Column | str]:
        return [
            "source",
            F.window("last_collect", f"{HEALTH_WINDOW_SECONDS} seconds", "1 minute"),
        ]

    def updates(self, contributions_df: DataFrame, retracting: bool) -> DataFrame:
        return (
            super()
            .updates(contributions_df, retracting)
            .withColumn("period_end", F.col("window.end"))
        )

    def result(self, store: Store) -> DataFrame:
        avg_duration = rounded_ratio("duration_ms", "row_count").alias(
            "avg_duration_ms"
        )
        healthy = is_healthy(
            elapsed_seconds("last_collect", "period_end"), "errors"
        ).alias("healthy")
        windows_df = super().result(store)
        return windows_df.select(
            "source",
            "period_end",
            "last_collect",
            "records",
            "errors",
            avg_duration,
            healthy,
        )


class QualityAlerts(Rollup):
    """One alert per source and five-minute tumbling window in which at least ``threshold`` records failed validation."""

    table = _versioned_table(
        "quality_alerts",
        "period_start timestamp, source string",
        "row_count bigint, total_issues bigint, worst_score double, first_detected_at timestamp, raised boolean",
    )
    sources = (tables.DATA_QUALITY,)
    sums = ("total_issues",)
    least = ("worst_score", "first_detected_at")

    def __init__(self, threshold: int = 5) -> None:
        self.threshold = threshold

    def contributions(self, changes: Frames) -> DataFrame:
        failed_df = changes[tables.DATA_QUALITY].filter("issue_count > 0")
        return failed_df.selectExpr(
            "source",
            "detected_at AS first_detected_at",
            "quality_score AS worst_score",
            "sign * bigint(issue_count) AS total_issues",
            "sign",
        )

    def keys(self) -> list[Column | str]:
        return ["source", F.window("first_detected_at", "5 minutes")]

    def updates(self, contributions_df: DataFrame, retracting: bool) -> DataFrame:
        derived_columns = {
            "period_start": F.col("window.start"),
            "raised": F.col("row_count") >= self.threshold,
        }
        return (
            super().updates(contributions_df, retracting).withColumns(derived_columns)
        )

    def result(self, store: Store) -> DataFrame:
        alerts_df = super().result(store).filter("raised")
        return alerts_df.selectExpr(
            "source",
            "period_start",
            "row_count AS failed_records",
            *self.sums,
            *self.least,
        )


class RunningTotals(View):
    """Row counts, latest collection time and size in bytes of ``source_tables``, per chain."""

    state_partitions = 1
    needs_store = True

    def __init__(self, name: str, source_tables: tuple[ChainTable, ...]) -> None:
        value_schema = "blocks bigint, transactions bigint, last_collected_at timestamp, total_size_bytes bigint"
        self.table = _versioned_table(name, "source string", value_schema)
        self.sources = source_tables

    def contributions(self, changes: Frames) -> DataFrame:
        return union_all(
            select_chain_columns(table, df, "collected_at", "sign").selectExpr(
                "chain",
                f"sign * {int(table.record_type == 'block')}L AS blocks",
                f"sign * {int(table.record_type != 'block')}L AS transactions",
                "if(sign > 0, unix_micros(collected_at), NULL) AS last_added",
                "if(sign < 0, unix_micros(collected_at), NULL) AS last_retracted",
            )
            for table, df in changes.items()
        )

    def condensed(self, contributions_df: DataFrame) -> DataFrame:
        return contributions_df.groupBy("chain").agg(
            *(F.sum(name).alias(name) for name in ("blocks", "transactions")),
            *(F.max(name).alias(name) for name in ("last_added", "last_retracted")),
        )

    def updates(self, contributions_df: DataFrame, retracting: bool) -> DataFrame:
        return self.condensed(contributions_df)

    def save(self, batch: ViewBatch, updates_df: DataFrame) -> None:
        """Commit at most one row per chain. Source tables are scanned only if a chain's latest record was retracted."""
        sql_rows = []
        for (
            chain,
            blocks,
            transactions,
            last_collected,
            last_retracted,
        ) in updates_df.collect():
            chain_tables = [table for table in self.sources if table.source == chain]
            if last_collected is not None and last_collected == last_retracted:
                last_collected = _find_max_collected_at(
                    union_chains(batch.source.read_each(*chain_tables), "collected_at"),
                    last_collected,
                )
            timestamp_sql = f"timestamp_micros({'NULL' if last_collected is None else last_collected})"
            sql_rows.append(
                f"('{chain}', {blocks}L, {transactions}L, {timestamp_sql}, {sum(map(batch.source.size, chain_tables))}L)"
            )
        if sql_rows:
            totals_df = batch.target.spark.sql(f"VALUES {', '.join(sql_rows)}").toDF(
                *self.table.columns[:-1]
            )
            super().save(batch, totals_df.coalesce(1))

    def result(self, store: Store) -> DataFrame:
        totals_df = store.read(self.table).withColumn(
            "total_records", F.expr("blocks + transactions")
        )
        output_columns = (
            "source",
            "blocks",
            "transactions",
            "total_records",
            "last_collected_at",
            "total_size_bytes",
        )
        return totals_df.filter("total_records > 0").select(*output_columns)


def _find_max_collected_at(df: DataFrame, upper_bound: int) -> int | None:
    """Return the maximum ``collected_at`` in microseconds, searching near ``upper_bound`` first to skip most files."""
    for candidates_df in (
        df.filter(f"collected_at >= timestamp_micros({upper_bound - DAY * 10**6})"),
        df,
    ):
        if (
            max_micros := compute_metrics(
                candidates_df, last="max(unix_micros(collected_at))"
            )["last"]
        ) is not None:
            return max_micros
    return None


class SlotCompleteness(View):
    """Track which Solana slots have a block and its declared number of distinct transactions, up to the sample size.

    Blocks and transactions may arrive in any order and with any delay. There are too many signatures for a state store,
    so inserts and retractions are logged in a helper table, from which each batch reads only its own slot range. In
    that table, a block is a row with a null signature.
    """

    table = _versioned_table(
        "slot_completeness",
        "slot bigint",
        "has_block boolean, declared bigint, seen bigint",
    )
    arrivals = Table(
        name="slot_arrivals",
        schema="slot bigint, signature string, declared bigint, sign bigint",
        sort_key=("slot",),
    )
    sources = (tables.SOLANA_BLOCKS, tables.SOLANA_TRANSACTIONS)
    helper_tables = (arrivals,)

    def contributions(self, changes: Frames) -> DataFrame:
        projections = {
            tables.SOLANA_BLOCKS: (
                "string(NULL) AS signature",
                "transaction_count AS declared",
            ),
            tables.SOLANA_TRANSACTIONS: ("signature", "bigint(NULL) AS declared"),
        }
        return union_all(
            df.selectExpr("slot", *projections[table], "sign")
            for table, df in changes.items()
        )

    def save(self, batch: ViewBatch, updates_df: DataFrame) -> None:
        store = batch.target
        key_columns = ["slot", "signature", "declared"]
        with store.attempt(batch.name) as attempt:
            attempt.write(
                {
                    self.arrivals: updates_df.groupBy(key_columns).agg(
                        F.sum("sign").alias("sign")
                    )
                }
            )
            parts = [*store.live_parts(self.arrivals), attempt.name]
            arrivals_df = store.scan(self.arrivals, parts).withColumn(
                "touched", F.col("batch") == attempt.name
            )
            # Pruning costs an extra pass over the batch, so skip it if a single task can read the whole table.
            is_small = store.tasks_for(self.arrivals, parts) == 1
            candidates_df = (
                arrivals_df.coalesce(1)
                if is_small
                else arrivals_df.filter(
                    build_pruning_filter(attempt.read(self.arrivals), "slot")
                )
            )
            records_df = candidates_df.groupBy(key_columns).agg(
                F.expr("sum(sign) > 0 AS present"), F.expr("any(touched) touched")
            )
            slots_df = records_df.groupBy("slot").agg(
                F.expr("any(present AND signature IS NULL) AS has_block"),
                F.expr("max(if(present, declared, NULL)) AS declared"),
                F.expr("count_if(present AND signature IS NOT NULL) AS seen"),
                F.expr("any(touched) AS touched"),
            )
            attempt.write(
                {
                    self.table: slots_df.filter("touched").withColumn(
                        "version", F.lit(batch.number)
                    )
                }
            )

    def result(self, store: Store) -> DataFrame:
        expected_sql = f"if(declared IS NULL, NULL, least(declared, {tables.SAMPLE_SIZES['solana']}))"
        slots_df = store.read(self.table).filter("has_block OR seen > 0")
        return slots_df.selectExpr(
            "slot",
            "has_block",
            f"{expected_sql} AS expected",
            "seen",
            f"(seen >= {expected_sql}) <=> true AS complete",
        )


RUNNING_TOTALS = RunningTotals("running_totals", tables.BITCOIN_AND_SOLANA_TABLES)
CHAIN_TOTALS = RunningTotals("chain_totals", tables.CHAIN_TABLES)
VIEWS = {
    view.name: view
    for view in (
        CurrentState(),
        DistinctBlocks(),
        HourlyRollup(),
        SourceHealth(),
        QualityAlerts(),
        SlotCompleteness(),
        RUNNING_TOTALS,
        CHAIN_TOTALS,
    )
}

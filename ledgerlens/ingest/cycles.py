"""Polling metrics derived from raw responses: cycle statistics, endpoint latency and backlog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import ChainFrames, union_chains, union_all
from ledgerlens.functions.numbers import estimated_percentiles, total
from ledgerlens.functions.times import truncate_to_second
from ledgerlens.ingest.chain import Chain
from ledgerlens.ingest.reading import decoded_once
from ledgerlens.sources.scratch import create_snapshot
from ledgerlens.sources.tables import QUARANTINE

ResponseFrames = Mapping[Chain, DataFrame]

_POSITIONS_PER_RANGE = 100_000


def classify_responses(responses_by_chain: ResponseFrames) -> DataFrame:
    """Classify each distinct response as 'ok', 'absent' or 'error' according to its chain's protocol."""
    return union_all(
        chain.outcomes(df).selectExpr(
            f"'{chain.name}' AS chain", "response_id", "kind", "cycle_id", "outcome"
        )
        for chain, df in responses_by_chain.items()
    ).distinct()


def get_quarantined_responses(source: str, decoded_df: DataFrame) -> DataFrame:
    """Return the distinct failed or malformed responses in full, with their quarantine ``reason``."""
    return (
        decoded_df.filter("reason IS NOT NULL")
        .withColumn("source", F.lit(source))
        .select(QUARANTINE.columns)
        .distinct()
    )


def summarize_quarantine(responses_by_chain: ResponseFrames) -> DataFrame:
    """Return the count and fetch time range of quarantined responses per chain, kind and reason."""
    decoded_df = union_all(
        chain.decode(df).select(
            F.lit(chain.name).alias("chain"),
            "kind",
            "reason",
            "response_id",
            "fetched_at",
        )
        for chain, df in responses_by_chain.items()
    )
    return (
        decoded_df.filter("reason IS NOT NULL")
        .distinct()
        .groupBy("chain", "kind", "reason")
        .agg(
            F.count("*").alias("responses"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def aggregate_cycle_metrics(
    source: str,
    decoded_df: DataFrame,
    stored_dfs: Iterable[DataFrame],
    retracted_dfs: Iterable[DataFrame] = (),
) -> DataFrame:
    """Aggregate start time, durations, errors and net record count (stored minus retracted) per cycle.

    Idle cycles are included. ``highest_position`` is the maximum ``position`` among stored records with that column.
    """
    error_message = F.when(
        F.col("fails_cycle"), F.concat_ws(": ", "kind", "reason", "error")
    ).alias("message")
    responses_df = decoded_df.select(
        "cycle_id", "response_id", "fetched_at", "duration_ms", error_message
    ).distinct()
    signed_inputs = (
        (0, [responses_df.withColumn("position", F.lit(None).cast("bigint"))]),
        (1, stored_dfs),
        (-1, retracted_dfs),
    )
    count_dfs = (
        df.withColumn("records", F.lit(sign))
        for sign, dfs in signed_inputs
        for df in dfs
    )
    required_columns = {*responses_df.columns, "position", "records"}
    cycles_df = (
        union_all(
            df.select(*sorted(required_columns.intersection(df.columns)))
            for df in count_dfs
        )
        .groupBy("cycle_id")
        .agg(
            F.expr(f"{truncate_to_second('min(fetched_at)')} AS metric_time"),
            total("records").alias("records_collected"),
            F.sum("duration_ms").alias("collection_duration_ms"),
            F.expr("least(count(message), 1) AS error_count"),
            F.expr("coalesce(min(message), '') AS error_message"),
            F.max("duration_ms").alias("slowest_response_ms"),
            F.max("position").alias("highest_position"),
        )
    )
    return cycles_df.select(F.lit(source).alias("source"), "*")


def compute_cycle_metrics(chain: Chain, responses_df: DataFrame) -> DataFrame:
    """Run `aggregate_cycle_metrics` over all responses and eagerly materialize the result."""
    with decoded_once(chain, responses_df) as decoded:
        accepted_df = chain.accept(decoded.rows)
        blocks_df = chain.block_rows(accepted_df).withColumnRenamed(
            chain.blocks.position, "position"
        )
        stored_dfs = [blocks_df, chain.transaction_rows(accepted_df, decoded.rows)]
        return create_snapshot(
            aggregate_cycle_metrics(chain.name, decoded.rows, stored_dfs)
        ).rows


def merge_cycle_metrics(batch_metrics_df: DataFrame) -> DataFrame:
    """Merge per-batch `aggregate_cycle_metrics` results into one row per source and cycle."""
    return batch_metrics_df.groupBy("source", "cycle_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("records_collected", "records_added", "collection_duration_ms")
        ),
        F.expr("min(metric_time) AS metric_time"),
        F.expr("max(error_count) AS error_count"),
        F.expr("nvl(min(nullif(error_message, '')), '') AS error_message"),
    )


def endpoint_latency(responses_by_chain: ResponseFrames) -> DataFrame:
    """Compute total, rate-limited and failed response counts and latency percentiles per chain and request kind."""
    responses_df = union_all(
        df.selectExpr(
            f"'{chain.name}' AS chain",
            "kind",
            "response_id",
            "duration_ms",
            "http_status = 429 AS rate_limited",
            "error IS NOT NULL OR (http_status >= 400 AND http_status != 404) AS failed",
        )
        for chain, df in responses_by_chain.items()
    ).distinct()
    return responses_df.groupBy("chain", "kind").agg(
        F.count("*").alias("responses"),
        F.count_if("rate_limited").alias("rate_limited"),
        F.count_if("failed").alias("failures"),
        *estimated_percentiles(
            "duration_ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
        ),
    )


def compute_collection_lag(
    responses_by_chain: ResponseFrames, blocks_by_chain: ChainFrames
) -> DataFrame:
    """Return the highest stored position, highest reported tip and lag in blocks for each chain with a known tip.

    A chain with no stored blocks starts at its tip, so it is one block behind.
    """
    return (
        union_all(
            [union_chains(blocks_by_chain), get_reported_tips(responses_by_chain)]
        )
        .groupBy("chain")
        .agg(F.max("position").alias("last_stored"), F.max("tip").alias("tip"))
        .filter("tip IS NOT NULL")
        .withColumn(
            "blocks_behind",
            F.expr("if(last_stored >= tip, 0, coalesce(tip - last_stored, 1))"),
        )
    )


def get_reported_tips(responses_by_chain: ResponseFrames) -> DataFrame:
    """Return the ``chain``, ``cycle_id`` and nullable ``tip`` of each successful tip response."""
    success_filter = "kind = 'tip' AND error IS NULL AND http_status < 400"
    tip_dfs = (
        chain.tips(df.filter(success_filter)).withColumn("chain", F.lit(chain.name))
        for chain, df in responses_by_chain.items()
    )
    return union_all(tip_dfs)


def list_pending_positions(lag_df: DataFrame) -> DataFrame:
    """Expand the output of `compute_collection_lag` into one row per missing position.

    The backlog is split into ranges, which are repartitioned across the cluster before being exploded.
    """
    step = _POSITIONS_PER_RANGE
    ranges_df = lag_df.filter("blocks_behind > 0").withColumn(
        "first", F.explode(F.expr(f"sequence(tip - (blocks_behind - 1), tip, {step})"))
    )
    repartitioned_df = ranges_df.repartition(
        lag_df.sparkSession.sparkContext.defaultParallelism, "first"
    )
    position = F.explode(
        F.expr(f"sequence(first, first + least(tip - first, {step - 1}))")
    ).alias("position")
    return repartitioned_df.select(
        "chain", position, "last_stored", "tip", "blocks_behind"
    )

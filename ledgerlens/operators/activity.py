"""Activity time series and cross-chain comparisons.

Window functions here run on per-period counts, so their input size is bounded by the time range, not the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import ChainFrames, union_chains, union_all
from ledgerlens.functions.numbers import rounded_ratio, total
from ledgerlens.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    WEEK,
    boundaries_between,
    elapsed_seconds,
    period_start,
    seconds_between,
    utc_date,
)

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY, "week": WEEK}


def _counts_per_period(frames: ChainFrames, grain: str) -> DataFrame:
    timestamped_df = union_chains(frames, "timestamp").filter("timestamp IS NOT NULL")
    period = period_start("timestamp", GRAINS[grain]).alias(grain)
    return timestamped_df.groupBy("chain", period).agg(
        F.count("*").alias("transactions")
    )


def _aggregate_per_chain(frames: ChainFrames, *aggregates: Column) -> DataFrame:
    """Aggregate each table, even if empty, to one row labelled with its chain's display name."""
    return union_all(
        df.agg(F.lit(table.source.capitalize()).alias("chain"), *aggregates)
        for table, df in frames.items()
    )


def _span_seconds() -> Column:
    return seconds_between(F.min("timestamp"), F.max("timestamp"))


def activity_by_period(transactions: ChainFrames) -> DataFrame:
    """Return ranked transaction counts per chain by minute, hour, day and week, all rolled up from minute counts."""
    grains = F.explode(
        F.create_map(*(F.lit(item) for entry in GRAINS.items() for item in entry))
    )
    period_counts = (
        _counts_per_period(transactions, "minute")
        .select("*", grains.alias("grain", "length"))
        .groupBy(
            "chain",
            "grain",
            period_start("minute", F.col("length")).alias("period_start"),
        )
        .agg(F.sum("transactions").alias("transactions"))
    )
    rank_window = Window.partitionBy("chain", "grain").orderBy(
        F.desc("transactions"), "period_start"
    )
    return period_counts.withColumn("peak_rank", F.row_number().over(rank_window))


def moving_average(transactions: ChainFrames, hours: int = 24) -> DataFrame:
    """Return hourly transaction counts with a trailing moving average. Hours without transactions count as zero."""
    trailing_window = (
        Window.partitionBy("chain")
        .orderBy(F.unix_seconds("hour"))
        .rangeBetween((1 - hours) * HOUR, 0)
    )
    hourly_counts = _counts_per_period(transactions, "hour")
    return hourly_counts.withColumn(
        "moving_avg", F.sum("transactions").over(trailing_window) / hours
    )


def chain_throughput(blocks: ChainFrames) -> DataFrame:
    """Compute declared transactions per block and per second, and blocks per hour, over each chain's time range."""
    chain_stats = _aggregate_per_chain(
        blocks,
        total("transaction_count").alias("total_transactions"),
        F.count("*").alias("total_blocks"),
        _span_seconds().alias("span"),
    )
    return chain_stats.filter("total_blocks > 0").select(
        "chain",
        "total_transactions",
        "total_blocks",
        rounded_ratio("total_transactions", "total_blocks").alias("avg_tx_per_block"),
        rounded_ratio("total_transactions", "span").alias("tx_per_second"),
        F.expr("try_divide(3600 * total_blocks, span) AS blocks_per_hour"),
    )


def transactions_per_block(blocks: ChainFrames) -> DataFrame:
    """Return the mean declared transaction count per block for each chain, ignoring nulls."""
    return _aggregate_per_chain(
        blocks, F.avg("transaction_count").alias("avg_tx_per_block")
    )


def transaction_throughput(transactions: ChainFrames) -> DataFrame:
    """Compute stored transactions per second. This is lower than `chain_throughput` when blocks are sampled."""
    return _aggregate_per_chain(
        transactions,
        F.count("*").alias("total_transactions"),
        F.try_divide(F.count("*"), _span_seconds()).alias("tx_per_second"),
    )


def block_rate(blocks: ChainFrames) -> DataFrame:
    """Compute blocks per hour from the number of minute boundaries between each chain's first and last block."""
    chain_stats = _aggregate_per_chain(
        blocks,
        F.count("*").alias("blocks"),
        F.min("timestamp").alias("first_block"),
        F.max("timestamp").alias("last_block"),
    )
    chain_spans = chain_stats.withColumn(
        "minutes_spanned", boundaries_between("first_block", "last_block", MINUTE)
    )
    return chain_spans.withColumn(
        "blocks_per_hour", rounded_ratio("blocks", "minutes_spanned", times=60)
    )


def transaction_velocity(transactions: ChainFrames, window_seconds: int) -> DataFrame:
    """Compute transactions per second for each non-empty chain, assuming the input covers ``window_seconds``."""
    return (
        union_chains(transactions)
        .groupBy(F.col("chain").alias("source"))
        .agg(F.count("*").alias("transactions"))
        .withColumn(
            "tx_per_second", rounded_ratio("transactions", F.lit(window_seconds))
        )
    )


def daily_scorecard(
    blocks: ChainFrames,
    transactions: ChainFrames,
    metrics: DataFrame,
    quality_log: DataFrame,
) -> DataFrame:
    """Aggregate activity, fees, late arrivals, collection errors and quality findings by chain and day.

    The inputs are aggregated separately and unioned to avoid a join.
    """

    def aggregate_daily(
        df: DataFrame, time_col: str, **aggregates: Column
    ) -> DataFrame:
        by_day = df.filter(F.isnotnull(time_col)).groupBy(
            "chain", utc_date(time_col).alias("day")
        )
        return by_day.agg(*(expr.alias(name) for name, expr in aggregates.items()))

    def filter_to_chains(df: DataFrame) -> DataFrame:
        return df.filter(
            F.col("source").isin([table.source for table in blocks])
        ).withColumnRenamed("source", "chain")

    daily_stats = union_all(
        [
            aggregate_daily(
                union_chains(blocks, "timestamp", "transaction_count"),
                "timestamp",
                blocks=F.count("*"),
                declared_transactions=F.sum("transaction_count"),
            ),
            aggregate_daily(
                union_chains(transactions, "timestamp", "fee", "collected_at"),
                "timestamp",
                transactions=F.count("*"),
                total_fees=F.sum("fee"),
                late_transactions=F.count_if(
                    elapsed_seconds("timestamp", "collected_at") > HOUR
                ),
            ),
            aggregate_daily(
                filter_to_chains(metrics),
                "metric_time",
                cycles=F.count("*"),
                collection_errors=F.sum("error_count"),
            ),
            aggregate_daily(
                filter_to_chains(quality_log),
                "detected_at",
                quality_findings=F.count("*"),
            ),
        ]
    )
    return daily_stats.groupBy("chain", "day").agg(
        *(total(name).alias(name) for name in daily_stats.drop("chain", "day").columns)
    )

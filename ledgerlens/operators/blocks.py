"""Block production metrics: size, timing, difficulty, skipped slots and gas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import ChainFrames, top_n, union_all
from ledgerlens.distributed.sequences import position_bucket, with_previous
from ledgerlens.functions.numbers import total, wide_sum
from ledgerlens.functions.times import HOUR, period_start, seconds_between, utc_date
from ledgerlens.operators.integrity import stored_positions

DIFFICULTY_PERIOD_BLOCKS = 2016
CLOCK_ERROR_SECONDS = 2 * HOUR

_PARENT_FILTER_CELLS = 1 << 21


def daily_block_size(blocks: DataFrame) -> DataFrame:
    """Return Bitcoin's daily mean and maximum block size, mean weight and mean transaction count, oldest first."""
    return (
        blocks.filter("timestamp IS NOT NULL")
        .groupBy(utc_date("timestamp").alias("day"))
        .agg(
            F.avg("size").alias("avg_size_bytes"),
            F.avg("weight").alias("avg_weight"),
            F.max("size").alias("max_size_bytes"),
            F.avg("transaction_count").alias("avg_tx_count"),
        )
        .orderBy("day")
    )


def hourly_block_activity(blocks: DataFrame, hours: int = 24) -> DataFrame:
    """Return block and declared transaction counts for the most recent hours that contain blocks."""
    hourly_counts = (
        blocks.filter("timestamp IS NOT NULL")
        .groupBy(period_start("timestamp", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("blocks"),
            total("transaction_count").alias("transactions"),
        )
    )
    return top_n(hourly_counts, hours, by="hour")


def mining_profile(blocks: DataFrame) -> DataFrame:
    """Return Bitcoin's mean difficulty, maximum nonce and exact distinct count of Merkle roots."""
    return blocks.agg(
        F.try_divide(
            wide_sum("difficulty").cast("double"), F.count("difficulty")
        ).alias("avg_difficulty"),
        F.max("nonce").alias("max_nonce"),
        F.count_distinct("merkle_root").alias("unique_merkle_roots"),
    )


def difficulty_trend(blocks: DataFrame) -> DataFrame:
    """Return Bitcoin's difficulty per adjustment period and its percentage change from the previous stored period."""
    period = F.expr(
        f"(block_height - pmod(block_height, {DIFFICULTY_PERIOD_BLOCKS})) DIV {DIFFICULTY_PERIOD_BLOCKS}"
    )
    period_stats = (
        blocks.filter("difficulty >= 1")
        .groupBy(period.alias("period"))
        .agg(
            F.count_distinct("block_height").alias("heights"),
            F.max("difficulty").alias("difficulty"),
        )
    )
    return with_previous(period_stats, [], "period", "difficulty").selectExpr(
        *period_stats.columns,
        "previous.period AS previous_period",
        "100 * double(difficulty - previous.difficulty) / previous.difficulty AS change_percent",
    )


def skipped_slot_profile(blocks: DataFrame) -> DataFrame:
    """Return Solana's mean skipped slots per block and total skipped slots since genesis."""
    return blocks.selectExpr(
        "avg(double(slot) - parent_slot - 1) AS avg_skipped_slots",
        "max(slot - block_height) AS total_skipped_slots",
        "count(*) AS total_blocks",
    )


def largest_slot_gaps(
    blocks: DataFrame, limit: int = 10, min_skipped_slots: int = 5
) -> DataFrame:
    """Return the Solana blocks preceded by the most skipped slots."""
    gaps = blocks.selectExpr(
        "slot", "parent_slot", "slot - parent_slot - 1 AS skipped_slots", "timestamp"
    )
    return top_n(
        gaps.filter(F.col("skipped_slots") >= min_skipped_slots),
        limit,
        by="skipped_slots",
    )


def slot_intervals(blocks: DataFrame) -> DataFrame:
    """Return each stored slot with the seconds elapsed since the previous stored slot."""
    return _with_previous_slot_interval(
        with_previous(_slot_times(blocks), [], "slot", "timestamp")
    )


def latest_slot_intervals(blocks: DataFrame, limit: int = 100) -> DataFrame:
    """Return `slot_intervals` for the highest slots, sorting only the top ``limit + 1`` rows."""
    latest_slots = top_n(_slot_times(blocks), limit + 1, by="slot")
    previous = F.lag(F.struct("slot", "timestamp")).over(Window.orderBy("slot"))
    return top_n(
        _with_previous_slot_interval(latest_slots.withColumn("previous", previous)),
        limit,
        by="slot",
    )


def _slot_times(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("slot").agg(F.min("timestamp").alias("timestamp"))


def _with_previous_slot_interval(slots: DataFrame) -> DataFrame:
    return slots.select(
        "slot",
        "timestamp",
        F.col("previous.slot").alias("previous_slot"),
        seconds_between("previous.timestamp", "timestamp").alias(
            "seconds_since_previous"
        ),
    )


def block_intervals(blocks: ChainFrames) -> DataFrame:
    """Return the ``seconds`` between each position and its parent, omitting positions whose parent is not stored.

    The parent is almost always the preceding position, found with a lag window over each position bucket. Only the
    first row of a bucket and rows with an earlier parent need a join, and the parent side of that join is pruned by a
    fixed-size hash filter.
    """
    timestamped_df = stored_positions(blocks).filter(
        "position IS NOT NULL AND timestamp IS NOT NULL"
    )
    # The generator acts as a pushdown barrier, so all downstream branches reuse one scan and one shuffle.
    positions = timestamped_df.selectExpr("inline(array(struct(*)))")
    bucket_window = Window.partitionBy("chain", position_bucket("position")).orderBy(
        "position"
    )
    lagged_df = positions.withColumn(
        "previous", F.lag(F.struct("position", "timestamp")).over(bucket_window)
    )
    adjacent_df = lagged_df.filter("previous.position = parent").withColumn(
        "parent_time", F.col("previous.timestamp")
    )

    unmatched_df = lagged_df.filter("parent < nvl(previous.position, position)")
    hash_bucket = F.pmod(
        F.xxhash64("chain", "parent"), F.lit(_PARENT_FILTER_CELLS)
    ).alias("cell")
    parents = positions.selectExpr(
        "chain", "position AS parent", "timestamp AS parent_time"
    ).select("*", hash_bucket)
    joined_df = unmatched_df.join(
        parents.join(
            F.broadcast(unmatched_df.select(hash_bucket).distinct()), "cell", "semi"
        ),
        ["chain", "parent"],
    )
    seconds = seconds_between("parent_time", "timestamp").alias("seconds")
    return union_all(
        df.select("chain", "position", seconds) for df in (adjacent_df, joined_df)
    )


def block_time_consistency(blocks: ChainFrames) -> DataFrame:
    """Rank chains by the coefficient of variation of their block intervals, excluding clock errors."""
    # The median keeps one counter per distinct value; this filter caps the cardinality at 14,401.
    valid_intervals = block_intervals(blocks).filter(
        F.abs("seconds") <= CLOCK_ERROR_SECONDS
    )
    chain_stats = valid_intervals.groupBy("chain").agg(
        F.count("*").alias("intervals"),
        F.avg("seconds").alias("mean_seconds"),
        F.median("seconds").alias("median_seconds"),
        F.stddev_pop("seconds").alias("stddev_seconds"),
    )
    rank_window = Window.orderBy(F.asc_nulls_last("variation"), "chain")
    variation_df = chain_stats.withColumn(
        "variation", F.expr("if(mean_seconds > 0, stddev_seconds / mean_seconds, NULL)")
    )
    return variation_df.coalesce(1).withColumn(
        "consistency_rank", F.row_number().over(rank_window)
    )


def gas_utilization(blocks: DataFrame) -> DataFrame:
    """Return Ethereum's hourly gas usage as a fraction of the gas limit."""
    return (
        blocks.groupBy(period_start("timestamp", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("blocks"),
            F.sum("gas_used").alias("gas_used"),
            F.sum("gas_limit").alias("gas_limit"),
        )
        .withColumn("utilization", F.try_divide("gas_used", "gas_limit"))
    )

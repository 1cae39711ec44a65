"""Transaction fee analytics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import ChainFrames, union_chains, union_all
from ledgerlens.distributed.joins import find_hot_keys, lookup_join
from ledgerlens.distributed.medians import ranked_median, with_cumulative_counts
from ledgerlens.functions.numbers import (
    WIDE_INTEGER,
    estimated_percentiles,
    rounded_mean,
    rounded_ratio,
    total,
    wide_sum,
)
from ledgerlens.functions.times import utc_date
from ledgerlens.sources.scratch import create_snapshot

FULL_BLOCK_WEIGHT = 4_000_000


@dataclass(frozen=True)
class Currency:
    """A chain's base unit, units per coin, USD price per coin, and the decimal places used for USD fees."""

    unit: str
    units_per_coin: int
    usd_per_coin: int | Decimal
    usd_digits: int


# Illustrative prices; pass current ones to `fee_comparison`.
CURRENCIES = {
    "bitcoin": Currency("Satoshi", 10**8, 45_000, 4),
    "solana": Currency("Lamport", 10**9, 100, 6),
}


def fee_statistics(transactions: DataFrame) -> DataFrame:
    """Compute the min, max, mean, exact median and total fee from a fee histogram built in a single pass."""
    ranked = with_cumulative_counts(
        transactions.filter("fee IS NOT NULL").groupBy("fee").count(), [], "fee"
    )
    fee_sum_sql = f"sum(CAST(fee AS {WIDE_INTEGER}) * `count`)"
    return ranked.agg(
        F.min("fee").alias("min_fee"),
        F.max("fee").alias("max_fee"),
        F.expr(f"double({fee_sum_sql}) / sum(`count`) AS avg_fee"),
        ranked_median("fee").alias("median_fee"),
        F.expr(f"nvl(bigint({fee_sum_sql}), 0) AS total_fees"),
    )


def daily_fee_volume(transactions: DataFrame) -> DataFrame:
    """Return the transaction count, total fees and mean fee per day, oldest first."""
    return (
        transactions.filter("timestamp IS NOT NULL")
        .groupBy(utc_date("timestamp").alias("day"))
        .agg(
            F.count("*").alias("transaction_count"),
            total("fee").alias("total_fees"),
            F.avg("fee").alias("avg_fee"),
        )
        .orderBy("day")
    )


def daily_fee_percentiles(transactions: ChainFrames) -> DataFrame:
    """Return approximate p50, p90 and p99 fees per chain and day."""
    return (
        union_chains(transactions, "timestamp", "fee")
        .filter("fee IS NOT NULL AND timestamp IS NOT NULL")
        .groupBy("chain", utc_date("timestamp").alias("day"))
        .agg(
            F.count("*").alias("transactions"),
            *estimated_percentiles(
                "fee", {"p50_fee": 0.5, "p90_fee": 0.9, "p99_fee": 0.99}
            ),
        )
    )


def fee_comparison(
    transactions: ChainFrames, currencies: Mapping[str, Currency] = CURRENCIES
) -> DataFrame:
    """Return each chain's mean fee in its base unit and in USD. Chains with no transactions still get a row."""

    def summarize_chain_fees(source: str, df: DataFrame) -> DataFrame:
        currency = currencies[source]
        dollars, coins = currency.usd_per_coin.as_integer_ratio()
        divisor = F.count("fee").cast(WIDE_INTEGER) * (coins * currency.units_per_coin)
        return df.agg(
            F.lit(source.capitalize()).alias("chain"),
            F.lit(currency.unit).alias("unit"),
            rounded_mean("fee").alias("avg_fee"),
            rounded_ratio(
                wide_sum("fee"), divisor, currency.usd_digits, times=dollars
            ).alias("approx_usd"),
        )

    return union_all(
        summarize_chain_fees(table.source, df) for table, df in transactions.items()
    )


def utxo_profile(transactions: DataFrame) -> DataFrame:
    """Return the mean input count, output count, fee and fee rates of Bitcoin transactions.

    Fee rates are computed per transaction and then averaged.
    """
    # Round to 9 decimals first so floating-point error in the sum cannot change how an exact half is rounded.
    mean_rate_template = (
        "round(round(avg(if(size > 0 AND weight > 0, fee / {}, NULL)), 9), 4)"
    )
    return transactions.agg(
        rounded_mean("input_count").alias("avg_inputs"),
        rounded_mean("output_count").alias("avg_outputs"),
        rounded_mean("fee").alias("avg_fee"),
        F.expr(mean_rate_template.format("size")).alias("satoshi_per_byte"),
        F.expr(mean_rate_template.format("weight")).alias("satoshi_per_weight_unit"),
    )


def congestion_report(blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return Bitcoin's median fee per byte by day and block ``fullness`` bucket (0 to 9, in tenths of a full block)."""
    block_key = ["block_height", "block_hash"]
    group_keys = ["day", "fullness"]
    buckets = create_snapshot(
        blocks.filter("block_hash IS NOT NULL AND timestamp IS NOT NULL AND weight > 0")
        .groupBy(block_key)
        .agg(
            utc_date(F.min("timestamp")).alias("day"),
            F.expr(
                f"int(least(max(weight) DIV {FULL_BLOCK_WEIGHT // 10}, 9)) AS fullness"
            ),
        )
    )
    fee_rates = transactions.filter("fee > 0 AND size > 0").selectExpr(
        *block_key, "fee", "fee / size AS rate"
    )
    histogram = (
        lookup_join(fee_rates, buckets, block_key)
        .groupBy(*group_keys, "rate", "fee")
        .count()
    )
    return (
        union_all(
            [
                with_cumulative_counts(histogram, group_keys, "rate"),
                buckets.rows.select(*group_keys, "block_height"),
            ]
        )
        .groupBy(group_keys)
        .agg(
            F.count("block_height").alias("blocks"),
            total("count").alias("transactions"),
            ranked_median("rate").alias("median_fee_per_byte"),
            total(F.expr("fee * `count`")).alias("total_fees"),
        )
    )


def slot_fee_outliers(transactions: DataFrame, factor: int = 10) -> DataFrame:
    """Find Solana transactions whose fee exceeds ``factor`` times the slot's exact median, with their in-slot fee rank.

    Most slots are small and need only one shuffle. To handle skew, hot slots are detected first and ranked using
    fee histograms.
    """
    fees = transactions.filter("fee > 0").select("signature", "slot", "fee", "status")
    is_outlier = f"fee > {factor} * slot_median"
    hot_slots = [row.slot for row in find_hot_keys(fees, "slot").collect()]
    in_hot_slot = F.col("slot").isin(hot_slots)

    fee_desc_window = Window.partitionBy("slot").orderBy(F.desc("fee"))
    slot_window = fee_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    outliers = (
        fees.filter(~in_hot_slot)
        .withColumns(
            {
                "fee_rank": F.rank().over(fee_desc_window).cast("bigint"),
                "off_centre": 2 * F.row_number().over(fee_desc_window)
                - F.count("*").over(slot_window)
                - 1,
            }
        )
        .withColumn(
            "slot_median",
            F.avg(F.expr("if(abs(off_centre) <= 1, fee, NULL)")).over(slot_window),
        )
        .filter(is_outlier)
    )
    if hot_slots:
        outliers = union_all(
            [outliers, _hot_slot_outliers(fees.filter(in_hot_slot), is_outlier)]
        )
    return outliers.select(*fees.columns, "slot_median", "fee_rank")


def _hot_slot_outliers(fees: DataFrame, is_outlier: str) -> DataFrame:
    ranked = with_cumulative_counts(
        fees.groupBy("slot", "fee").count(), ["slot"], "fee"
    )
    slot_medians = F.broadcast(
        ranked.groupBy("slot").agg(ranked_median("fee").alias("slot_median"))
    )
    outlier_fees = (
        ranked.join(slot_medians, "slot")
        .filter(is_outlier)
        .selectExpr(
            "slot", "fee", "slot_median", "group_size - through + 1 AS fee_rank"
        )
    )
    return lookup_join(fees, outlier_fees, ["slot", "fee"])

"""Exact medians and ranks for groups of any size.

Spark's built-in `median` holds all distinct values of a group in one task's memory. These functions take a histogram,
which is aggregated before the shuffle, and rank its values per bucket, so each task handles only a narrow value range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A bucket spans about 0.4% of its values' magnitude, so 64-bit numbers fall into at most 22,400 buckets.
_BUCKETS_PER_LOG_UNIT = 256


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each group's cumulative ``count`` as ``through``, ordered by non-null ``value_col``, and ``group_size``."""
    bucket = F.floor(
        F.signum(value_col)
        * F.log1p(F.abs(F.col(value_col).cast("double")))
        * _BUCKETS_PER_LOG_UNIT
    )
    bucketed_df = histogram.withColumn("_band", bucket)
    group_window = Window.partitionBy(*keys).orderBy("_band")
    seeds = (
        bucketed_df.groupBy(*keys, "_band")
        .agg(F.sum("count").alias("_size"))
        .select(
            *keys,
            "_band",
            F.sum("_size")
            .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("count"),
            F.sum("_size")
            .over(
                group_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            )
            .alias("group_size"),
        )
    )
    running_window = (
        Window.partitionBy("_band", *keys)
        .orderBy(F.asc_nulls_first(value_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_df = bucketed_df.unionByName(
        seeds, allowMissingColumns=True
    ).withColumns(
        {
            "through": F.sum("count").over(running_window),
            "group_size": F.max("group_size").over(running_window),
        }
    )
    return cumulative_df.filter(F.isnotnull(value_col)).drop("_band")


def ranked_median(value_col: str) -> Column:
    """Build a median aggregate over `with_cumulative_counts` output, averaging the middle values for even counts."""

    def value_at_rank(rank_sql: str) -> Column:
        contains_rank = F.expr(f"{rank_sql} BETWEEN through - `count` + 1 AND through")
        return F.max(F.when(contains_rank, F.col(value_col))).cast("double")

    return (
        value_at_rank("(group_size + 1) DIV 2") + value_at_rank("group_size DIV 2 + 1")
    ) / 2


def compute_medians(
    histogram: DataFrame, keys: Sequence[str], value_col: str, alias: str
) -> DataFrame:
    """Return one row per group, with its median in the column named by ``alias``."""
    return (
        with_cumulative_counts(histogram, keys, value_col)
        .groupBy(*keys)
        .agg(ranked_median(value_col).alias(alias))
    )

"""Heavy-hitter detection for a column using a bounded number of counters (Misra and Gries, 1982).

When a summary has more values than its k counters, the (k + 1)-th largest count is subtracted from every count, and
values with no positive count left are dropped. Summaries are merged by adding their counts and decrementing in the same
way, which preserves the error bound (Agarwal et al., "Mergeable summaries", 2012).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import with_pushdown_barrier


def frequent_values(df: DataFrame, value: Column, num_counters: int) -> DataFrame:
    """Return at most ``num_counters`` rows, each with a ``value`` and a lower bound on its ``count``.

    For n rows, counts are underestimated by at most n / (num_counters + 1), so any value more frequent than that is
    included. Null is treated as a regular value. Each partition is summarised separately, then merged by value.
    """
    if num_counters < 1:
        raise ValueError("there must be at least one counter")
    grouped = df.select(
        F.spark_partition_id().alias("summary"), value.alias("value")
    ).groupBy("summary", "value")
    merged = (
        _decrement_counters(grouped.count(), num_counters)
        .groupBy("value")
        .agg(F.sum("count").alias("count"))
    )
    return _decrement_counters(
        with_pushdown_barrier(merged, summary="0"), num_counters
    ).drop("summary")


def _decrement_counters(summaries: DataFrame, num_counters: int) -> DataFrame:
    """Decrement each summary's counts so that at most ``num_counters`` values remain.

    To avoid shuffling the counters, only a histogram of counts is aggregated, and one decrement per summary is broadcast.
    """
    histogram = summaries.groupBy("summary", "count").agg(F.count("*").alias("values"))
    cumulative = histogram.withColumn(
        "reached",
        F.sum("values").over(Window.partitionBy("summary").orderBy(F.desc("count"))),
    )
    decrements = (
        cumulative.filter(F.col("reached") > num_counters)
        .groupBy("summary")
        .agg(F.max("count").alias("excess"))
    )
    retained = summaries.join(F.broadcast(decrements), "summary", "left").filter(
        "count > nvl(excess, 0)"
    )
    return retained.selectExpr("summary", "value", "count - nvl(excess, 0) AS count")

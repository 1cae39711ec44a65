"""Window functions over an entire chain or history without shuffling it to a single partition.

Rows are split into ordered buckets, and each bucket is aggregated to one summary row. A window over the summaries
computes the aggregate of all preceding buckets, which is prepended to each bucket as a seed row for a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ColumnOrName
from ledgerlens.functions.times import DAY, elapsed_seconds, period_number
from ledgerlens.session import HOT_KEY_ROWS
from ledgerlens.sources.scratch import create_snapshot

RunningAggregate = tuple[Callable[[str], Column], Column]


def position_bucket(position: str) -> Column:
    """Assign positions to buckets of 16,384 consecutive integers."""
    return F.shiftright(position, 14)


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: Column,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over all preceding rows with the same keys (null for the first row).

    Each aggregate is ``(F.sum | F.min | F.max, value)``. ``order`` must be non-null and unique within the keys, and
    ``bucket`` must be non-decreasing in ``order``.
    """

    def agg_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding) for name, (agg_fn, _) in aggs.items()
        }

    bucketed_df = rows.withColumns(
        {"_band": bucket} | {name: value for name, (_, value) in aggs.items()}
    )
    summaries = bucketed_df.groupBy(*keys, "_band").agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items())
    )
    seeds = summaries.withColumns(
        agg_preceding(Window.partitionBy(*keys).orderBy("_band"))
    )
    seeded_df = bucketed_df.unionByName(seeds, allowMissingColumns=True)
    result = seeded_df.withColumns(
        agg_preceding(
            Window.partitionBy("_band", *keys).orderBy(F.asc_nulls_first(order))
        )
    )
    return result.filter(F.isnotnull(order)).drop("_band")


def with_previous(
    rows: DataFrame, keys: Sequence[str], position: str, *columns: str
) -> DataFrame:
    """Add ``previous``, a struct of the position and ``columns`` of the preceding row in position order."""
    return with_preceding_aggregates(
        rows,
        keys,
        position,
        position_bucket(position),
        previous=(F.max, F.struct(position, *columns)),
    )


def with_row_number(rows: DataFrame, order: Sequence[Column], alias: str) -> DataFrame:
    """Add a global 1-based row number in the given order. Only small inputs are numbered in a single partition."""
    snapshot = create_snapshot(rows)
    if snapshot.count <= HOT_KEY_ROWS.get(rows.sparkSession):
        return snapshot.rows.withColumn(
            alias, F.row_number().over(Window.orderBy(*order))
        )
    sorted_df = create_snapshot(
        snapshot.rows.orderBy(*order).withColumn(
            "_place", F.monotonically_increasing_id()
        )
    ).rows
    indexed_df = with_preceding_aggregates(
        sorted_df, [], "_place", position_bucket("_place"), _earlier=(F.sum, F.lit(1))
    )
    return indexed_df.withColumn(alias, F.expr("int(nvl(_earlier, 0) + 1)")).drop(
        "_place", "_earlier"
    )


def with_session_start(
    rows: DataFrame,
    keys: Sequence[str],
    first: str,
    last: str,
    gap: int,
    **totals: Column,
) -> DataFrame:
    """Sessionize rows, adding the session's ``started_at``, an ``ends_session`` flag and any running ``totals``.

    Rows are non-overlapping time intervals from ``first`` to ``last``. More than ``gap`` seconds of inactivity ends a
    session. Each total sums a non-null value up to and including the current row and does not reset between sessions.
    Each day is processed independently, then joined to one row of boundary state from the surrounding days.
    """

    def exceeds_gap(end: ColumnOrName, start: ColumnOrName) -> Column:
        return elapsed_seconds(end, start) > gap

    within_day = Window.partitionBy("_day").orderBy(first)
    running = within_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed_df = rows.withColumn(
        "_day", F.struct(*keys, period_number(first, DAY).alias("_number"))
    )
    neighbours = {
        "_before": F.lag(last).over(within_day),
        "_after": F.lead(first).over(within_day),
    }
    intraday = keyed_df.withColumns(
        neighbours
        | {name: F.sum(value).over(running) for name, value in totals.items()}
    )
    intraday = intraday.withColumn(
        "started_at",
        F.max(F.when(exceeds_gap("_before", first), F.col(first))).over(running),
    )

    daily_summaries = intraday.groupBy("_day").agg(
        F.min(first).alias("_first"),
        F.max(last).alias("_last"),
        *(F.max_by(name, first).alias(name) for name in ("started_at", *totals)),
    )
    across_days = Window.partitionBy(*(F.col("_day")[key] for key in keys)).orderBy(
        "_first"
    )
    preceding_days = across_days.rowsBetween(Window.unboundedPreceding, -1)
    new_start = F.when(
        F.coalesce(
            exceeds_gap(F.lag("_last").over(across_days), "_first"), F.lit(True)
        ),
        F.col("_first"),
    )
    boundaries = daily_summaries.withColumn("_opening", new_start).select(
        "_day",
        F.coalesce(
            "_opening", F.max(F.coalesce("started_at", "_opening")).over(preceding_days)
        ).alias("_under_way"),
        F.lead("_first").over(across_days).alias("_next_day"),
        *(
            F.coalesce(F.sum(name).over(preceding_days), F.lit(0)).alias(
                f"_earlier_{name}"
            )
            for name in totals
        ),
    )
    session_cols = {
        "started_at": F.coalesce("started_at", "_under_way"),
        "ends_session": F.coalesce(
            exceeds_gap(last, F.coalesce("_after", "_next_day")), F.lit(True)
        ),
        **{name: F.col(name) + F.col(f"_earlier_{name}") for name in totals},
    }
    return (
        intraday.join(boundaries, "_day", "left")
        .withColumns(session_cols)
        .drop(*neighbours, *boundaries.columns)
    )

"""Table browsing and pagination without a full-table sort."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import descending, top_n
from ledgerlens.functions.columns import any_of, first_match
from ledgerlens.functions.times import (
    HOUR,
    MINUTE,
    boundaries_between,
    as_timestamp_column,
    period_number,
)

PAGE_SIZE = 10


def busy_blocks(
    blocks: DataFrame, height_threshold: int, tx_count_threshold: int
) -> DataFrame:
    return blocks.filter(
        (F.col("block_height") > height_threshold)
        & (F.col("transaction_count") > tx_count_threshold)
    )


def latest_blocks(
    blocks: DataFrame,
    position_col: str,
    as_of: datetime,
    below: int | None = None,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Return a chain's highest blocks, optionally ``below`` a position, with their age and timestamp status."""
    now = as_timestamp_column(as_of)
    status = first_match(
        (F.col("timestamp") > now, "FUTURE - INVALID"),
        (boundaries_between("timestamp", now, HOUR) > 24, "VERY OLD"),
        (F.isnotnull("timestamp"), "OK"),
    )
    return keyset_page(blocks, position_col, below, limit).withColumns(
        {
            "minutes_ago": boundaries_between("timestamp", now, MINUTE),
            "timestamp_status": status,
        }
    )


def keyset_page(
    df: DataFrame, key_col: str, below: object = None, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return a page in descending ``key_col`` order. ``below`` is an exclusive cursor, or None for the first page."""
    return top_n(
        df if below is None else df.filter(F.col(key_col) < below),
        page_size,
        by=key_col,
    )


def latest_rows_filter(df: DataFrame, time_col: str, limit: int) -> Column:
    """Build a file-skipping predicate that matches at least the latest ``limit`` rows, reading only ``time_col``."""
    latest_times = (
        df.select(F.unix_micros(time_col).alias("micros"))
        .orderBy(F.desc("micros"))
        .limit(limit)
    )
    non_null_count, cutoff = latest_times.selectExpr(
        "count(micros)", "min(micros)"
    ).first()
    return (
        F.expr(f"{time_col} >= timestamp_micros({cutoff}L)")
        if non_null_count == limit > 0
        else F.lit(True)
    )


def paginate(
    df: DataFrame, time_col: str, pages: Sequence[int], page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the requested pages, newest first, with ``page`` and ``row_no``. The remaining columns break ties.

    Hourly row counts determine which hours overlap the pages and each hour's row offset. Only those hours are then
    read, so a deep page costs no more than the first.
    """
    sort_order = descending(time_col, df.columns)
    hour_offsets = []
    candidate_count = 0
    for hour in _find_page_hours(df, time_col, pages, page_size).collect():
        bounds = (
            F.timestamp_micros(F.lit(micros).cast("bigint"))
            for micros in (hour.earliest, hour.latest)
        )
        in_hour = (
            F.isnull(time_col)
            if hour.earliest is None
            else F.col(time_col).between(*bounds)
        )
        hour_offsets.append((in_hour, hour.before - candidate_count))
        candidate_count += hour.size
    candidates = df.filter(any_of(in_hour for in_hour, _ in hour_offsets))
    row_offset = first_match(*hour_offsets) if hour_offsets else F.lit(0)
    numbered_df = (
        candidates.orderBy(sort_order)
        .limit(min(candidate_count, max(pages, default=0) * page_size))
        .withColumn(
            "row_no",
            F.row_number().over(Window.orderBy(sort_order)) + row_offset.cast("bigint"),
        )
        .selectExpr(
            f"int((row_no - 1) DIV {page_size} + 1) AS page", "row_no", *df.columns
        )
    )
    return numbered_df.filter(F.col("page").isin(list(pages)))


def _find_page_hours(
    df: DataFrame, time_col: str, pages: Sequence[int], page_size: int
) -> DataFrame:
    """Return the hours that overlap the requested pages, newest first. There is at most one per requested row."""
    hourly_stats = df.groupBy(period_number(time_col, HOUR).alias("hour")).agg(
        F.count("*").alias("size"),
        F.unix_micros(F.min(time_col)).alias("earliest"),
        F.unix_micros(F.max(time_col)).alias("latest"),
    )
    sort_order = F.desc_nulls_last("hour")
    offsets_df = hourly_stats.withColumn(
        "before", F.sum("size").over(Window.orderBy(sort_order)) - F.col("size")
    )
    overlaps = (
        F.expr(
            f"before < {page * page_size} AND before + size > {(page - 1) * page_size}"
        )
        for page in pages
    )
    return offsets_df.filter(any_of(overlaps)).orderBy(sort_order)

"""DataFrame helpers for unions, top-N selection, deduplication and rebalancing before writes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ColumnOrName
from ledgerlens.functions.times import DAY, period_number
from ledgerlens.sources.tables import ChainTable

ChainFrames = Mapping[ChainTable, DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def select_chain_columns(
    table: ChainTable, df: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Select ``chain``, ``position`` and the given columns as a common schema for cross-chain unions."""
    return df.select(
        F.lit(table.source).alias("chain"),
        F.col(table.position).alias("position"),
        *columns,
    )


def union_chains(chain_dfs: ChainFrames, *columns: ColumnOrName) -> DataFrame:
    return union_all(
        select_chain_columns(table, df, *columns) for table, df in chain_dfs.items()
    )


def rebalance_by_day(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Rebalance partitions by day. Spark coalesces small days into one task and splits large days across tasks."""
    return (
        df.withColumn("_day", period_number(time_col, DAY))
        .hint("rebalance", "_day")
        .drop("_day")
    )


def descending(by: str, tiebreakers: Iterable[str]) -> list[Column]:
    """Build a sort order of ``by`` descending, then ``tiebreakers`` ascending, with nulls always last."""
    return [
        F.desc_nulls_last(by),
        *(F.asc_nulls_last(name) for name in dict.fromkeys(tiebreakers) if name != by),
    ]


def top_n(df: DataFrame, n: int, by: str) -> DataFrame:
    """Return the ``n`` rows with the highest ``by``, breaking ties on the other columns for a deterministic result."""
    return df.orderBy(descending(by, df.columns)).limit(n)


def last_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version per key. Each task keeps one candidate per key before the shuffle."""
    other_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*version_cols, *other_cols)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order_cols`` (ascending, nulls last), with ``aggregates`` over all its rows.

    Partial aggregation keeps one candidate per key in each task before the shuffle, so hot keys do not cause skew.
    """
    sort_fields = [
        field
        for name in order_cols
        for field in (F.isnull(name).alias(f"_no_{name}"), name)
    ]
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    first_df = df.groupBy(*keys).agg(
        F.min(F.struct(*sort_fields, *other_cols)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return first_df.select(*keys, "_row.*", *aggregates).select(
        *df.columns, *aggregates
    )

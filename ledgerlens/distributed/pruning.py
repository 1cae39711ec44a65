"""Data-skipping filters that limit a table scan to the ranges an incoming batch can match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

_BUCKET_BITS = 12
_MAX_BUCKETS = 20_000
_MAX_RANGES = 16


def build_pruning_filter(
    batch_df: DataFrame,
    column: str,
    min_value: int | None = None,
    max_value: int | None = None,
) -> Column:
    """Build a predicate covering every value of an integer or whole-second timestamp column in ``batch_df``.

    The predicate consists of a few ranges that Parquet checks against each file's min/max statistics. The cost of
    matching a small batch therefore does not grow with the table, and one late row does not force a scan of all newer
    data. If the batch spans too many buckets or the column type is unsupported, the predicate is always true.

    If the integer bounds ``min_value`` and ``max_value`` are given and span a narrow range, the batch is not scanned.
    """
    if min_value is not None and max_value - min_value < _MAX_RANGES << _BUCKET_BITS:
        return F.expr(f"{column} >= {min_value} AND {column} <= {max_value}")
    data_type = batch_df.schema[column].dataType
    if not isinstance(data_type, IntegralType | TimestampType):
        return F.lit(True)
    values = batch_df.selectExpr(f"bigint({column}) AS value").filter(
        "value IS NOT NULL"
    )
    buckets = values.groupBy(F.expr(f"value >> {_BUCKET_BITS}")).agg(
        F.min("value"), F.max("value")
    )
    bounds = sorted(
        (low, high) for _, low, high in buckets.limit(_MAX_BUCKETS).collect()
    )
    if len(bounds) == _MAX_BUCKETS:
        return F.lit(True)
    cast = data_type.simpleString()
    predicates = (
        f"({column} >= {cast}({low}) AND {column} <= {cast}({high}))"
        for low, high in _merge_ranges(bounds)
    )
    return F.expr(" OR ".join(predicates) or "false")


def _merge_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most `_MAX_RANGES` ranges, preserving the widest gaps."""
    if not ranges:
        return []
    by_gap = sorted(
        range(1, len(ranges)),
        key=lambda index: ranges[index][0] - ranges[index - 1][1],
        reverse=True,
    )
    splits = sorted(by_gap[: _MAX_RANGES - 1])
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in zip([0, *splits], [*splits, len(ranges)], strict=True)
    ]

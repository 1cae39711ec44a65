"""Exact sums and rounding.

Reported metrics are ratios of integers. Rounding their floating-point quotient is inaccurate near ties (201 / 200 is
stored just below 1.005), so rounding uses integer arithmetic and only the result is cast to double.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ColumnOrName, as_column

WIDE_INTEGER = "decimal(38,0)"


def total(column: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def wide_sum(column: ColumnOrName) -> Column:
    """Sum integers as decimals to avoid 64-bit overflow."""
    return F.sum(as_column(column).cast(WIDE_INTEGER))


def decimal_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int, times: int = 1
) -> Column:
    """Compute ``times * numerator / denominator`` as a decimal with scale ``digits`` (at most 6).

    Ties round away from zero. Returns null if the denominator is 0 or null.
    """
    scale_factor = 10 ** (digits + 1)
    scaled = as_column(numerator).cast(WIDE_INTEGER) * (times * scale_factor)
    with_guard_digit = F.try_divide(
        scaled - F.try_mod(scaled, denominator), denominator
    )
    return (F.round(with_guard_digit, -1) / scale_factor).cast(f"decimal(38,{digits})")


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int = 2, times: int = 1
) -> Column:
    """Return `decimal_ratio` cast to double."""
    return decimal_ratio(numerator, denominator, digits, times).cast("double")


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return rounded_ratio(numerator, denominator, times=100)


def rounded_mean(column: ColumnOrName, digits: int = 2) -> Column:
    """Compute the mean of a group's non-null integers with exact rounding."""
    return rounded_ratio(wide_sum(column), F.count(column), digits)


def estimated_percentiles(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Estimate named percentiles from one mergeable sketch. Each is an observed value with rank error within 0.05%."""
    estimates = F.percentile_approx(column, list(quantiles.values()), 2000)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]

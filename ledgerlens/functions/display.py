"""Human-readable formatting for counts, sizes and identifiers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.columns import first_match
from ledgerlens.functions.numbers import decimal_ratio

# Unit sizes and their suffixes.
COUNT_UNITS = {10**3: "K", 10**6: "M", 10**9: "B"}
DATA_UNITS = {1024: " KB", 1024**2: " MB", 1024**3: " GB", 1024**4: " TB"}
BINARY_UNITS = {
    1: " B",
    1024: " KiB",
    1024**2: " MiB",
    1024**3: " GiB",
    1024**4: " TiB",
}


def _format_with_unit(name: str, units: Mapping[int, str]) -> Column:
    """Format a value to 2 decimals in the largest unit not exceeding it. The unit is chosen before rounding."""
    smallest_unit, *larger_units = units
    cases = [(F.abs(name) >= size, size) for size in reversed(larger_units)]
    unit = first_match(*cases, otherwise=smallest_unit)
    suffix = first_match(
        *((condition, units[size]) for condition, size in cases),
        otherwise=units[smallest_unit],
    )
    return F.concat(decimal_ratio(name, unit, 2).cast("string"), suffix)


def format_count(name: str) -> Column:
    """Format a count, e.g. '999', '15.43K' or '2.00B'. Null is treated as 0."""
    unscaled = F.coalesce(name, F.lit(0)).cast("string")
    return F.when(
        F.col(name) >= min(COUNT_UNITS), _format_with_unit(name, COUNT_UNITS)
    ).otherwise(unscaled)


def data_size_text(name: str) -> Column:
    """Format a byte count in powers of 1024, e.g. '512 B' or '2.00 GB'. Null is treated as 0."""
    unscaled = F.format_string("%d B", F.coalesce(name, F.lit(0)))
    return F.when(
        F.col(name) >= min(DATA_UNITS), _format_with_unit(name, DATA_UNITS)
    ).otherwise(unscaled)


def format_binary_size(name: str) -> Column:
    """Format a byte count in binary units, e.g. '0.00 B' or '350.00 KiB'."""
    return _format_with_unit(name, BINARY_UNITS)


def rate_text(name: str) -> Column:
    """Format a throughput rate, e.g. '12.50 records/sec'."""
    return F.concat(
        F.col(name).cast("decimal(38,2)").cast("string"), F.lit(" records/sec")
    )


def short_id(name: str) -> Column:
    """Abbreviate an ID longer than 20 characters to its first 12, '...' and its last 8. Null becomes ''."""
    shortened = F.concat(
        F.substring(name, 1, 12), F.lit("..."), F.substring(name, -8, 8)
    )
    return F.when(F.length(name) > 20, shortened).otherwise(F.coalesce(name, F.lit("")))


def plain_text(name: str) -> Column:
    """Cast a value to a string. Null becomes ''."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def grouped_digits(name: str) -> Column:
    """Format a number with thousands separators, e.g. '-12,345'. Null becomes ''."""
    return F.coalesce(F.format_number(name, 0), F.lit(""))


def kilobytes_text(name: str) -> Column:
    """Format bytes as KB, e.g. '1562.50 KB'. Small negative sizes keep their sign ('-0.00 KB'). Null becomes ''."""
    sign = F.when(F.col(name) < 0, "-").otherwise("")
    magnitude = F.abs(decimal_ratio(name, F.lit(1024), 2)).cast("string")
    return F.coalesce(F.concat(sign, magnitude, F.lit(" KB")), F.lit(""))

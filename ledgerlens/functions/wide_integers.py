"""Arbitrary-precision sums for integers that overflow Spark's numeric types.

Each number is split into limbs of 22 decimal digits. Each limb is summed as a regular ``decimal(38,0)``, which leaves
headroom for 10^15 rows and supports partial aggregation before the shuffle. Carries are propagated once, on the totals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import WIDE_INTEGER

LIMB_DIGITS = 22


def _wide_literal(value: int) -> Column:
    return F.lit(str(value)).cast(WIDE_INTEGER)


def limb_indices(digits: Column) -> Column:
    """Return the limb indices of a decimal string. Index 0 is the least significant limb."""
    return F.sequence(F.lit(0), ((F.length(digits) - 1) / LIMB_DIGITS).cast("int"))


def extract_limb(digits: Column, limb_index: Column) -> Column:
    without_lower_limbs = F.left(digits, F.length(digits) - limb_index * LIMB_DIGITS)
    return F.right(without_lower_limbs, F.lit(LIMB_DIGITS)).cast(WIDE_INTEGER)


def _propagate_carries(limb_sums: Column) -> Column:
    """Propagate carries to the higher limbs. The final ``carry`` is negative if and only if the number is negative."""
    base = _wide_literal(10**LIMB_DIGITS)

    def add_limb(acc: Column, limb_sum: Column) -> Column:
        value = limb_sum + acc["carry"]
        remainder = F.pmod(value, base)
        return F.struct(
            ((value - remainder) / base).cast(WIDE_INTEGER).alias("carry"),
            F.concat(
                F.lpad(remainder.cast("string"), LIMB_DIGITS, "0"), acc["digits"]
            ).alias("digits"),
        )

    return F.aggregate(
        limb_sums,
        F.struct(_wide_literal(0).alias("carry"), F.lit("").alias("digits")),
        add_limb,
    )


def _text(normalized: Column) -> Column:
    return F.regexp_replace(
        F.concat(normalized["carry"].cast("string"), normalized["digits"]),
        "^0+(?=.)",
        "",
    )


def limbs_to_text(limb_sums: Column) -> Column:
    """Convert limb sums, least significant first, to a decimal string. Sums may be negative."""
    normalized = _propagate_carries(limb_sums)
    negated = _propagate_carries(F.transform(limb_sums, F.negative))
    return (
        F.when(F.size(limb_sums) == 1, limb_sums[0].cast("string"))
        .when(normalized["carry"] >= 0, _text(normalized))
        .otherwise(F.concat(F.lit("-"), _text(negated)))
    )

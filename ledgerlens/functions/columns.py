"""Helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`{}`".format(name.replace("`", "``"))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_match(*cases: tuple[Column, object], otherwise: object = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching (condition, value) pair."""
    case_expr = F.when(*cases[0])
    for condition, value in cases[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def with_pushdown_barrier(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add columns through a generator so predicate pushdown cannot inline their expressions into downstream filters.

    Inlining repeats the computation and can make the generated code too large for the JVM to compile.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
    return rows.selectExpr("*", f"inline(array(struct({fields})))")

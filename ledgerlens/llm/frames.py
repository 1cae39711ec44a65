"""Helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import quoted


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack each input row into a ``row`` struct and add working columns, whose names then cannot clash with the input's."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_rows(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Expand the ``row`` struct and append ``extra_columns``, which replace any input columns of the same name."""
    input_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in input_columns), *extra_columns
    )


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of the struct as a column."""
    flattened = pack_rows(rows, fields=struct).select("row", "fields.*")
    return unpack_rows(flattened, *flattened.columns[1:])


def row_hash(rows: DataFrame) -> Column:
    """Return a hash of all columns that Spark can hash, as a tiebreaker for rows that share an id."""
    hashable_columns = [
        name
        for name, dtype in rows.dtypes
        if not re.search(r"\b(map<|variant\b)", dtype)
    ]
    return F.xxhash64(*map(quoted, hashable_columns))

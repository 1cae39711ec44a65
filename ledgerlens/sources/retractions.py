"""Append-only retraction of stored rows, so that corrections never rewrite files.

A row is retracted by appending a copy of it to the table ``<name>_retracted``. Readers exclude these rows with an anti
join, and views subtract them. Only rows written by collection can be retracted, as only they have `IDENTITY_COLUMNS`.
"""

from __future__ import annotations

import secrets
from dataclasses import replace
from typing import TypeVar

from pyspark.sql import DataFrame

from ledgerlens.sources.tables import Table

AnyTable = TypeVar("AnyTable", bound=Table)

# A record's lineage: its collection cycle, the response containing its block, and the response containing its own body.
ORIGIN_COLUMNS = ("cycle_id", "response_id", "body_id")
# Includes the load ID so that a retracted record can be reloaded later.
IDENTITY_COLUMNS = (*ORIGIN_COLUMNS, "load_id")


def with_identity_columns(table: AnyTable) -> AnyTable:
    """Return the table definition extended with `IDENTITY_COLUMNS`."""
    return table.extended(", ".join(f"{name} bigint" for name in IDENTITY_COLUMNS))


def new_load_id() -> int:
    return secrets.randbits(63)


def retractions_of(table: AnyTable) -> AnyTable:
    return replace(table, name=f"{table.name}_retracted")


def exclude_retracted(df: DataFrame, retractions_df: DataFrame) -> DataFrame:
    return df.join(
        retractions_df,
        [
            df[name].eqNullSafe(retractions_df[name])
            for name in ("source", *IDENTITY_COLUMNS)
        ],
        "anti",
    )

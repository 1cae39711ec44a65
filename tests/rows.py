"""Builders for small test tables. Each row is specified as overrides to a valid default row."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans.defaults import AS_OF
from ledgerlens.sources import tables
from ledgerlens.sources.tables import Table

ALL_TABLES = tables.STORED_TABLES + tables.RESPONSE_TABLES
NOW = AS_OF.replace(tzinfo=None)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def time_after_now(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return `NOW` plus the given offset."""
    return NOW + timedelta(seconds=seconds, **timedelta_kwargs)


def hex_hash(name: object) -> str:
    return hashlib.sha256(str(name).encode()).hexdigest()


def signature(name: object) -> str:
    return (2 * hex_hash(name))[:88]


# Default values that pass every validation rule. Columns without a default are null.
_VALID_DEFAULTS = {
    **dict.fromkeys(
        [
            "timestamp",
            "collected_at",
            "metric_time",
            "updated_at",
            "detected_at",
            "fetched_at",
        ],
        NOW,
    ),
    **dict.fromkeys(
        ["block_hash", "previous_block_hash", "parent_hash", "merkle_root", "tx_hash"],
        hex_hash("clean"),
    ),
    **dict.fromkeys(["miner", "from_address", "to_address"], "0x01"),
    **dict.fromkeys(["total_difficulty", "value", "gas_price"], "1"),
    **dict.fromkeys(
        [
            "difficulty",
            "nonce",
            "input_count",
            "output_count",
            "transaction_count",
            "id",
            "cycle_id",
        ],
        1,
    ),
    **dict.fromkeys(
        [
            "size",
            "weight",
            "gas",
            "gas_limit",
            "gas_used",
            "collection_duration_ms",
            "duration_ms",
        ],
        100,
    ),
    **dict.fromkeys(
        [
            "transaction_index",
            "records_collected",
            "error_count",
            "warning_count",
            "seq",
        ],
        0,
    ),
    **dict.fromkeys(["total_records", "total_size_bytes", "response_id"], 0),
    **dict.fromkeys(["error_message", "warnings"], ""),
    "block_height": 90,
    "block_number": 90,
    "slot": 100,
    "parent_slot": 99,
    "signature": signature("clean"),
    "fee": 5000,
    "status": "success",
    "is_running": False,
    "record_type": "block",
    "record_id": "90",
    "quality_level": "low",
    "quality_score": 0.8,
    "issue_count": 1,
    "issues": "bad_size",
    "kind": "tip",
    "http_status": 200,
}


def make_arrow_table(
    table: Table, overrides: Iterable[Mapping[str, object]]
) -> pa.Table:
    defaults = {name: _VALID_DEFAULTS.get(name) for name in table.columns} | {
        "source": table.source or "bitcoin"
    }
    rows = [defaults | dict(override) for override in overrides]
    assert all(
        row.keys() == defaults.keys() for row in rows
    ), f"a row names a column that {table.name} lacks"
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}),
    )


def make_table_df(
    spark: SparkSession, table: Table, *overrides: Mapping[str, object]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, overrides))


def make_local_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with a flat schema, using Arrow to avoid the Python workers a list of tuples would need."""
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))}
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def land_file(
    data_dir: Path, table: Table, overrides: Iterable[Mapping[str, object]]
) -> None:
    """Atomically add one Parquet file to the table's directory."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(make_arrow_table(table, overrides), table_dir / f"_{name}")
    (table_dir / f"_{name}").rename(table_dir / name)


def write_tables(
    data_dir: Path,
    rows_by_table: Mapping[Table, Iterable[Mapping[str, object]]],
    files: int = 1,
) -> str:
    """Write each table as `files` plain Parquet files and return the data directory."""
    for table, overrides in rows_by_table.items():
        rows = list(overrides)
        rows_per_file = math.ceil(len(rows) / files)
        for index in range(files):
            land_file(
                data_dir,
                table,
                rows[index * rows_per_file : (index + 1) * rows_per_file],
            )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    rows = sorted(
        df.selectExpr(*columns).collect(),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]

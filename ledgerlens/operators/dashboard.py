"""Summary metrics and table previews for the dashboard."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import ChainFrames, descending, union_all
from ledgerlens.functions import display
from ledgerlens.operators.browsing import PAGE_SIZE, latest_rows_filter
from ledgerlens.operators.run_state import MAIN_COLLECTOR, run_status
from ledgerlens.sources import tables
from ledgerlens.sources.tables import ChainTable

PREVIEW_ROWS = 550
# Columns shown in each table's preview, in addition to the timestamp.
PREVIEW_COLUMNS = {
    tables.BITCOIN_BLOCKS: (
        "block_height",
        "block_hash",
        "transaction_count",
        "difficulty",
        "size",
    ),
    tables.BITCOIN_TRANSACTIONS: (
        "tx_hash",
        "block_height",
        "fee",
        "input_count",
        "output_count",
    ),
    tables.SOLANA_BLOCKS: (
        "slot",
        "block_height",
        "block_hash",
        "parent_slot",
        "transaction_count",
    ),
    tables.SOLANA_TRANSACTIONS: ("signature", "slot", "fee", "status"),
}

_CELL_FORMATS = {
    "difficulty": display.grouped_digits,
    "fee": display.grouped_digits,
    "size": display.kilobytes_text,
}


def record_counts(frames: ChainFrames) -> DataFrame:
    """Return block and transaction counts per chain, plus a 'Total' row."""
    counts = union_all(
        df.selectExpr(
            f"'{table.source.capitalize()}' AS chain",
            f"count(*) AS {table.record_type}s",
        )
        for table, df in frames.items()
    )
    return (
        counts.rollup("chain")
        .agg(
            F.expr("nvl(sum(blocks), 0) AS blocks"),
            F.expr("nvl(sum(transactions), 0) AS transactions"),
        )
        .selectExpr(
            "nvl(chain, 'Total') AS chain",
            "blocks",
            "transactions",
            "blocks + transactions AS records",
        )
    )


def overview(frames: ChainFrames, state: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with per-table counts, their total, and the main collector's data size and ingest rate.

    The total, size and rate are also included as formatted text.
    """
    names = [table.name for table in frames]
    counts = (
        df.selectExpr(f"count(*) AS {table.name}") for table, df in frames.items()
    )
    status = run_status(state.filter(F.col("id") == MAIN_COLLECTOR), as_of).selectExpr(
        "total_size_bytes AS data_size_bytes", "records_per_second"
    )
    summary = union_all([*counts, status]).selectExpr(
        *(f"max({name}) AS {name}" for name in [*names, *status.columns])
    )
    return summary.selectExpr(
        *names, f"{' + '.join(names)} AS total_records", *status.columns
    ).withColumns(
        {
            "total_records_text": display.format_count("total_records"),
            "data_size_text": display.data_size_text("data_size_bytes"),
            "rate_text": display.rate_text("records_per_second"),
        }
    )


def preview(table: ChainTable, df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the table's latest rows with all columns, plus ``row_no``, ``page`` and a ``short_id`` for display."""
    order = descending("timestamp", [table.position, table.hash_column, *df.columns])
    latest = (
        df.filter(latest_rows_filter(df, "timestamp", limit))
        .orderBy(order)
        .limit(limit)
    )
    return latest.withColumn(
        "row_no", F.row_number().over(Window.orderBy(order))
    ).withColumns(
        {
            "page": F.expr(f"int((row_no - 1) DIV {PAGE_SIZE} + 1)"),
            "short_id": display.short_id(table.hash_column),
        }
    )


def preview_cells(
    table: ChainTable, df: DataFrame, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return each `preview` row with its timestamp and a ``cells`` array of its formatted `PREVIEW_COLUMNS`."""
    columns = PREVIEW_COLUMNS[table]
    formatters = _CELL_FORMATS | {table.hash_column: display.short_id}
    cells = F.array(
        *(formatters.get(name, display.plain_text)(name) for name in columns)
    )
    latest = preview(table, df.select("timestamp", *columns), limit)
    return latest.select(
        F.lit(table.name).alias("table_name"),
        "row_no",
        "timestamp",
        cells.alias("cells"),
    )

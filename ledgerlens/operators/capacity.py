"""Capacity planning reports: table storage usage, size breakdowns and growth forecasts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import ChainFrames, union_all
from ledgerlens.functions.display import format_binary_size
from ledgerlens.functions.numbers import (
    WIDE_INTEGER,
    rounded_percent,
    rounded_ratio,
    total,
)
from ledgerlens.functions.times import DAY, period_number
from ledgerlens.sources.scratch import create_snapshot
from ledgerlens.sources.tables import (
    BITCOIN_BLOCKS,
    BITCOIN_TRANSACTIONS,
    SOLANA_TRANSACTIONS,
    ChainTable,
    Table,
)

USD_PER_GIB_MONTH = Decimal("0.023")
HASH_COLUMNS = (
    "block_hash",
    "previous_block_hash",
    "parent_hash",
    "merkle_root",
    "tx_hash",
    "signature",
)

# Bytes per row in a page, excluding the ID: the timestamp string and the numeric fields.
TIME_TEXT_BYTES = 19
NUMBER_BYTES = {BITCOIN_BLOCKS: 28, BITCOIN_TRANSACTIONS: 20, SOLANA_TRANSACTIONS: 12}

# 2^16 HyperLogLog registers give a standard error of 0.4%.
_SKETCH_BITS = 16


def _table_name_column(table: Table) -> Column:
    return F.lit(table.name).alias("table_name")


def _column_sizes(footers: DataFrame, tables: Iterable[Table]) -> DataFrame:
    """Sum footer statistics by table and column.

    Tables with no files get zeros. ``null_count`` is null if any file lacks that statistic.
    """
    schema_df = footers.sparkSession.range(1, numPartitions=1).selectExpr(
        "inline(array({})) AS (table_name, column_name)".format(
            ", ".join(
                f"('{table.name}', '{column}')"
                for table in tables
                for column in table.columns
            )
        )
    )
    column_chunks = footers.select("table_name", F.inline("chunks"))
    return (
        union_all([column_chunks, schema_df])
        .groupBy("table_name", "column_name")
        .agg(
            total("row_count").alias("row_count"),
            F.when(
                F.expr("count(null_count) = count(row_count)"), total("null_count")
            ).alias("null_count"),
            total("raw_bytes").alias("raw_bytes"),
            total("stored_bytes").alias("stored_bytes"),
        )
    )


def table_storage(
    footers: DataFrame,
    tables: Iterable[Table],
    usd_per_gib: Decimal = USD_PER_GIB_MONTH,
) -> DataFrame:
    """Return raw and compressed sizes and monthly cost savings: a 'total' row, then each table, largest first."""
    size_sums = [F.sum(name).alias(name) for name in ("raw_bytes", "stored_bytes")]
    table_stats = (
        _column_sizes(footers, tables)
        .groupBy("table_name")
        .agg(F.max("row_count").alias("row_count"), *size_sums)
    )
    dollars, gibibytes = usd_per_gib.as_integer_ratio()
    return (
        table_stats.rollup("table_name")
        .agg(F.sum("row_count").alias("row_count"), *size_sums)
        .withColumn("table_name", F.expr("nvl(table_name, 'total')"))
        .withColumn("saved_bytes", F.expr("raw_bytes - stored_bytes"))
        .withColumns(
            {
                "saved_percent": rounded_percent("saved_bytes", "raw_bytes"),
                "compression_ratio": rounded_ratio("raw_bytes", "stored_bytes"),
                "usd_saved_per_month": rounded_ratio(
                    "saved_bytes", F.lit(gibibytes * 1024**3), digits=4, times=dollars
                ),
            }
        )
        .orderBy(F.desc("raw_bytes"), "table_name")
    )


def with_readable_sizes(report: DataFrame) -> DataFrame:
    """Append a human-readable ``x_size`` column, e.g. '350.00 KiB', for each ``x_bytes`` column."""
    byte_cols = [name for name in report.columns if name.endswith("_bytes")]
    return report.withColumns(
        {
            f"{name.removesuffix('_bytes')}_size": format_binary_size(name)
            for name in byte_cols
        }
    )


def column_storage(footers: DataFrame, frames: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each column's null count, sizes and size rank within its table.

    Data is scanned only for columns whose null count is missing from a footer.
    """
    column_stats = create_snapshot(_column_sizes(footers, frames)).rows
    cols_to_scan = {
        (row.table_name, row.column_name)
        for row in column_stats.filter("null_count IS NULL").collect()
    }
    null_count_dfs = [
        df.agg(
            _table_name_column(table),
            *(F.count_if(F.isnull(name)).alias(name) for name in col_names),
        ).unpivot("table_name", col_names, "column_name", "counted")
        for table, df in frames.items()
        if (
            col_names := [
                name for name in table.columns if (table.name, name) in cols_to_scan
            ]
        )
    ]
    if null_count_dfs:
        column_stats = column_stats.join(
            union_all(null_count_dfs), ["table_name", "column_name"], "left"
        )
        column_stats = column_stats.withColumn(
            "null_count", F.coalesce("null_count", "counted")
        ).drop("counted")
    rank_window = Window.partitionBy("table_name").orderBy(
        F.desc("raw_bytes"), "column_name"
    )
    return column_stats.withColumn("size_rank", F.row_number().over(rank_window))


def partition_storage(files: DataFrame, frames: Mapping[Table, DataFrame]) -> DataFrame:
    """Return row count, file count and size on disk per month partition. Each frame must have a ``month`` column."""
    row_months = union_all(
        df.select(_table_name_column(table), "month") for table, df in frames.items()
    )
    month = F.regexp_extract("path", r"/month=(-?\d+)/[^/]+$", 1).try_cast("int")
    combined_df = union_all(
        [
            row_months.groupBy("table_name", "month").count(),
            files.withColumn("month", month),
        ]
    )
    return combined_df.groupBy("table_name", "month").agg(
        F.sum("count").alias("row_count"),
        F.count("path").alias("files"),
        F.sum("file_bytes").alias("stored_bytes"),
    )


def string_volume(frames: ChainFrames) -> DataFrame:
    """Return the total bytes of hashes and signatures per table. These high-entropy columns compress worst."""

    def sum_hash_bytes(table: ChainTable, df: DataFrame) -> DataFrame:
        bytes_sql = " + ".join(
            f"nvl(octet_length({name}), 0)"
            for name in table.columns
            if name in HASH_COLUMNS
        )
        return df.agg(
            _table_name_column(table),
            F.count("*").alias("row_count"),
            total(F.expr(bytes_sql)).alias("string_bytes"),
        )

    volumes = union_all(sum_hash_bytes(table, df) for table, df in frames.items())
    return volumes.withColumn("readable_size", format_binary_size("string_bytes"))


def page_sizing(
    frames: ChainFrames,
    page_sizes: Iterable[int] = (10, 25, 50),
    target_bytes: int = 4096,
) -> DataFrame:
    """Return each table's page count per page size, and the page size needed for a ``target_bytes`` response."""
    table_stats = union_all(
        df.agg(
            _table_name_column(table),
            F.count("*").alias("total_rows"),
            F.count(table.hash_column).alias("measured"),
            F.sum(
                F.octet_length(table.hash_column)
                + (TIME_TEXT_BYTES + NUMBER_BYTES[table])
            ).alias("bytes"),
        )
        for table, df in frames.items()
    )
    return table_stats.selectExpr(
        "table_name",
        "total_rows",
        *(
            f"(total_rows + {size - 1}) DIV {size} AS pages_of_{size}"
            for size in page_sizes
        ),
        "try_divide(bytes, measured) AS avg_row_bytes",
        f"({target_bytes} * measured + bytes - 1) DIV bytes AS optimal_page_size",
    )


def cardinality_profile(transactions: DataFrame) -> DataFrame:
    """Return distinct counts for Solana transactions: approximate for block hashes and slots, exact for statuses."""

    def build_sketch(col_name: str) -> Column:
        # Hash the values first because the HLL sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(col_name), F.xxhash64(col_name)), _SKETCH_BITS
        ).alias(col_name)

    def estimate_cardinality(col_name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(col_name))

    status_sketches = transactions.groupBy("status").agg(
        build_sketch("block_hash"), build_sketch("slot"), F.count("*").alias("rows")
    )
    return status_sketches.agg(
        estimate_cardinality("block_hash").alias("unique_hashes"),
        estimate_cardinality("slot").alias("unique_slots"),
        total("rows").alias("total_rows"),
        F.count("status").alias("unique_statuses"),
    ).withColumn(
        "status_cardinality_percent", rounded_percent("unique_statuses", "total_rows")
    )


def volume_forecast(
    frames: Mapping[Table, DataFrame], days_ahead: int = 365
) -> DataFrame:
    """Forecast each table's row count from the least-squares trend of its cumulative daily count.

    Over n days, a row collected d days after the first contributes 6 d (n - d) / (n^3 - n) to the slope. The slope can
    therefore be derived from three exact sums, without filling in missing days or computing the cumulative count.
    """
    day = period_number("collected_at", DAY).alias("day")
    daily_counts = union_all(
        df.groupBy(day).count().select(_table_name_column(table), "*")
        for table, df in frames.items()
    )
    table_stats = (
        daily_counts.withColumn("day", F.col("day").cast(WIDE_INTEGER))
        .groupBy("table_name")
        .agg(
            F.expr("min(day) AS first"),
            F.expr("max(day) + 1 AS beyond"),
            F.expr("bigint(max(day) - min(day) + 1) AS days"),
            F.expr("sum(`count`) AS current_rows"),
            F.expr("sum(`count` * day) AS day_sum"),
            F.expr("sum(`count` * day * day) AS square_sum"),
        )
    )
    weighted_sum_sql = (
        "(first + beyond) * day_sum - square_sum - first * beyond * current_rows"
    )
    return table_stats.selectExpr(
        "table_name",
        "days",
        "current_rows",
        f"try_divide(6 * double({weighted_sum_sql}), pow(days, 3) - days) AS rows_per_day",
    ).withColumn(
        "projected_rows", F.expr(f"current_rows + {days_ahead} * rows_per_day")
    )

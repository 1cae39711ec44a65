"""Jobs that report storage usage and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import capacity
from ledgerlens.plans.defaults import output_store
from ledgerlens.sources.footers import list_files, read_footers
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import (
    BITCOIN_AND_SOLANA_TABLES,
    CHAIN_TABLES,
    SOLANA_TRANSACTIONS,
    STORED_TABLES,
)


def table_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's compression ratio and monthly cost savings from its Parquet footers."""
    return capacity.table_storage(
        read_footers(Store(spark, data_dir), STORED_TABLES), STORED_TABLES
    )


def storage_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's raw size, stored size and savings in human-readable units (KiB, MiB or GiB)."""
    sizes_df = capacity.with_readable_sizes(table_storage(spark, data_dir))
    return sizes_df.select(
        "table_name",
        "row_count",
        "raw_size",
        "stored_size",
        "saved_size",
        "usd_saved_per_month",
    )


def column_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each table's columns by storage size."""
    store = Store(spark, data_dir)
    return capacity.column_storage(
        read_footers(store, STORED_TABLES), store.read_each(*STORED_TABLES)
    )


def partition_storage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report storage per month partition of the chain tables, first writing partitioned copies if needed."""
    store = Store(spark, data_dir)
    if not all(map(store.is_managed, CHAIN_TABLES)):
        frames = store.read_each(*CHAIN_TABLES)
        store = output_store(spark, out_dir, "partition_storage")
        store.append("by-month", frames)
    partitioned_frames = {table: store.scan(table) for table in CHAIN_TABLES}
    return capacity.partition_storage(
        list_files(store, CHAIN_TABLES), partitioned_frames
    )


def string_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the byte lengths of hashes and signatures in each Bitcoin and Solana table."""
    return capacity.string_volume(
        Store(spark, data_dir).read_each(*BITCOIN_AND_SOLANA_TABLES)
    )


def page_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the page count and the number of rows per 4 KiB for each paginated table."""
    return capacity.page_sizing(
        Store(spark, data_dir).read_each(*capacity.NUMBER_BYTES)
    )


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for the Solana transaction columns that compress well due to low cardinality."""
    return capacity.cardinality_profile(
        Store(spark, data_dir).read(SOLANA_TRANSACTIONS)
    )


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each chain table's historical growth one year ahead."""
    return capacity.volume_forecast(Store(spark, data_dir).read_each(*CHAIN_TABLES))

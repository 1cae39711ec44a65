"""Shared Parquet write options and helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import TemporarySetting
from ledgerlens.sources.tables import UNIQUE_TEXT_COLUMNS

# For persistent tables.
ZSTD_WRITE_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 3}
# For intermediate data that is read once or twice. Small row groups let Spark split each file across many tasks.
SNAPPY_WRITE_OPTIONS = {"compression": "snappy", "parquet.block.size": 8 * 1024**2}

_NO_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{column}": False for column in UNIQUE_TEXT_COLUMNS
}
# No _SUCCESS marker is needed: the commit, or the call returning, already signals that a write is complete.
_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
# Spark's default timestamp encoding has no min/max statistics, which prevents data skipping on time filters.
_TIMESTAMP_MICROS_SETTING = TemporarySetting(
    "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
)


def write_parquet(
    rows: DataFrame,
    path: str,
    options: dict[str, object],
    folders_by: Sequence[str] = (),
) -> None:
    """Write the rows to a new folder, partitioned by the ``folders_by`` columns, if any."""
    writer = rows.write.options(
        **_NO_DICTIONARY_OPTIONS, **_NO_SUCCESS_FILE_OPTIONS, **options
    )
    with _TIMESTAMP_MICROS_SETTING.applied(rows.sparkSession):
        writer.parquet(path, partitionBy=list(folders_by) or None)


def read_merged_schema(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return the merged schema of all files under ``paths`` as a DDL string. This reads every file's footer."""
    df = spark.read.options(mergeSchema=True, recursiveFileLookup=True).parquet(*paths)
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)

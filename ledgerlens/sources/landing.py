"""Batch and streaming readers for files that upstream systems deliver to a landing folder.

A table lands in ``<folder>/<name>.parquet`` or, for JSON Lines, in ``<folder>/<name>.json``. The path is either a single
file or a folder that is read recursively. Files must be delivered atomically, for example by moving them into place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.files import Folder
from ledgerlens.sources.tables import Table

FILE_FORMATS = ("parquet", "json")

_OPTIONS = {"recursiveFileLookup": "true", "mode": "FAILFAST", "timeZone": "UTC"}
# By default Spark ignores files more than a week older than the newest one, which would drop late-arriving files.
_MAX_FILE_AGE = "36500d"


def has_landed(
    spark: SparkSession, folder: str, table: Table, file_format: str = "parquet"
) -> bool:
    return Folder(spark, folder).exists(f"{table.name}.{file_format}")


def get_landed_size_bytes(
    spark: SparkSession, folder: str, table: Table, file_format: str = "parquet"
) -> int:
    return Folder(spark, folder).size(f"{table.name}.{file_format}")


def read_landed_table(
    spark: SparkSession, folder: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    reader = spark.read.format(file_format).schema(table.schema).options(**_OPTIONS)
    return reader.load(f"{folder}/{table.name}.{file_format}")


def stream_landed_table(
    spark: SparkSession,
    folder: str,
    table: Table,
    file_format: str = "parquet",
    max_files: int | None = None,
    max_bytes: int | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Stream the table's files, limiting each micro-batch by ``max_files`` or, if that is unset, ``max_bytes``.

    The path need not exist yet. If ``archive`` is set, Spark moves processed files there and never lists them again.
    """
    reader = (
        spark.readStream.format(file_format)
        .schema(table.schema)
        .options(**_OPTIONS, maxFileAge=_MAX_FILE_AGE)
    )
    if archive:
        reader = reader.options(cleanSource="archive", sourceArchiveDir=archive)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    elif max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    # Use a glob pattern so that the path can be a single file or not exist yet.
    return reader.load(f"{folder}/{{{table.name}.{file_format}}}")

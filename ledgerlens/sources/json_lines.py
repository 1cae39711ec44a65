"""Export results as JSON Lines for consumers outside Spark."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one UTF-8 JSON object per row to a new folder, with explicit nulls and UTC timestamps."""
    df.write.options(
        ignoreNullFields=False, timeZone="UTC", timestampFormat=_TIME_FORMAT
    ).json(path)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines with an explicit schema, failing on malformed records instead of returning null rows."""
    return spark.read.schema(schema).options(mode="FAILFAST", timeZone="UTC").json(path)


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Write a new version of the data under ``folder`` and return it as read back from the written files.

    Each version is a timestamped folder. The current version is the last in sorted order that contains ``_SUCCESS``.
    """
    version_path = f"{folder}/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
    write_json_lines(df, version_path)
    return read_json_lines(df.sparkSession, version_path, df.schema)

"""Bucketed copies of the transaction tables, for recurring audits.

Rows with the same transaction id share a bucket, so Spark can group or join on the id without a shuffle. Bucketing by
id rather than by block also avoids skew, as an oversized block is spread across all buckets.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame

from ledgerlens.session import BUCKET_BYTES
from ledgerlens.sources.parquet import ZSTD_WRITE_OPTIONS
from ledgerlens.sources.scratch import estimate_size_bytes
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import ChainTable

# Spark's limit on the number of buckets.
_MAX_BUCKETS = 100_000


def write_bucketed_by_id(
    source: Store,
    table: ChainTable,
    path: str,
    buckets: int | None = None,
    catalog_name: str | None = None,
) -> DataFrame:
    """Write the table to a new directory, one sorted file per bucket, and register the temp view ``<name>_by_id``.

    Given an unused ``catalog_name``, the table also stays in Spark's catalog for other sessions and applications.
    The default bucket count targets an in-memory size of about ``spark.ledgerlens.bucketBytes`` per bucket.
    """
    spark = source.spark
    table_name = catalog_name or f"buckets_{uuid.uuid4().hex}"
    source_df = source.read(table)
    buckets = buckets or _estimate_bucket_count(source_df)
    writer = source_df.repartition(buckets, table.hash_column).write.options(
        path=path, **ZSTD_WRITE_OPTIONS
    )
    writer.bucketBy(buckets, table.hash_column).sortBy(table.hash_column).saveAsTable(
        table_name, "parquet"
    )
    bucketed_df = spark.table(table_name)
    if catalog_name is None:
        # Bucketed writes must go through the catalog. The table is external, so dropping it keeps the data files.
        spark.sql(f"DROP TABLE {table_name}")
    bucketed_df.createOrReplaceTempView(f"{table.name}_by_id")
    return bucketed_df


def _estimate_bucket_count(df: DataFrame) -> int:
    """Estimate the bucket count from the in-memory size, since a single task sorts or groups an entire bucket.

    File size would underestimate the memory needed, because repeated block hashes and timestamps compress very well.
    """
    spark = df.sparkSession
    required_buckets = math.ceil(estimate_size_bytes(df) / BUCKET_BYTES.get(spark))
    return min(
        max(required_buckets, spark.sparkContext.defaultParallelism // 2, 1),
        _MAX_BUCKETS,
    )

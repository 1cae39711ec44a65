"""Readers for the corpus tables, each stored as a Parquet file or directory named ``<name>.parquet``.

- ``documents``: doc_id, text, lang, source
- ``labels``: doc_id, quality (1 for a good document, 0 for a bad one)
- ``pages``: page_id, url, html
- ``benchmark``: item_id, text
- ``embeddings``: vec_id, embedding
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.files import Folder

_MIN_TASK_BYTES = 512 * 1024
_SMALL_BYTES_PER_CORE = 4 * 1024**2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning it if the scan is too small to use all cores."""
    df = read_table(spark, data_dir, name)
    size_bytes = Folder(spark, data_dir).size(f"{name}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < num_cores * _SMALL_BYTES_PER_CORE
        else df
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by CRC-32 of the decimal ``doc_id`` modulo ``num_folds``, which any tool can reproduce."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def resolve_quality_labels(labels_df: DataFrame) -> DataFrame:
    """Return one ``good`` flag per labelled ``doc_id``, ignoring nulls and dropping ids with conflicting labels."""
    valid_df = labels_df.filter(F.isnotnull("doc_id") & F.col("quality").isin(0, 1))
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min("quality").alias("lowest"), F.max("quality").alias("highest")
    )
    return label_range_df.filter("lowest = highest").selectExpr(
        "doc_id", "lowest = 1 AS good"
    )

"""Read Parquet footer metadata on the executors without scanning the data pages."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import Table

CHUNK_STATS = ("row_count", "null_count", "raw_bytes", "stored_bytes")
_CHUNK_TYPE = (
    f"struct<column_name:string, {', '.join(f'{name}:bigint' for name in CHUNK_STATS)}>"
)


def list_files(store: Store, tables: Collection[Table]) -> DataFrame:
    """Return the ``table_name``, ``path`` and ``file_bytes`` of the tables' data files without opening them."""
    paths = [path for table in tables for path in store.data_paths(table)]
    files_df = (
        store.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths)
    )
    table_name = F.regexp_extract(
        "path", rf".*/({'|'.join(table.name for table in tables)})\.parquet(/|$)", 1
    )
    return files_df.select(
        table_name.alias("table_name"), "path", F.col("length").alias("file_bytes")
    )


def read_footers(store: Store, tables: Collection[Table]) -> DataFrame:
    """Return one row per data file of the tables, with its ``table_name`` and column chunk statistics.

    ``chunks`` has an entry per row group and column. Its ``null_count`` is null if the writer did not record one.
    """
    chunk_type = pa.struct(
        {"column_name": pa.string()} | dict.fromkeys(CHUNK_STATS, pa.int64())
    )

    def read_footer(path: str) -> pq.FileMetaData:
        # Hadoop paths are not percent-encoded and use the s3a scheme for S3.
        uri = re.sub(r"^s3a:", "s3:", quote(path, safe="/:@="))
        filesystem, file_path = FileSystem.from_uri(uri)
        return pq.read_metadata(file_path, filesystem=filesystem)

    def iter_chunk_stats(footer: pq.FileMetaData) -> Iterator[tuple]:
        for row_group in map(footer.row_group, range(footer.num_row_groups)):
            for chunk in map(row_group.column, range(row_group.num_columns)):
                null_count = chunk.statistics.null_count if chunk.statistics else None
                sizes = chunk.total_uncompressed_size, chunk.total_compressed_size
                yield chunk.path_in_schema, row_group.num_rows, null_count, *sizes

    def extract_footer_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = [
                list(iter_chunk_stats(read_footer(path)))
                for path in batch["path"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "table_name": batch["table_name"],
                    "chunks": pa.array(chunks, pa.list_(chunk_type)),
                }
            )

    # Coalesce, or Spark would plan one task per large file even though only its last few kilobytes are read.
    files_df = list_files(store, tables).coalesce(
        store.spark.sparkContext.defaultParallelism
    )
    return files_df.mapInArrow(
        extract_footer_stats, f"table_name string, chunks array<{_CHUNK_TYPE}>"
    )

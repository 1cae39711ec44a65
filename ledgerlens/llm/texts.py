"""Helpers for passing whole texts to Python in Arrow batches.

Texts are passed as UTF-8 bytes so that invalid encoding cannot fail a task. Null texts are passed as empty bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgerlens.functions.columns import ColumnOrName, as_column


def encode_utf8(text: ColumnOrName) -> Column:
    return F.coalesce(as_column(text).cast("string"), F.lit("")).cast("binary")


def iter_text_chunks(texts: Iterable[bytes], chunk_bytes: int) -> Iterator[list[bytes]]:
    """Yield chunks of whole texts in input order, each exceeding ``chunk_bytes`` by at most one text."""
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= chunk_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def map_texts(
    text: ColumnOrName,
    func: Callable[[list[bytes]], Iterable],
    result_type: str,
    chunk_bytes: int = 1 << 20,
) -> Column:
    """Apply ``func`` to the texts in chunks to bound its memory usage. It must return one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks((text.as_py() for text in texts), chunk_bytes)
        return pa.array(
            [value for chunk in chunks for value in func(chunk)], arrow_type
        )

    # Mark the UDF nondeterministic so Spark does not inline it into filters on its result and evaluate it twice.
    return F.arrow_udf(apply, spark_type).asNondeterministic()(encode_utf8(text))

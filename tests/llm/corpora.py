"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    ),
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 345 ---",
    "one",
    "É\u00a0é 𝄞\x00 \x1c İß\u2028x",
    "a\n\na\n \n \na\r\na",
)
# Names that collide with the operators' internal columns, plus some that need escaping.
CLASHING_COLUMN_NAMES = (
    "row",
    "id",
    "band",
    "size",
    "fields",
    "seed",
    "words",
    "Total",
    "key",
    "count",
    "a.b",
    "c`d",
    "good",
)


def make_corpus_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row, strict=False)) for row in rows],
        SCHEMAS[name],
    )


def table(spark: SparkSession, name: str, rows: Iterable[Sequence] = ()) -> DataFrame:
    return spark.createDataFrame(make_corpus_arrow_table(name, rows))


def documents(spark: SparkSession, texts: Iterable[str | None] = ()) -> DataFrame:
    return table(spark, "documents", enumerate(texts))


def write_corpus(output_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all corpus tables to ``output_dir`` and return its path. Unspecified tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_corpus_arrow_table(name, rows_by_table.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def words(count: int, seed: object, letters: str = "abcdefghiklmnoprstu") -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def generate_prose(count: int, seed: object, **options: str) -> str:
    return " ".join(words(count, seed, **options))


def generate_corrupted_text(count: int, seed: int) -> str:
    """Generate text with one of three corruption patterns, selected by ``seed``."""
    clean_words = words(count, seed)
    return [
        "### ".join(clean_words),
        "!! ".join(clean_words).upper(),
        " | ".join(clean_words),
    ][seed % 3]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CLASHING_COLUMN_NAMES}
        | {"tie": F.expr("map(1, 2)")}
    )


def assert_clashing_columns_kept(rows: Iterable[Mapping]) -> None:
    assert {tuple(row[name] for name in CLASHING_COLUMN_NAMES) for row in rows} == {
        CLASHING_COLUMN_NAMES
    }


def assert_columns_match(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the leading columns of ``result_df`` match the DuckDB query's column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(query)
        assert result_df.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(
            result_df.select(expected.columns).collect(), expected.fetchall()
        )

"""From raw documents to training shards: filter by quality, deduplicate, decontaminate, mix and shard.

Each stage takes a Spark session, the previous stage's output and the directory of corpus tables. Every stage except
the last preserves its input columns, regardless of their names. Empty input produces empty output.
Run it as ``python corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import build_session
from ledgerlens.llm.decontamination import find_leaks
from ledgerlens.llm.frames import pack_rows, unpack_rows
from ledgerlens.llm.jobs import SHARDS
from ledgerlens.llm.mixing import Mixture, take_mixture, tempered_mixture
from ledgerlens.llm.near_duplicates import drop_near_duplicates
from ledgerlens.llm.quality_ranker import fit_quality_ranker
from ledgerlens.llm.sharding import assign_shards, write_shards
from ledgerlens.llm.tables import read_table, read_texts
from ledgerlens.llm.text_statistics import with_statistics
from ledgerlens.sources.scratch import create_snapshot, temporary_snapshots


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality ranker trained on ``labels``. Statistics are computed once per full text.

    Null text is treated as empty. Identical texts and duplicate rows get the same result. If there are no labels, all
    documents are kept.
    """
    stats_df = create_snapshot(
        with_statistics(_select_with_row_struct(docs, "doc_id", "text")).drop("text")
    ).rows
    ranker = fit_quality_ranker(stats_df, read_table(spark, sf_dir, "labels"))
    return unpack_rows(ranker.score(stats_df).filter("kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles of the full text), keeping the lowest id.

    Duplicate rows are reduced to one. Documents with null text or no words are always kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` passage anywhere in their full text.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    flagged_df = find_leaks(
        _select_with_row_struct(docs, "doc_id", "text"),
        read_table(spark, sf_dir, "benchmark"),
    )
    return unpack_rows(flagged_df.filter("NOT contaminated"))


def mix_to_target_weights(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    mixture: Mixture | DataFrame | None = None,
) -> DataFrame:
    """Keep the documents scheduled before any source is exhausted. The default mixture downweights the largest sources.

    Null is treated as a separate source. Every row counts as one block, including duplicates and rows with null, empty
    or very long text.
    """
    return take_mixture(docs, tempered_mixture(docs) if mixture is None else mixture)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot``, overwriting any existing columns with those names.

    Every row gets its own slot, including duplicates and rows with nulls or with empty or very long text.
    """
    return assign_shards(docs, SHARDS)


def _select_with_row_struct(docs: DataFrame, *names: str) -> DataFrame:
    """Select an operator's input columns plus the full row as a struct, so the originals cannot be overwritten."""
    return pack_rows(docs, **{name: F.col(name) for name in names})


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
    ("sharding", cut_into_shards),
]


def run(
    spark: SparkSession, sf_dir: str, mixture: Mixture | DataFrame | None = None
) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    A stage's input and temporary data are deleted once its output is written. ``mixture`` sets the target weights.
    """
    docs = read_texts(spark, sf_dir, "documents")
    snapshot = None
    for stage in (
        dict(STAGES)
        | {"source_mixing": partial(mix_to_target_weights, mixture=mixture)}
    ).values():
        with temporary_snapshots() as snapshots_to_delete:
            snapshots_to_delete += [snapshot] if snapshot else []
            snapshot = create_snapshot(stage(spark, docs, sf_dir))
            snapshots_to_delete.remove(snapshot)
        docs = snapshot.rows
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    parser.add_argument(
        "--weights", help="Parquet table with a whole-number weight for each source"
    )
    arguments = parser.parse_args()
    spark = build_session()
    mixture = spark.read.parquet(arguments.weights) if arguments.weights else None
    write_shards(run(spark, arguments.tables, mixture), arguments.output)


if __name__ == "__main__":
    main()

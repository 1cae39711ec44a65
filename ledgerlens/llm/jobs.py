"""Jobs that run each operator on a directory of corpus tables with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import find_leaks
from ledgerlens.llm.exact_duplicates import group_exact_duplicates
from ledgerlens.llm.language_id import fit_language_model, identify_languages
from ledgerlens.llm.licenses import BASE, scan_licenses
from ledgerlens.llm.link_graph import rate_hosts
from ledgerlens.llm.mixing import mix_sources, tempered_mixture
from ledgerlens.llm.near_duplicates import group_near_duplicates
from ledgerlens.llm.quality_ranker import fit_quality_ranker
from ledgerlens.llm.quality_rules import fit_quality_rules
from ledgerlens.llm.sharding import assign_and_write_shards
from ledgerlens.llm.shingles import SimilarityConfig
from ledgerlens.llm.tables import in_fold, read_table, read_texts
from ledgerlens.llm.text_statistics import materialize_statistics
from ledgerlens.llm.texts import encode_utf8
from ledgerlens.llm.token_alignment import align_tokens, count_linked_pairs, score_links
from ledgerlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    host_edges,
    classify_urls,
    select_seed_hosts,
)
from ledgerlens.llm.vocabularies import TokenizerFile
from ledgerlens.llm.warc_reader import read_warc
from ledgerlens.llm.warc_writer import (
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    ArchiveLayout,
    write_warc,
)
from ledgerlens.llm.whitening import (
    scaled_squared_distance,
    fit_whitening,
    quantise_vectors,
)
from ledgerlens.sources.parquet import SNAPPY_WRITE_OPTIONS, write_parquet
from ledgerlens.sources.scratch import create_snapshot, new_work_folder

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
TRUSTED_DOMAINS = ("edu", "gov", "org")
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)
BLOCK_TOKENS = 2048
SHARDS = 24
ARCHIVE_LAYOUT = ArchiveLayout(segment_bytes=8192)
EMBEDDING_STEPS = 256
TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

_ID_BYTES = 8


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to its host's link-based trust and distrust scores."""
    pages = read_table(spark, data_dir, "pages")
    host_scores = rate_hosts(
        host_edges(pages), select_seed_hosts(pages, TRUSTED_DOMAINS, BLOCKED_HOST_WORDS)
    )
    return classify_urls(pages.select("page_id", "url"), URL_RULES, host_scores).drop(
        "url"
    )


def mixture_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the time slot of its token block, in a mixture that downweights the largest sources.

    ``n_tokens`` is the word count plus one end-of-document token, so it is 1 for null or empty text.
    """
    token_count = (
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast(
            "bigint"
        )
        + 1
    )
    doc_sizes = read_texts(spark, data_dir, "documents").select(
        "doc_id", "source", token_count.alias("n_tokens")
    )
    documents = create_snapshot(doc_sizes).rows
    block_options = {"block_size": BLOCK_TOKENS, "size": F.col("n_tokens")}
    return mix_sources(
        documents, tempered_mixture(documents, **block_options), **block_options
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, shards: int = SHARDS, out_dir: str | None = None
) -> DataFrame:
    """Write the documents to shards, read them back, and return each document's shard metadata.

    The sharding strategy (``law``) is ``rows``: row counts differ by at most one, so shard growth is not supported.
    """
    path = out_dir or new_work_folder(spark, "shards")
    return assign_and_write_shards(
        read_table(spark, data_dir, "documents"), path, shards
    ).select(
        "doc_id",
        (F.octet_length(encode_utf8("text")).cast("bigint") + _ID_BYTES).alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each record's metadata.

    A response's size and digest are taken from its reassembled payload, and a revisit's from its headers.
    """
    path = out_dir or new_work_folder(spark, "archives")
    write_warc(read_texts(spark, data_dir, "pages"), path, ARCHIVE_LAYOUT)
    is_revisit = "record_type = 'revisit'"
    return read_warc(spark, path).selectExpr(
        f"bigint(headers['{PAGE_ID.lower()}']) AS page_id",
        f"if({is_revisit}, bigint(http_headers['content-length']), octet_length(payload)) AS payload_bytes",
        f"if({is_revisit}, split_part(headers['warc-payload-digest'], ':', 2), sha2(payload, 256)) AS payload_digest",
        "record_type",
        f"bigint(headers['{REFERS_TO_PAGE_ID.lower()}']) AS refers_to",
        "segments",
        "problem",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the leak count, leaked word count and smallest matching item id."""
    documents = read_texts(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(documents, read_table(spark, data_dir, "benchmark")).selectExpr(
        "doc_id",
        "contaminated",
        "array_size(leaks) AS n_leaks",
        "aggregate(leaks, 0, (words, leak) -> words + leak.last_word - leak.first_word + 1) AS leaked_words",
        "array_min(leaks.item_id) AS item_id",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark documents as kept if they pass the base rules and an isolation forest does not flag them as anomalous."""
    statistics = materialize_statistics(read_texts(spark, data_dir, "documents"))
    rules = fit_quality_rules(statistics, read_table(spark, data_dir, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return rules.judge(statistics).select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` quarter of the documents."""
    documents = read_texts(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(
        documents.select("doc_id", "held_out", "text"), model
    ).selectExpr(
        "doc_id", "held_out", "lang_pred", "score", "array_size(spans) AS n_spans"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Group documents whose five-word shingle similarity is at least ``percent``, and keep the first of each group."""
    return group_near_duplicates(
        read_texts(spark, data_dir, "documents"), SimilarityConfig(percent)
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the word positions of its base phrases."""
    scanned = scan_licenses(
        read_texts(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned.withColumn(
        "base", F.filter("detections", lambda detection: detection.kind == BASE)
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(array_size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained without the labels of the ``held_out`` third."""
    statistics = materialize_statistics(read_texts(spark, data_dir, "documents"))
    held_out = in_fold(1, 3)
    ranker = fit_quality_ranker(
        statistics, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return ranker.score(statistics).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.col("kept").cast("int").alias("predicted"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text after whitespace normalisation, and keep the first of each group."""
    return group_exact_duplicates(read_texts(spark, data_dir, "documents"))


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 4
) -> DataFrame:
    """Quantise the embeddings to steps of 1/256 and whiten them, returning one row per vector and component.

    The transform is fitted on the ``n`` distinct vectors. ``deviation`` is n² times a vector's squared distance
    from their mean, and ``identity_error`` measures how far their whitened covariance is from the identity matrix.
    """
    vectors = quantise_vectors(
        read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"),
        EMBEDDING_STEPS,
    )
    distinct_vectors = create_snapshot(vectors.select("embedding").distinct()).rows
    whitening = fit_whitening(distinct_vectors, components)
    whitened = whitening.whiten(
        vectors.withColumn("deviation", scaled_squared_distance(distinct_vectors))
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        F.expr("place + 1 AS component"),
        F.lit(whitening.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.lit(whitening.explained)
        .cast("array<double>")[F.col("place")]
        .alias("explained"),
        F.lit(whitening.identity_error(distinct_vectors)).alias("identity_error"),
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers, and score the alignment links by corpus frequency.

    The `TOKENIZER_FILES` are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    files = (
        TokenizerFile.read(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))
        for name in TOKENIZER_FILES
    )
    summaries = align_tokens(
        read_texts(spark, data_dir, "documents").select("doc_id", "text"), *files
    ).selectExpr(
        "doc_id",
        "bigint(array_size(a_ids)) AS n_a",
        "bigint(array_size(b_ids)) AS n_b",
        "bigint(array_size(a_ends)) AS n_groups",
        "if(groups = '', '', sha2(groups, 256)) AS groups_sha256",
        "links",
    )
    path = new_work_folder(spark, "alignment")
    write_parquet(summaries, path, SNAPPY_WRITE_OPTIONS)
    aligned = spark.read.schema(summaries.schema).parquet(path)
    return score_links(aligned, count_linked_pairs(aligned)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )

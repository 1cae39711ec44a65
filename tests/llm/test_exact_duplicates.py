from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import jobs, statements
from ledgerlens.llm.exact_duplicates import (
    drop_exact_duplicates,
    group_exact_duplicates,
)
from ledgerlens.llm.misra_gries import frequent_values
from tests.comparing import count_shuffled_rows
from tests.llm import corpora
from tests.rows import make_local_df, values


def normalize_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def group_by_full_text(rows: list[tuple]) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[normalize_whitespace(text)].append(doc_id)
    expected_rows = Counter()
    for text, ids in ids_by_text.items():
        min_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected_rows.update(
            (
                member_id,
                min_id,
                len(ids),
                member_id == min_id,
                hashlib.sha256(text.encode()).hexdigest(),
            )
            for member_id in ids
        )
    return expected_rows


def make_skewed_rows() -> list[tuple]:
    """Generate rows where a third share one hot key and the rest are short letter/whitespace strings, often duplicated."""
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("ab \t\n\x0b\x0c\r\u00a0\x1c", k=rng.randrange(6)))
        for _ in range(1000)
    ]
    texts += [rng.choice(["hot text", "hot\r\ntext", "hot  text"]) for _ in range(500)]
    return rng.sample(
        list(zip(rng.sample(range(-1000, 1000), len(texts)), texts, strict=True)),
        len(texts),
    )


@pytest.mark.parametrize("counters", [1, 3, 40, None])
def test_groups_match_full_text_comparison_for_any_sketch_size(spark, counters):
    df = corpora.table(spark, "documents", make_skewed_rows()).repartition(5)
    groups_df = group_exact_duplicates(df, counters)
    assert Counter(map(tuple, groups_df.collect())) == group_by_full_text(
        make_skewed_rows()
    )


@pytest.mark.parametrize("counters", [1, 4, 25])
def test_misra_gries_summary_respects_size_and_error_bounds(spark, counters):
    rng = random.Random(counters)
    items = sorted(int(rng.paretovariate(0.6)) for _ in range(3000)) + [None] * 1000
    df = make_local_df(spark, "item bigint", [(item,) for item in items]).repartition(7)
    summary = dict(frequent_values(df, F.col("item"), counters).collect())
    assert len(summary) <= counters
    for item, count in Counter(items).items():
        assert 0 <= count - summary.get(item, 0) <= len(items) / (counters + 1)


def test_hot_key_duplicates_are_not_shuffled(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    assert count_shuffled_rows(group_exact_duplicates(df)) == 2000
    assert count_shuffled_rows(drop_exact_duplicates(df)) == 2001


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    long_text = corpora.generate_prose(300_000, "long")
    edge_case_rows = [
        *enumerate(corpora.EDGE_CASE_TEXTS),
        (20, long_text),
        (21, long_text.replace(" ", "\n ")),
        (22, f"{long_text} "),
    ]
    edge_case_rows += [
        (30, "twice"),
        (30, "twice"),
        (None, "twice"),
        (None, "no id"),
        (None, "no\tid"),
        (4, "same id"),
    ]
    df = corpora.with_clashing_columns(
        corpora.table(spark, "documents", edge_case_rows)
    )
    df = df.selectExpr("*", "1 AS digest", "2 AS keep_id")
    expected = group_by_full_text(edge_case_rows)
    assert Counter(map(tuple, group_exact_duplicates(df).collect())) == expected

    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert Counter(values(deduplicated_df, "doc_id")) == Counter(
        keep_id for keep_id, _ in {(row[1], row[4]) for row in expected}
    )
    assert set(values(deduplicated_df, "doc_id", "text")) <= set(edge_case_rows)
    corpora.assert_clashing_columns_kept(deduplicated_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(corpora.documents(spark)).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    groups_df = jobs.exact_duplicate_groups(spark, sample_dir)
    corpora.assert_columns_match(
        groups_df, statements.EXACT_DUPLICATE_GROUPS, sample_dir
    )

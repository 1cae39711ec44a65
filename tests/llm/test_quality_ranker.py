from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import jobs
from ledgerlens.llm.quality_ranker import (
    FEATURES,
    QualityRanker,
    fit_quality_ranker,
    fit_weights,
    compute_merit_threshold,
    sample_preference_pairs,
)
from ledgerlens.llm.tables import in_fold, read_table
from ledgerlens.llm.text_statistics import materialize_statistics, with_statistics
from tests.llm import corpora
from tests.rows import make_local_df, values

TEXTS = [
    (
        corpora.generate_corrupted_text(30 + n, n)
        if n % 4 == 0
        else corpora.generate_prose(30 + n, n)
    )
    for n in range(100)
]
LABELS = [(n, int(n % 4 != 0)) for n in range(100)]


def test_held_out_labels_are_predicted(spark, large_sample_dir):
    scores_df = jobs.quality_scores(spark, large_sample_dir)
    held_out_df = scores_df.filter("held_out").join(
        read_table(spark, large_sample_dir, "labels"), "doc_id"
    )
    assert values(held_out_df, "avg(int(predicted = quality))")[0] > 0.99
    assert values(
        scores_df, "count_if(score BETWEEN 0 AND 1 AND predicted = int(score >= 0.5))"
    ) == [10_000]


def test_scores_are_independent_of_held_out_labels_and_metadata(spark, tmp_path):
    data_dir = corpora.write_corpus(tmp_path, documents=enumerate(TEXTS), labels=LABELS)
    expected = jobs.quality_scores(spark, data_dir).collect()
    held_out_ids = values(
        corpora.documents(spark, TEXTS).filter(in_fold(1, 3)), "doc_id"
    )
    flipped_labels = [
        (doc_id, quality ^ (doc_id in held_out_ids)) for doc_id, quality in LABELS
    ]
    modified_docs = [
        (doc_id, text, "xx", f"source-{doc_id}") for doc_id, text in enumerate(TEXTS)
    ][::-1]
    actual = jobs.quality_scores(
        spark,
        corpora.write_corpus(tmp_path, documents=modified_docs, labels=flipped_labels),
    ).collect()
    assert sorted(expected) == sorted(actual)


def test_learns_subtle_defect_when_merit_scores_are_far_from_zero(spark, tmp_path):
    texts = [corpora.words(200, n) for n in range(600)]
    for words in texts[::2]:
        words[5::10] = words[::10]
    labels = [(n, n % 2) for n in range(600) if n % 2 == 0 or n > 22]
    data_dir = corpora.write_corpus(
        tmp_path, documents=enumerate(map(" ".join, texts)), labels=labels
    )
    assert values(jobs.quality_scores(spark, data_dir), "doc_id", "predicted") == [
        (n, n % 2) for n in range(600)
    ]
    filtered_df = corpus_pipeline.keep_good_documents(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    assert values(filtered_df, "doc_id") == list(range(1, 600, 2))


@pytest.mark.parametrize("offset", [0, 75, -(10**6)])
def test_merit_threshold_is_optimal_at_any_offset(spark, offset):
    rng = random.Random(1)
    merits = sorted(rng.uniform(-5, 5) for _ in range(200))
    rows = [
        (merit, rng.choice([None, merit + rng.gauss(0, 1) > 1])) for merit in merits
    ]
    candidate_splits = (
        (
            sum(label == (merit < upper) for merit, label in rows),
            lower - upper,
            (lower + upper) / 2,
        )
        for lower, upper in pairwise(merits)
    )
    shifted_df = make_local_df(
        spark,
        "merit double, good boolean",
        [(merit + offset, label) for merit, label in rows],
    )
    assert compute_merit_threshold(shifted_df) - offset == pytest.approx(
        min(candidate_splits)[2], abs=1e-4
    )
    assert compute_merit_threshold(
        shifted_df, reject_share=0
    ) - offset == pytest.approx(merits[0] - 1)


def test_fitted_weights_match_gradient_descent(spark):
    statistics_df = materialize_statistics(corpora.documents(spark, TEXTS))
    pairs = [(n + 1, n) for n in range(0, 99, 2)]
    features = np.array(values(statistics_df, "doc_id", *FEATURES))[:, 1:]
    feature_diffs = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    weights = np.zeros(len(FEATURES))
    for _ in range(20_000):
        weights += (
            feature_diffs / (1 + np.exp(feature_diffs @ weights))[:, None]
        ).mean(axis=0) - 0.001 * weights
    fitted_weights = fit_weights(
        statistics_df,
        make_local_df(spark, "winner bigint, loser bigint", pairs),
        penalty=0.001,
    )
    assert fitted_weights == pytest.approx(tuple(weights), abs=1e-5)


def test_learns_ranking_from_pairwise_preferences_without_labels(spark):
    clean_words = corpora.words(100, "graded")
    texts = [
        " ".join(word + "#" * (index < noise) for index, word in enumerate(clean_words))
        for noise in range(0, 100, 5)
    ]
    rng = random.Random(0)
    pairs = [
        *(tuple(sorted(rng.sample(range(20), 2))) for _ in range(80)),
        (3, 99),
        (None, 1),
        (4, 4),
    ]
    statistics_df = materialize_statistics(corpora.documents(spark, texts))
    weights = fit_weights(
        statistics_df,
        make_local_df(spark, "winner bigint, loser bigint", pairs),
        max_pairs=50,
    )
    ranking = values(
        QualityRanker(weights, 0.0).score(statistics_df), "-merit", "doc_id"
    )
    assert [doc_id for _, doc_id in ranking] == list(range(20))


def test_sampling_respects_max_pairs_and_pairs_good_with_bad_documents(spark):
    labels_df = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.expr("id >= 1000 AS good")
    )
    pairs = sample_preference_pairs(labels_df, max_pairs=300).collect()
    assert 250 < len(pairs) <= 300
    assert all(loser < 1000 <= winner for winner, loser in pairs)


def test_reject_share_applies_to_all_rows_and_edge_cases_are_scored(spark):
    rows = [
        *enumerate(TEXTS),
        (1, TEXTS[1]),
        (None, TEXTS[1]),
        *enumerate(corpora.EDGE_CASE_TEXTS, 200),
    ]
    rows.append((300, corpora.generate_prose(300_000, "long")))
    statistics_df = with_statistics(
        corpora.with_clashing_columns(corpora.table(spark, "documents", rows))
    )
    labels_df = corpora.table(
        spark,
        "labels",
        [*LABELS[:50], *LABELS[:5], (6, 0), (None, 1), (7, None), (999, 0)],
    )
    scored_rows = (
        fit_quality_ranker(statistics_df, labels_df, reject_share=0.6)
        .score(statistics_df)
        .collect()
    )
    assert sum(not row.kept for row in scored_rows) == pytest.approx(
        0.6 * len(rows), abs=3
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    for equivalent_texts in ([TEXTS[1]], [None, ""]):
        assert (
            len({row.score for row in scored_rows if row.text in equivalent_texts}) == 1
        )
    corpora.assert_clashing_columns_kept(scored_rows)


@pytest.mark.parametrize(("quality", "predicted"), [(None, 1), (1, 1), (0, 0)])
def test_single_class_or_null_labels_give_constant_prediction(
    spark, tmp_path, quality, predicted
):
    data_dir = corpora.write_corpus(
        tmp_path, documents=enumerate(TEXTS), labels=[(n, quality) for n in range(9)]
    )
    assert set(values(jobs.quality_scores(spark, data_dir), "score", "predicted")) == {
        (predicted, predicted)
    }

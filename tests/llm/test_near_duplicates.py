from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from ledgerlens.llm import jobs, statements
from ledgerlens.llm.near_duplicates import (
    TILE_SHINGLES,
    drop_near_duplicates,
    group_near_duplicates,
)
from ledgerlens.llm.shingles import SimilarityConfig, super_minhash
from tests.llm import corpora
from tests.rows import values
from tests.sessions import STRESS_SETTINGS, create_session_with_settings


def group_duplicates_brute_force(texts, percent):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words}
        for words in tokenized
    ]
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        ):
            min_id, max_id = sorted([component_ids[a], component_ids[b]])
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return [
        (n, len(shingles[n]), label, n == label)
        for n, label in enumerate(component_ids)
    ]


def apply_random_edits(words, num_edits, rng):
    edit_indices = rng.sample(range(len(words)), num_edits)
    return " ".join(
        f"edit{rng.randrange(3)}" if index in edit_indices else word
        for index, word in enumerate(words)
    )


def make_near_duplicate_corpus():
    """Build a corpus of borderline near-duplicates, shared-prefix texts, a transitive chain and exact duplicates."""
    rng = random.Random(7)
    original_words = corpora.words(90, "original")
    chain_words = corpora.words(200, "chain")
    texts = [
        apply_random_edits(original_words, rng.randint(1, 4), rng) for _ in range(150)
    ]
    texts += [
        f"{corpora.generate_prose(70, 'shared')} {corpora.generate_prose(rng.randint(5, 25), n)}"
        for n in range(80)
    ]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 120, 5)]
    texts += [corpora.generate_prose(30, "copy")] * 40
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("percent", "settings"),
    [
        (85, {}),
        (85, {TILE_SHINGLES.key: "500"}),
        (80, STRESS_SETTINGS | {TILE_SHINGLES.key: "500"}),
    ],
    ids=["one tile", "many tiles", "many tiles and shuffled joins"],
)
def test_groups_match_brute_force(spark, percent, settings):
    texts = make_near_duplicate_corpus()
    groups_df = group_near_duplicates(
        corpora.documents(create_session_with_settings(spark, settings), texts),
        SimilarityConfig(percent),
    )
    assert sorted(groups_df.collect()) == group_duplicates_brute_force(texts, percent)


def test_finds_near_duplicates_of_different_lengths_across_tiles(spark):
    """Texts with a suffix can only match the base passage, and the longest match has exactly 80% similarity."""
    passage = corpora.generate_prose(84, "passage")
    texts = [
        *(f"{passage} {corpora.generate_prose(15 + n % 8, n)}" for n in range(160)),
        passage,
    ]
    groups_df = group_near_duplicates(
        corpora.documents(
            create_session_with_settings(spark, {TILE_SHINGLES.key: "500"}), texts
        )
    )
    assert sorted(groups_df.collect()) == group_duplicates_brute_force(texts, 80)
    assert groups_df.filter("kept").count() == 1 + 160 * 2 // 8


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    at_threshold = corpora.words(24, "exact")
    below_threshold = corpora.words(23, "below")
    long_text = corpora.generate_prose(300_000, "long")
    texts = [
        *map(
            " ".join,
            [at_threshold, at_threshold[:21], below_threshold, below_threshold[:20]],
        ),
        "A b",
        "a\tB\n",
        "b a",
        "É",
        "é",
    ]
    texts += [
        long_text,
        f"{long_text} x",
        long_text[: len(long_text) // 2],
        *corpora.EDGE_CASE_TEXTS * 2,
    ]
    actual = sorted(
        group_near_duplicates(
            corpora.documents(spark, texts), SimilarityConfig(85)
        ).collect()
    )
    assert actual == group_duplicates_brute_force(texts, 85)
    assert [row.component_id for row in actual[:12]] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        9,
        11,
    ]


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text = corpora.generate_prose(60, "text")
    edge_case_rows = [
        (5, text),
        *[(-3, f"{text} more"), (None, "alone")] * 2,
        (8, None),
        (9, None),
    ]
    df = corpora.with_clashing_columns(
        corpora.table(spark, "documents", edge_case_rows)
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert values(deduplicated_df, "doc_id") == [None, -3, 8, 9]
    corpora.assert_clashing_columns_kept(deduplicated_df.collect())


def test_super_minhash_is_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(0, 2**63, (2000, 60)).astype(np.uint64)
    jaccard_estimates = (
        super_minhash(list(unions[:, :45]), 128)
        == super_minhash(list(unions[:, 15:]), 128)
    ).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert jaccard_estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_early_termination_matches_minimum_over_all_element_signatures():
    elements = np.random.default_rng(1).integers(0, 2**63, 300).astype(np.uint64)
    element_signatures = super_minhash(list(elements[:, None]), 64)
    assert np.array_equal(
        np.sort(element_signatures >> 48), np.tile(np.arange(64), (300, 1))
    )
    assert np.array_equal(
        super_minhash([elements, elements[:7]], 64),
        [element_signatures.min(axis=0), element_signatures[:7].min(axis=0)],
    )


def test_job_matches_reference_sql(spark, sample_dir):
    groups_df = jobs.near_duplicate_groups(spark, sample_dir)
    corpora.assert_columns_match(
        groups_df, statements.NEAR_DUPLICATE_GROUPS, sample_dir
    )

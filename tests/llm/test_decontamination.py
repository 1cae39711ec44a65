from __future__ import annotations

import random

import pytest

from ledgerlens.llm import decontamination, jobs
from ledgerlens.llm.decontamination import OverlapConfig, find_leaks, find_skipped_items
from ledgerlens.llm.tables import read_table
from tests.llm import corpora
from tests.rows import values

BENCHMARK_ITEM = corpora.words(30, "item")


def find_leaks_brute_force(tokens: list[str], items: list[list[str]]) -> set[int]:
    leaked_positions = set()
    for item in items:
        for offset in range(-len(item), len(tokens)):
            match_positions = [
                pos
                for pos, word in enumerate(item, offset)
                if 0 <= pos < len(tokens) and tokens[pos] == word
            ]
            for start in match_positions:
                window_matches = [
                    pos for pos in match_positions if start <= pos < start + 13
                ]
                if len(window_matches) >= min(11, len(item) - (len(item) >= 10)):
                    leaked_positions.update(range(start, window_matches[-1] + 1))
    return leaked_positions


def collect_leaks(spark, texts, items):
    leaks_df = find_leaks(
        corpora.documents(spark, texts),
        corpora.table(spark, "benchmark", enumerate(items)),
    )
    return [
        [tuple(leak) for leak in row.leaks]
        for row in sorted(leaks_df.select("doc_id", "leaks").collect())
    ]


@pytest.mark.parametrize(
    ("session", "letters", "space", "most_comparisons"),
    [
        ("spark", "abcdefx", " ", 32),
        ("strained", "abcdefx", " ", 1),
        ("spark", "天地玄黄宇宙洪", "", 0),
    ],
)
def test_seeded_search_matches_brute_force(
    request, monkeypatch, session, letters, space, most_comparisons
):
    monkeypatch.setattr(decontamination, "_MOST_COMPARISONS", most_comparisons)
    rng, (*vocabulary, noise_token) = random.Random(3), letters
    items = [
        rng.choices(vocabulary, k=length)
        for length in (4, 5, 7, 8, 9, 10, 11, 12, 13, 14, 25, 40)
    ]
    items += [
        items[-1][:prefix_len] + rng.choices(vocabulary, k=suffix_len)
        for prefix_len in (7, 9, 12)
        for suffix_len in (0, 2, 8)
    ]
    texts = []
    for _ in range(400):
        noisy_copy = [
            word if rng.random() < 0.87 else noise_token
            for word in rng.choice(items)[rng.randrange(2) :]
        ]
        texts.append(
            rng.choices(vocabulary, k=rng.randrange(8))
            + noisy_copy
            + rng.choices(vocabulary, k=rng.randrange(8))
        )
    actual = collect_leaks(
        request.getfixturevalue(session), map(space.join, texts), map(space.join, items)
    )
    expected = [find_leaks_brute_force(text, items) for text in texts]
    assert [
        {pos for start, end, _ in leaks for pos in range(start, end + 1)}
        for leaks in actual
    ] == expected
    assert 100 < sum(map(bool, expected)) < 300


def test_shared_template_causes_no_false_positives_or_negatives(spark):
    template = corpora.generate_prose(9, "template")
    items = [f"{template} {corpora.generate_prose(10, n)}" for n in range(500)]
    borderline_leak = " ".join(
        [*items[77].split()[:10], "other", "words", items[77].split()[12]]
    )
    clean_texts = (
        f"{template} {corpora.generate_prose(10, -n)}" for n in range(1, 500)
    )
    actual = collect_leaks(spark, [items[300], borderline_leak, *clean_texts], items)
    assert actual == [[(0, 18, 300)], [(0, 12, 77)], *[[]] * 499]


def test_items_below_min_words_are_skipped_and_reported(spark):
    benchmark_df = corpora.table(
        spark, "benchmark", enumerate(["Yes", "?!", None, "yes it is"])
    )
    config = OverlapConfig(min_words=2)
    assert values(find_skipped_items(benchmark_df), "item_id") == [1, 2]
    assert values(find_skipped_items(benchmark_df, config), "item_id") == [0, 1, 2]
    result_df = find_leaks(
        corpora.documents(spark, ["Oh yes.", "Oh yes, it is."]), benchmark_df, config
    )
    assert values(result_df, "doc_id", "contaminated") == [(0, False), (1, True)]


def test_detects_leaks_despite_case_punctuation_and_sparse_substitutions(spark):
    def replace_every_nth_word(n):
        return " ".join(
            "other" if pos % n == 3 else word for pos, word in enumerate(BENCHMARK_ITEM)
        )

    trailing_leak_text = (
        f"{corpora.generate_prose(300_000, 'long')} {' '.join(BENCHMARK_ITEM)}"
    )
    texts = [
        ",\n".join(BENCHMARK_ITEM).upper(),
        replace_every_nth_word(7),
        replace_every_nth_word(4),
        " ".join(BENCHMARK_ITEM[:10]),
        trailing_leak_text,
    ]
    actual = collect_leaks(
        spark, texts, [None, " ".join(BENCHMARK_ITEM), " ".join(BENCHMARK_ITEM), ""]
    )
    assert actual == [[(0, 29, 1)], [(0, 29, 1)], [], [], [(300_000, 300_029, 1)]]


def test_edge_case_rows_are_flagged_independently(spark):
    leaked_text = " ".join(BENCHMARK_ITEM)
    edge_case_rows = [
        *((1, text) for text in corpora.EDGE_CASE_TEXTS),
        (1, leaked_text),
        (1, leaked_text),
        (None, leaked_text),
        (None, "clean"),
    ]
    documents_df = corpora.with_clashing_columns(
        corpora.table(spark, "documents", edge_case_rows)
    )
    benchmark_df = corpora.with_clashing_columns(
        corpora.table(spark, "benchmark", [(None, leaked_text)])
    )
    result_rows = find_leaks(documents_df, benchmark_df).collect()
    assert len(result_rows) == len(edge_case_rows)
    assert all(row.contaminated == (row.text == leaked_text) for row in result_rows)
    corpora.assert_clashing_columns_kept(result_rows)


def test_empty_benchmark_yields_no_leaks(spark):
    assert collect_leaks(spark, [" ".join(BENCHMARK_ITEM)], []) == [[]]


def test_rejects_masks_that_could_miss_a_leak():
    with pytest.raises(ValueError, match="would miss"):
        OverlapConfig(masks=("######",))


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        " ".join(text.split())
        for text in values(read_table(spark, sample_dir, "benchmark"), "text")
    ]
    documents = values(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected_ids = [
        doc_id
        for doc_id, text in documents
        if any(item in " ".join(text.split()) for item in items)
    ]
    assert (
        values(jobs.benchmark_leaks(spark, sample_dir).filter("contaminated"), "doc_id")
        == expected_ids
        != []
    )

from __future__ import annotations

import re
import tracemalloc
from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import jobs
from ledgerlens.llm.language_id import (
    fit_language_model,
    identify_languages,
    label_texts,
)
from ledgerlens.llm.scripts import Alphabet
from ledgerlens.llm.tables import in_fold, read_table
from ledgerlens.llm.viterbi import decode_runs, decode_runs_chunked
from tests.llm import corpora
from tests.rows import values

# Synthetic languages, each with a different set of letters.
LETTERS = {"aa": "aaeklmnop", "bb": "aeeirstuv", "ru": "абвгдежзи"}


def generate_language_text(lang, count, seed=0):
    return corpora.generate_prose(count, seed, letters=LETTERS[lang])


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (n, generate_language_text(lang, 300, n), lang)
        for lang in LETTERS
        for n in range(1, 6)
    ]
    examples += [
        (None, generate_language_text("aa", 50), None),
        (7, None, "aa"),
        (8, "1 2 3", "digits"),
    ]
    return fit_language_model(
        corpora.with_clashing_columns(corpora.table(spark, "documents", examples))
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 5), min_size=1, max_size=4),
    st.integers(0, 6),
    st.integers(0, 10**6),
)
def test_viterbi_score_matches_brute_force(lengths, penalty, seed):
    scores = (
        np.random.default_rng(seed)
        .integers(-6, 1, (3, sum(lengths)))
        .astype(np.float32)
    )
    runs = decode_runs(scores, np.array(lengths), penalty)
    labels = np.repeat(runs.label, runs.last - runs.first + 1)
    assert len(labels) == sum(lengths)

    def score_path(path, word_indices):
        return scores[list(path), word_indices].sum() - penalty * np.count_nonzero(
            np.diff(path)
        )

    for word_indices in np.split(np.arange(len(labels)), np.cumsum(lengths)[:-1]):
        assert score_path(labels[word_indices], word_indices) == max(
            score_path(path, word_indices)
            for path in product(range(3), repeat=len(word_indices))
        )


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 9), min_size=1, max_size=6),
    st.integers(0, 6),
    st.integers(0, 10**6),
)
def test_chunked_decoding_matches_unchunked(lengths, penalty, seed):
    scores = (
        np.random.default_rng(seed)
        .integers(-6, 1, (3, sum(lengths)))
        .astype(np.float32)
    )
    chunked_runs = decode_runs_chunked(
        np.split(scores, np.cumsum(lengths)[:-1], axis=1), penalty
    )
    assert np.array_equal(
        chunked_runs, decode_runs(scores, np.array([sum(lengths)]), penalty)
    )


@pytest.mark.parametrize("piece_bytes", [1, 7, 100, 10**6])
def test_spans_and_scores_match_naive_viterbi(model, piece_bytes):
    penalty, labels = 9.0, range(len(model.languages))
    text = " ... ".join(
        generate_language_text(lang, 1 + n * n % 11, n)
        for n, lang in enumerate([*LETTERS, "bb", "aa"] * 3)
    )
    words = list(re.finditer(r"\w+", text))
    scores = [
        model.word_scores(model.alphabet.words([word[0].encode()]))[:, 0].astype(float)
        for word in words
    ]
    paths = [(scores[0][label], [label]) for label in labels]
    for word_scores in scores[1:]:
        paths = [
            max(
                (
                    path_score + word_scores[label] - penalty * (path[-1] != label),
                    [*path, label],
                )
                for path_score, path in paths
            )
            for label in labels
        ]
    spans = []
    letter_counts = np.zeros(len(labels))
    weighted_confidence = np.zeros(len(labels))
    for label, word_indices in groupby(range(len(words)), max(paths)[1].__getitem__):
        run = list(word_indices)
        run_scores = sum(scores[n] for n in run)
        length = sum(len(words[n][0]) for n in run)
        spans.append(
            (words[run[0]].start(), words[run[-1]].end(), model.languages[label])
        )
        letter_counts[label] += length
        weighted_confidence[label] += length * np.exp(
            run_scores[label] - np.logaddexp.reduce(run_scores)
        )
    expected_score = pytest.approx(
        weighted_confidence[letter_counts.argmax()] / letter_counts.sum()
    )
    actual = label_texts(
        model, penalty, piece_bytes, [b"1 2 3 " * 9, text.encode(), b""]
    )
    assert actual == [
        ("und", 0, []),
        (model.languages[letter_counts.argmax()], expected_score, spans),
        ("und", 0, []),
    ]


def test_peak_memory_is_small_multiple_of_text_size(model):
    text = f"{generate_language_text('aa', 10_000)} {generate_language_text('bb', 30_000)}".encode()
    tracemalloc.start()
    [(lang, _, spans)] = label_texts(model, 30.0, 2048, [text])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (lang, spans[0][0], spans[-1][1]) == ("bb", 0, len(text))
    assert peak < 6 * len(text)


def test_labels_spans_in_mixed_language_text(spark, model):
    parts = [
        ("aa", generate_language_text("aa", 20)),
        ("bb", generate_language_text("bb", 50).upper()),
        ("ru", generate_language_text("ru", 1)),
        ("aa", generate_language_text("aa", 9)),
    ]
    text = "𝄞 " + ". ".join(part for _, part in parts)
    row = identify_languages(corpora.documents(spark, [text]), model).first()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == parts
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(50 / 80, abs=0.05))


def test_single_foreign_word_switches_language_only_with_low_penalty(spark, model):
    df = corpora.documents(
        spark,
        [f"{generate_language_text('aa', 9)} sir {generate_language_text('aa', 9)}"],
    )
    assert [
        len(identify_languages(df, model, penalty).first().spans) for penalty in (30, 2)
    ] == [1, 3]


def test_script_determines_language_for_unseen_letters(spark, model):
    row = identify_languages(corpora.documents(spark, ["ЩЮЯ"]), model).first()
    assert (row.lang_pred, row.score) == ("ru", 1)


def test_edge_case_texts_get_known_language_iff_they_contain_letters(spark, model):
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        "漢字",
        "漢字",
        "² Ⅷ",
        f"{generate_language_text('aa', 40_000)} {generate_language_text('bb', 60_000)}",
    ]
    clashing_df = corpora.with_clashing_columns(corpora.documents(spark, texts))
    rows = identify_languages(clashing_df.coalesce(1), model).collect()
    assert model.languages == tuple(LETTERS)
    assert [row.lang_pred in LETTERS for row in rows] == [
        any(map(str.isalpha, text or "")) for text in texts
    ]
    assert {(row.lang_pred, row.score) for row in rows if not row.spans} == {("und", 0)}
    assert all(0 <= row.score <= 1 for row in rows)
    assert rows[-1].lang_pred == "bb"
    corpora.assert_clashing_columns_kept(rows)


def test_held_out_languages_are_predicted(spark, large_sample_dir):
    predictions_df = jobs.document_languages(spark, large_sample_dir).filter("held_out")
    joined_df = predictions_df.join(
        read_table(spark, large_sample_dir, "documents"), "doc_id"
    )
    assert values(joined_df, "avg(int(lang_pred = lang))")[0] > 0.99


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    held_out_ids = values(
        corpora.documents(spark, [""] * 12).filter(in_fold(2, 4)), "doc_id"
    )
    rows = [
        (n, generate_language_text("aa", 9), "aa" if n in held_out_ids else None)
        for n in range(12)
    ]
    predictions_df = jobs.document_languages(
        spark, corpora.write_corpus(tmp_path, documents=rows)
    )
    assert held_out_ids and values(predictions_df, "lang_pred") == ["und"] * 12


def test_combining_marks_attach_to_letters_and_are_otherwise_ignored():
    texts = ["हिन्दी भारत की एक प्रमुख भाषा", "\u0301 1\u0301 cafe\u0301\u0323s"]
    words = Alphabet.of_unicode().words([text.encode() for text in texts])
    actual = [
        texts[text_index][start : start + length]
        for text_index, start, length in zip(*words[:3], strict=True)
    ]
    assert actual == [*texts[0].split(), texts[1].split()[2]]


def test_distinguishes_hundreds_of_languages(spark):
    rows = [(n, chr(0x4E00 + n) * 9, f"lang-{n}") for n in range(300)]
    examples_df = corpora.table(spark, "documents", rows).coalesce(1)
    assert (
        identify_languages(examples_df, fit_language_model(examples_df))
        .filter("lang_pred = lang")
        .count()
        == 300
    )


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(
            corpora.table(spark, "documents", [(1, "x", lang) for lang in LETTERS]),
            max_languages=2,
        )

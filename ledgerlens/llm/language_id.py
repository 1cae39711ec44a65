"""Span-level language identification for mixed-language text.

Languages that do not use a word's script are excluded. The rest are scored by naive Bayes over the word's character
unigrams and trigrams, and Viterbi decoding picks the best language for each word, with a penalty for each switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import with_fields
from ledgerlens.llm.scripts import FEATURE_BITS, NUM_SCRIPTS, Alphabet, Words
from ledgerlens.llm.texts import iter_text_chunks, map_texts, encode_utf8
from ledgerlens.llm.viterbi import decode_runs, decode_runs_chunked

UNDETERMINED = "und"

_NUM_FEATURES = 1 << FEATURE_BITS
_UNDETERMINED_RESULT = (UNDETERMINED, 0.0, [])
_EXCLUDED_LOG_PROB = -1e9
_CHUNK_BYTES = 256 * 1024
# Caps the size of the word score matrix decoded at once, measured as text bytes times number of languages.
_MAX_DECODE_CELLS = 16 * 1024**2
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language feature log probabilities (``log_chance``) and additive script scores (``script_gain``).

    A script's score is 0 unless the script excludes the language.
    """

    languages: tuple[str, ...]
    log_chance: np.ndarray
    script_gain: np.ndarray
    alphabet: Alphabet

    def word_scores(self, words: Words) -> np.ndarray:
        scores = self.script_gain.take(words.script, axis=1)
        word_offsets = np.cumsum(words.length) - words.length
        for lang_scores, log_probs in zip(scores, self.log_chance, strict=True):
            lang_scores += np.add.reduceat(
                log_probs.take(words.features).sum(axis=0), word_offsets
            )
        return scores - scores.max(axis=0)


def fit_language_model(
    examples: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    smoothing: float = 0.01,
    min_script_share: float = 0.01,
    max_languages: int | None = None,
) -> LanguageModel:
    """Fit a model from character n-gram and script counts. Examples with no language or no letters are ignored.

    Each language's frequencies are interpolated with the mean across languages, weighted by ``smoothing``. A language
    uses a script if it covers at least ``min_script_share`` of the language's letters; a script that no language uses
    excludes none. The model takes 1 MiB per language, so set ``max_languages`` to raise an error when the label column
    has too many distinct values to be languages.
    """
    labelled = examples.select(
        F.col(lang_column).cast("string").alias("lang"),
        encode_utf8(text_column).alias("text"),
    ).dropna()
    labels = labelled.select("lang").distinct()
    if max_languages is not None and labels.count() > max_languages:
        raise ValueError(f"the examples have more than {max_languages} languages")
    languages = sorted(row.lang for row in labels.collect())
    alphabet = Alphabet.of_unicode()
    partial_counts = labelled.mapInArrow(
        partial(_count_features, alphabet, languages), "cell int, count bigint"
    )
    cells = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), _NUM_FEATURES + NUM_SCRIPTS), np.float32)
    counts.flat[cells["cell"].to_numpy()] = cells["count"].to_numpy()

    nonempty = np.flatnonzero(counts.any(axis=1))
    features, scripts = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.split(counts[nonempty], [_NUM_FEATURES], 1)
    )
    background = (
        features.sum(axis=0) / max(len(nonempty), 1) + smoothing / _NUM_FEATURES
    )
    uses_script = scripts >= min_script_share
    return LanguageModel(
        tuple(languages[index] for index in nonempty),
        np.log((1 - smoothing) * features + smoothing * background),
        np.where(
            uses_script | ~uses_script.any(axis=0),
            np.float32(0),
            np.float32(_EXCLUDED_LOG_PROB),
        ),
        alphabet,
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 30.0,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns.

    Each span has a ``lang`` and covers the characters from ``start`` to ``end`` (exclusive). ``lang_pred`` is the
    language whose spans contain the most letters, and ``score`` is its share of all letters, weighted by span confidence.

    The result depends only on the full text, so identical texts get identical results. Ties go to the language that
    sorts first. Text that is null or has no letters is ``und`` with a score of 0 and no spans, as is every text if the
    model has no languages. Very long texts are decoded in chunks split at word boundaries, which gives the same spans.
    """
    batch_bytes = _MAX_DECODE_CELLS // max(len(model.languages), 4)
    labels = map_texts(
        text_column,
        partial(label_texts, model, switch_penalty, batch_bytes // 4),
        _RESULT_SCHEMA,
        batch_bytes,
    )
    return with_fields(documents, labels)


def _count_features(
    alphabet: Alphabet, languages: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero cells of a partition's count matrix: one row per language, with features then scripts."""
    counts = np.zeros((len(languages), _NUM_FEATURES + NUM_SCRIPTS), np.int64)
    for batch in batches:
        rows_by_language = defaultdict(list)
        for row, language in enumerate(batch["lang"].to_pylist()):
            rows_by_language[language].append(row)
        for language, rows in rows_by_language.items():
            lang_counts = counts[languages.index(language)]
            for chunk in iter_text_chunks(
                (text.as_py() for text in batch["text"].take(rows)), _CHUNK_BYTES
            ):
                words = alphabet.words(chunk)
                lang_counts[:_NUM_FEATURES] += np.bincount(
                    words.features.ravel(), minlength=_NUM_FEATURES
                )
                lang_counts[_NUM_FEATURES:] += np.bincount(
                    words.script, words.length, NUM_SCRIPTS
                ).astype(np.int64)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells.astype(np.int32), "count": counts.flat[cells]})


def label_texts(
    model: LanguageModel, switch_penalty: float, piece_bytes: int, texts: list[bytes]
) -> list[tuple]:
    """Return each text's language, score and spans. Texts over ``piece_bytes`` are decoded individually, in chunks."""
    if not model.languages:
        return [_UNDETERMINED_RESULT] * len(texts)
    batch_results = _label_batch(
        model,
        switch_penalty,
        [b"" if len(text) > piece_bytes else text for text in texts],
    )
    return [
        (
            _label_in_chunks(model, switch_penalty, text, piece_bytes)
            if len(text) > piece_bytes
            else result
        )
        for text, result in zip(texts, batch_results, strict=True)
    ]


def _label_in_chunks(
    model: LanguageModel, switch_penalty: float, encoded: bytes, chunk_length: int
) -> tuple:
    """Label a long text in two passes: decode the runs, then compute their confidence.

    Word scores are recomputed for the second pass rather than kept in memory.
    """
    text = encoded.decode(errors="replace")

    def score_chunks() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for chunk in model.alphabet.pieces(text, chunk_length):
            if (words := model.alphabet.words([text[chunk].encode()])).start.size:
                yield words.start + chunk.start, words.length, model.word_scores(words)

    runs = decode_runs_chunked(
        (scores for *_, scores in score_chunks()), switch_penalty
    )
    (run_start, run_end, run_letters), confidence = np.zeros(
        (3, len(runs.label)), np.int64
    ), np.zeros(len(runs.label))
    word_offset, carry = 0, 0.0
    for start, length, scores in score_chunks():
        run_ids = np.arange(
            runs.last.searchsorted(word_offset),
            runs.first.searchsorted(word_offset + len(start)),
        )
        first = runs.first[run_ids] - word_offset
        last = np.minimum(runs.last[run_ids] - word_offset, len(start) - 1)
        is_new_run = first >= 0
        first = np.maximum(first, 0)
        run_scores = np.add.reduceat(scores, first, axis=1, dtype=np.float64)
        run_scores[:, 0] += 0.0 if is_new_run[0] else carry
        run_start[run_ids[is_new_run]], run_end[run_ids] = (
            start[first[is_new_run]],
            start[last] + length[last],
        )
        run_letters[run_ids] += np.add.reduceat(length, first)
        confidence[run_ids] = _label_confidence(run_scores, runs.label[run_ids])
        word_offset = word_offset + len(start)
        carry = run_scores[:, -1]
    if not word_offset:
        return _UNDETERMINED_RESULT
    label = np.bincount(runs.label, run_letters).argmax()
    score = (run_letters * confidence)[runs.label == label].sum() / run_letters.sum()
    spans = zip(
        run_start.tolist(),
        run_end.tolist(),
        (model.languages[index] for index in runs.label),
        strict=True,
    )
    return model.languages[label], score, list(spans)


def _label_confidence(run_scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the softmax probability of each run's label, given the run's summed scores per language."""
    exp_scores = np.exp(run_scores - run_scores.max(axis=0))
    return exp_scores[labels, np.arange(len(labels))] / exp_scores.sum(axis=0)


def _label_batch(
    model: LanguageModel, switch_penalty: float, texts: list[bytes]
) -> list[tuple]:
    results = [_UNDETERMINED_RESULT] * len(texts)
    positions, scores, text_offset = [], [], 0
    for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
        words = model.alphabet.words(chunk)
        positions.append(
            np.stack([words.text + text_offset, words.start, words.length])
        )
        scores.append(model.word_scores(words))
        text_offset += len(chunk)
    (text_ids, start, length), scores = np.concatenate(
        positions, axis=1
    ), np.concatenate(scores, axis=1)
    if not text_ids.size:
        return results

    word_counts = np.bincount(text_ids)
    runs = decode_runs(scores, word_counts[word_counts > 0], switch_penalty)
    confidence = _label_confidence(
        np.add.reduceat(scores, runs.first, axis=1), runs.label
    )
    run_letters = np.add.reduceat(length, runs.first)
    letter_counts, weighted_counts = np.zeros((2, len(texts), len(model.languages)))
    np.add.at(letter_counts, (text_ids[runs.first], runs.label), run_letters)
    np.add.at(
        weighted_counts, (text_ids[runs.first], runs.label), run_letters * confidence
    )

    spans_by_text = defaultdict(list)
    bounds = np.stack(
        [
            text_ids[runs.first],
            start[runs.first],
            start[runs.last] + length[runs.last],
            runs.label,
        ],
        axis=1,
    )
    for text_id, span_start, span_end, label in bounds.tolist():
        spans_by_text[text_id].append((span_start, span_end, model.languages[label]))
    for text_id, spans in spans_by_text.items():
        label = letter_counts[text_id].argmax()
        results[text_id] = (
            model.languages[label],
            weighted_counts[text_id, label] / letter_counts[text_id].sum(),
            spans,
        )
    return results

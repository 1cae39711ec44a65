"""Exact per-document text statistics used by the quality rules and the quality ranker."""

from __future__ import annotations

import string
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ledgerlens.llm.frames import with_fields
from ledgerlens.llm.texts import map_texts
from ledgerlens.sources.scratch import create_snapshot

REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

# One mask row per byte class: leading bytes of non-whitespace UTF-8 characters, symbols, other punctuation,
# uppercase letters and digits.
_BYTE_KINDS = np.array(
    [
        np.isin(np.arange(256), list(byte_values))
        for byte_values in (
            set(range(256)) - set(range(0x80, 0xC0)) - set(string.whitespace.encode()),
            SYMBOLS.encode(),
            set(string.punctuation.encode()) - set(SYMBOLS.encode()),
            string.ascii_uppercase.encode(),
            string.digits.encode(),
        )
    ]
).astype(np.int64)


class TextStatistics(NamedTuple):
    """Counts for one text. Words are split on ASCII whitespace, and blank lines are ignored."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_punctuation: int
    n_capitals: int
    n_digits: int
    n_lines: int
    n_dup_lines: int
    n_distinct_words: int
    n_echo_words: int
    n_repeat_words: int


def with_statistics(documents_df: DataFrame, text: str = "text") -> DataFrame:
    """Add the `TextStatistics` fields as columns. All are 0 for a null or empty text.

    ``n_dup_lines`` counts duplicates of an earlier line, and ``n_echo_words`` counts words equal to the previous word.
    ``n_repeat_words`` counts words covered by any repeated 5-gram, including its first occurrence.
    """
    schema = ", ".join(f"{name} bigint" for name in TextStatistics._fields)
    return with_fields(documents_df, map_texts(text, partial(map, measure), schema))


def materialize_statistics(documents_df: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and the statistics so a model can be fitted and applied without rereading the texts."""
    return create_snapshot(
        with_statistics(documents_df.select("doc_id", "text")).drop("text")
    ).rows


def measure(text: bytes) -> TextStatistics:
    words = text.split()
    first_positions: dict[bytes, int] = {}
    word_ids = np.fromiter(
        map(first_positions.setdefault, words, count()), np.int64, len(words)
    )
    lines = [line for line in text.split(b"\n") if line.strip()]
    return TextStatistics(
        len(words),
        *(
            _BYTE_KINDS @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        ).tolist(),
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
        n_distinct_words=len(first_positions),
        n_echo_words=np.count_nonzero(word_ids[1:] == word_ids[:-1]),
        n_repeat_words=_count_words_in_repeats(word_ids),
    )


def _count_words_in_repeats(word_ids: np.ndarray) -> int:
    """Count words covered by repeated n-grams. N-gram keys use word ids as digits, so they cannot collide."""
    base = len(word_ids)
    if base <= REPEAT_WINDOW:
        return 0
    ngrams, upper_bound = word_ids, base
    for offset in range(1, REPEAT_WINDOW):
        if upper_bound * base >= 1 << 63:
            ngrams = np.unique(ngrams, return_inverse=True)[1]
            upper_bound = base
        ngrams = ngrams[:-1] * base + word_ids[offset:]
        upper_bound = upper_bound * base
    sorted_ngrams = np.sort(ngrams)
    repeated = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
    if not repeated.size:
        return 0
    return np.count_nonzero(
        np.convolve(np.isin(ngrams, repeated), np.ones(REPEAT_WINDOW, bool))
    )

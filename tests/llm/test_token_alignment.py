from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from ledgerlens.llm import jobs
from ledgerlens.llm.tables import read_table
from ledgerlens.llm.token_alignment import align_tokens, count_linked_pairs, score_links
from ledgerlens.llm.vocabularies import TokenizerFile, encode_texts
from ledgerlens.session import BROADCAST_BYTES
from tests.llm import corpora
from tests.rows import values
from tests.sessions import create_session_with_settings

TOKENIZER_PATHS = [
    Path(os.environ["TOKENIZER_DIR"], name) for name in jobs.TOKENIZER_FILES
]
FILES = [TokenizerFile.read(path) for path in TOKENIZER_PATHS]
FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "     ",
        "\n",
        "\t",
        "\r\n",
        "\u00a0",
        "\u0085",
        "\u2003",
        "\u3000",
        "\u2028",
        "\u1680",
        "\x1c",
    ),
    *(
        "the",
        "tokenization",
        "'s",
        "'",
        "12345",
        "...",
        "é",
        "«",
        "—",
        "数据",
        "हिन्दी",
        "𝄞",
        "\x00",
        "\x7f",
        "\ufffd",
    ),
    *("<|endoftext|>", "<s>", "<unk>", "<0x41>", "\ufeff", "\u200b"),
]


@cache
def whole_text_tokenizers() -> tuple[Tokenizer, dict[str, int], SentencePieceProcessor]:
    a_tokenizer = Tokenizer.from_file(str(TOKENIZER_PATHS[0]))
    a_tokenizer.encode_special_tokens = True
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    printable = [ord(char) for char in alphabet if ord(char) < 256]
    char_to_byte = dict(
        zip(
            alphabet,
            [*printable, *sorted(set(range(256)) - set(printable))],
            strict=True,
        )
    )
    return (
        a_tokenizer,
        char_to_byte,
        SentencePieceProcessor(model_file=str(TOKENIZER_PATHS[1])),
    )


def whole_text_tokens(text: str | None) -> list[list[tuple[int, bytes]]]:
    """Return each tokenizer's (token ID, bytes) pairs from encoding the whole text in one call."""
    a_tokenizer, char_to_byte, b_tokenizer = whole_text_tokenizers()
    if not text:
        return [[], []]
    encoded = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    a_tokens = list(
        zip(
            encoded.ids,
            (bytes(map(char_to_byte.get, token)) for token in encoded.tokens),
            strict=True,
        )
    )
    b_tokens = []
    for token_id in b_tokenizer.encode(text):
        byte_match = re.fullmatch("<0x(..)>", b_tokenizer.id_to_piece(token_id))
        b_tokens.append(
            (
                token_id,
                (
                    bytes.fromhex(byte_match[1])
                    if byte_match
                    else b_tokenizer.id_to_piece(token_id).replace("▁", " ").encode()
                ),
            )
        )
    sides = [a_tokens, b_tokens]
    return (
        sides
        if all(
            b"".join(piece for _, piece in side) == f" {text}".encode()
            for side in sides
        )
        else [[], []]
    )


def align_byte_by_byte(texts: list[str | None]) -> list[tuple]:
    summaries, links_per_text = [], []
    for sides in map(whole_text_tokens, texts):
        byte_to_token = [
            [index for index, (_, piece) in enumerate(side) for _ in piece]
            for side in sides
        ]
        links_per_text.append(
            [
                (sides[0][i][0], sides[1][j][0])
                for i, j in set(zip(*byte_to_token, strict=True))
            ]
        )
        ends = [list(accumulate(len(piece) for _, piece in side)) for side in sides]
        boundaries, groups = set(ends[0]) & set(ends[1]), []
        for side, offsets in zip(sides, ends, strict=True):
            serialized = "".join(
                f"{token_id}{',;'[end in boundaries]}"
                for (token_id, _), end in zip(side, offsets, strict=True)
            )
            groups.append(serialized.split(";")[:-1])
        text = ";".join(map("|".join, zip(*groups, strict=True)))
        summaries.append(
            (
                *map(len, sides),
                len(boundaries),
                text and hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    counts = Counter(pair for links in links_per_text for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            *sizes,
            len(links),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(map(counts.get, links)),
            digest,
        )
        for (*sizes, digest), links in zip(summaries, links_per_text, strict=True)
    ]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices([*FRAGMENTS * 5, "▁"], k=rng.randrange(14)))
        for _ in range(count)
    ]


def assert_job_matches_reference(spark, data_dir: str) -> None:
    ids, texts = zip(
        *values(read_table(spark, data_dir, "documents"), "doc_id", "text"), strict=True
    )
    expected = [
        (doc_id, *metrics)
        for doc_id, metrics in zip(ids, align_byte_by_byte(texts), strict=True)
    ]
    assert Counter(
        map(tuple, jobs.tokenizer_alignment(spark, data_dir).collect())
    ) == Counter(expected)


@pytest.mark.parametrize("by_word", [True, False])
def test_per_word_encoding_matches_whole_text_encoding(by_word):
    texts = generate_edge_case_texts(6000)
    vocabularies = [file.load() for file in FILES]
    assert all(vocabulary.keeps_words_apart for vocabulary in vocabularies)
    vocabularies[0].keeps_words_apart = by_word
    actual = encode_texts(pa.array([text.encode() for text in texts]), *vocabularies)
    for text, *sides in zip(texts, *(ids.to_pylist() for ids in actual), strict=True):
        assert sides == [
            [token_id for token_id, _ in side] for side in whole_text_tokens(text)
        ], repr(text)


def test_job_matches_byte_level_reference_alignment(spark, sample_dir):
    assert_job_matches_reference(spark, sample_dir)


@pytest.mark.parametrize("broadcast_bytes", [0, 3000, 64 * 1024**2])
def test_edge_cases_match_reference_across_broadcast_thresholds(
    spark, tmp_path, broadcast_bytes
):
    rows = [
        *enumerate(
            [
                *corpora.EDGE_CASE_TEXTS,
                *generate_edge_case_texts(200),
                " ",
                "a ▁ b",
                corpora.generate_prose(40_000, "long"),
            ]
        )
    ]
    rows += [(7, "said twice"), (7, "said twice"), (None, "said twice"), (None, None)]
    session = create_session_with_settings(
        spark, {BROADCAST_BYTES.key: str(broadcast_bytes)}
    )
    assert_job_matches_reference(
        session, corpora.write_corpus(tmp_path, documents=rows)
    )


def test_token_arrays_match_serialized_groups(spark):
    df = corpora.with_clashing_columns(
        corpora.documents(spark, ["In 2024", None, *generate_edge_case_texts(50)])
    )
    aligned_df = align_tokens(df.selectExpr("*", "1 AS links"), *FILES)
    scored = (
        score_links(aligned_df, count_linked_pairs(aligned_df))
        .orderBy("doc_id")
        .collect()
    )
    assert (scored[0].a_ends, scored[0].b_ends, scored[0].n_links) == (
        [1, 2],
        [1, 6],
        6,
    )
    for row in scored:
        sides = (
            [
                ",".join(map(str, ids[start:end]))
                for start, end in zip([0, *ends], ends, strict=False)
            ]
            for ids, ends in ((row.a_ids, row.a_ends), (row.b_ids, row.b_ends))
        )
        assert row.groups == ";".join(map("|".join, zip(*sides, strict=True)))
    corpora.assert_clashing_columns_kept(scored)


def test_tied_pairs_are_all_marked_best_and_unknown_pairs_score_zero(spark):
    schema = "doc_id int, links array<struct<a_id: int, b_id: int, count: int>>"
    corpus = [
        (1, [(1, 1, 9), (1, 2, 1), (1, 3, 5)]),
        (2, [(1, 2, 1), (1, 3, 1)]),
        (3, None),
    ]
    pairs_df = count_linked_pairs(spark.createDataFrame(corpus, schema))
    assert values(pairs_df, *pairs_df.columns) == [
        (1, 1, 1, False),
        (1, 2, 2, True),
        (1, 3, 2, True),
    ]
    holdout_df = spark.createDataFrame(
        [(1, [(1, 1, 2), (1, 3, 4), (0, 0, 1), (9, 9, 7)]), (2, None)], schema
    )
    assert sorted(score_links(holdout_df, pairs_df).collect()) == [
        (1, 14, 4, 10),
        (2, 0, 0, 0),
    ]


def test_invalid_utf8_yields_no_tokens(spark):
    # The first value is deliberately invalid UTF-8.
    df = spark.sql("SELECT explode(array(string(x'6f6b20ff20c3'), 'ok')) AS text")
    assert values(
        align_tokens(df, *FILES), "array_size(a_ids)", "array_size(b_ids)"
    ) == [(0, 0), (1, 1)]

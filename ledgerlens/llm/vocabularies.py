"""Trained tokenizers as maps between bytes and token ids, applied to Arrow arrays of texts.

Tokenizing is slow and most words come again and again. So where no token can reach across the end of a word, texts are
cut there and each distinct word is encoded once. That gives the same ids as encoding each text whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

Ids = list[list[int]]

_ID_LISTS = pa.list_(pa.int32())
_MAX_WORDS_PER_CHUNK = 16
_SPACE = ord(" ")
_SPACE_AFTER_A_WORD = re.compile(rb"\S ")
# In UTF-8, the last but one byte of every white space character beyond ASCII.
_UNICODE_SPACE_PENULTIMATE_BYTES = sorted(
    {
        letter.encode()[-2]
        for letter in map(chr, range(0x80, 0x3001))
        if letter.isspace()
    }
)
# Byte-level vocabularies write these bytes as themselves, and the others as the characters from U+0100 on.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class TokenizerFile:
    """A byte-level BPE tokenizer (``.json``) or a SentencePiece BPE model (``.model``).

    The file is read where the application starts and travels with the tasks, so the executors need not have it.
    """

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> TokenizerFile:
        if Path(path).suffix not in (".json", ".model"):
            raise ValueError(
                f"{path} is neither a .json tokenizer nor a .model of SentencePiece"
            )
        return cls(Path(path).suffix, Path(path).read_bytes())

    def load(self) -> Vocabulary:
        return (
            _load_byte_level_bpe(self.content)
            if self.suffix == ".json"
            else _load_sentencepiece(self.content)
        )


class Vocabulary:
    """``pieces`` holds the bytes of each id, and ``encode`` gives the ids of texts that each begin with a space."""

    def __init__(
        self,
        pieces: list[bytes],
        encode: Callable[[list[str]], Ids],
        keeps_words_apart: bool,
    ) -> None:
        self.pieces = pa.array(pieces, pa.binary())
        self.lengths = pc.binary_length(self.pieces)
        self.keeps_words_apart = keeps_words_apart
        self._encode = encode

    def encode_words(self, words: pa.BinaryArray, runs: np.ndarray) -> pa.ListArray:
        """The ids of each word; none if their bytes would not spell it.

        Each call of a tokenizer has its price, so the words between two bounds of ``runs`` are encoded as one text.
        """
        sizes = pc.binary_length(words).to_numpy().copy()
        ids, misspelt_runs = self._checked_ids(
            pc.binary_join(pa.ListArray.from_arrays(runs, words), b"")
        )
        for run in misspelt_runs:
            own, misspelt = self._checked_ids(words[runs[run] : runs[run + 1]])
            ids[run] = [
                token
                for word, tokens in enumerate(own)
                if word not in misspelt
                for token in tokens
            ]
            sizes[runs[run] + misspelt] = 0
        tokens = pa.array(ids, _ID_LISTS).flatten()
        bounds = np.searchsorted(
            np.cumsum(self.lengths.take(tokens)),
            np.cumsum(np.insert(sizes, 0, 0)),
            "right",
        )
        return pa.ListArray.from_arrays(bounds.astype(np.int32), tokens)

    def _checked_ids(self, texts: pa.BinaryArray) -> tuple[Ids, np.ndarray]:
        """The ids of each text, and the places of the texts that their ids do not spell."""
        ids = self._encode(
            [text.decode(errors="replace") for text in texts.to_pylist()]
        )
        lists = pa.array(ids, _ID_LISTS)
        spelt = pc.binary_join(
            pa.ListArray.from_arrays(lists.offsets, self.pieces.take(lists.values)), b""
        )
        return ids, np.flatnonzero(pc.not_equal(spelt, texts))


def encode_texts(
    texts: pa.BinaryArray, *vocabularies: Vocabulary
) -> list[pa.ListArray]:
    """For each vocabulary, the ids of each text with a space before it. Special tokens are plain text.

    A text has no ids in any vocabulary if it is empty, or if the tokens of one of them do not spell it.
    """
    cut = all(vocabulary.keeps_words_apart for vocabulary in vocabularies)
    words = _split_words(pc.binary_join_element_wise(b" ", texts, b""), cut)
    coded = pc.dictionary_encode(words.flatten())
    runs = _chunk_bounds(coded.dictionary, _MAX_WORDS_PER_CHUNK if cut else 1)
    codes = coded.indices.to_numpy()
    spellings = [
        vocabulary.encode_words(coded.dictionary, runs) for vocabulary in vocabularies
    ]

    misspelt = np.any(
        [spelling.value_lengths().to_numpy() == 0 for spelling in spellings], axis=0
    )
    left_out = np.logical_or.reduceat(misspelt[codes], words.offsets[:-1]) | (
        pc.binary_length(texts).to_numpy() == 0
    )
    chosen = pa.array(codes, mask=np.repeat(left_out, words.value_lengths()))
    by_word = (spelling.take(chosen) for spelling in spellings)
    return [
        pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)
        for ids in by_word
    ]


def _split_words(texts: pa.BinaryArray, cut: bool) -> pa.ListArray:
    """Each text as a list of stretches. With ``cut``, each space after a word begins one, unless it ends the text."""
    data, offsets = _get_bytes_and_offsets(texts)
    begins = np.zeros(len(data) + 1, bool)
    if cut:
        spaces = np.flatnonzero(data == _SPACE)
        begins[spaces[_follows_a_word(data, spaces)]] = True
        begins[offsets[1:] - 1] = False
    begins[offsets] = True
    bounds = np.flatnonzero(begins).astype(np.int32)
    stretches = pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(bounds, offsets).astype(np.int32), stretches
    )


def _chunk_bounds(words: pa.BinaryArray, most: int) -> np.ndarray:
    """The bounds of runs of at most so many words, which `_words` would cut into the same words again."""
    data, offsets = _get_bytes_and_offsets(words)
    is_bound = ~_follows_a_word(data, offsets) | (
        np.diff(offsets, append=len(data)) <= 1
    )
    is_bound[::most] = True
    return np.flatnonzero(is_bound).astype(np.int32)


def _follows_a_word(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the character before each place is surely no white space. Saying no in doubt only saves less work."""
    last, last_but_one = (data.take(places - back, mode="clip") for back in (1, 2))
    return (last > _SPACE) & ~np.isin(last_but_one, _UNICODE_SPACE_PENULTIMATE_BYTES)


def _get_bytes_and_offsets(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of an array that is no slice of another, and the offsets of its texts in them."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def _load_byte_level_bpe(content: bytes) -> Vocabulary:
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    settings = json.loads(content)
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    shifted = dict(
        enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), 0x100)
    )
    entries = (
        tokenizer.id_to_token(token) or ""
        for token in range(tokenizer.get_vocab_size())
    )
    splitter = settings["pre_tokenizer"] or {}
    splits_at_spaces = splitter.get("type") == "ByteLevel" and splitter.get(
        "use_regex", True
    )
    is_plain = not settings["normalizer"] and all(
        token["special"] for token in settings["added_tokens"]
    )

    def encode(texts: list[str]) -> Ids:
        return [
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]

    pieces = [
        entry.translate(shifted).encode("latin-1", "replace") for entry in entries
    ]
    return Vocabulary(pieces, encode, splits_at_spaces and is_plain)


def _load_sentencepiece(content: bytes) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def piece(token: int) -> bytes:
        written = model.id_to_piece(token)
        return (
            bytes.fromhex(written[3:-1])
            if model.is_byte(token)
            else written.replace("▁", " ").encode()
        )

    def encode(texts: list[str]) -> Ids:
        # The model puts the leading space back itself.
        return [model.encode(text[1:]) for text in texts]

    pieces = [piece(token) for token in range(len(model))]
    return Vocabulary(pieces, encode, not any(map(_SPACE_AFTER_A_WORD.search, pieces)))

"""Vectorized splitting of texts into single-script words, with character n-gram feature hashing."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 18

# Unicode blocks by script. Letters outside these ranges share a single catch-all script.
SCRIPT_RANGES = {
    "Latin": (
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F), (0xA640, 0xA69F)),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF), (0xFB1D, 0xFB4F)),
    "Arabic": (
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF), (0x1C90, 0x1CBF)),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
# Script ids: 0 for non-letters, then the scripts above, then the catch-all.
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2

# Sentinel for combining marks, which inherit the script of the preceding character.
_INHERITED = 255
# Unicode has no letters at or above this code point.
_CODE_POINTS = 0x40000
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


class Words(NamedTuple):
    """Per-word ``text`` index, ``start`` offset, ``length`` and ``script``, plus two hashed ``features`` per letter."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    script: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables from code point to script id and lowercase form. Both are 0 except for letters and marks."""

    script: np.ndarray
    folded: np.ndarray

    @classmethod
    def of_unicode(cls) -> Alphabet:
        folded = np.arange(_CODE_POINTS, dtype=np.uint32)
        is_letter = np.char.isalpha(folded.view("U1"))
        for uppercase in np.flatnonzero(np.char.isupper(folded.view("U1"))):
            folded[uppercase] = ord(chr(uppercase).lower()[0])
        script = np.full(_CODE_POINTS, NUM_SCRIPTS - 1, np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
            for first, last in ranges:
                script[first : last + 1] = script_id
        is_mark = np.array(
            [
                unicodedata.category(chr(code_point))[0] == "M"
                for code_point in range(_CODE_POINTS)
            ]
        )
        return cls(
            np.where(is_mark, np.uint8(_INHERITED), script * is_letter),
            folded * (is_letter | is_mark),
        )

    def pieces(self, text: str, chunk_size: int) -> Iterator[slice]:
        """Yield slices of about ``chunk_size`` characters, never splitting at a letter or mark so words stay intact."""
        start = 0
        for offset in range(chunk_size, len(text), chunk_size):
            code_points = np.frombuffer(
                text[offset : offset + chunk_size].encode("utf-32-le"), np.uint32
            )
            if (
                separators := np.flatnonzero(
                    self.script.take(code_points, mode="clip") == 0
                )
            ).size:
                yield slice(start, start := offset + int(separators[0]))
        yield slice(start, len(text))

    def words(self, texts: Sequence[bytes]) -> Words:
        """Split texts into words and hash each letter's unigram and centered trigram, including word boundaries."""
        decoded = [text.decode(errors="replace") for text in texts]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in decoded)])
        code_points = np.frombuffer(
            " ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        script = self.script.take(code_points, mode="clip")
        folded = self.folded.take(code_points, mode="clip")
        marks = np.flatnonzero(script == _INHERITED)
        script[marks] = script[
            np.maximum.accumulate(
                np.where(script[marks - 1] == _INHERITED, 0, marks - 1)
            )
        ]
        folded[marks] *= script[marks] > 0

        boundaries = np.flatnonzero(script[1:] != script[:-1])
        is_word = script[boundaries[:-1] + 1] > 0
        start = boundaries[:-1][is_word]
        end = boundaries[1:][is_word]
        text_index = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(start, text_starts))
        )

        unigram = folded[1:-1] * _HASH_MULTIPLIERS[0]
        trigram = (
            unigram
            + folded[:-2] * _HASH_MULTIPLIERS[1]
            + folded[2:] * _HASH_MULTIPLIERS[2]
            + np.uint32(1)
        ) * _HASH_MULTIPLIERS[0]
        letters = np.flatnonzero(script[1:-1])
        features = (
            np.stack([unigram.take(letters), trigram.take(letters)])
            >> (32 - FEATURE_BITS)
        ).astype(np.intp)
        return Words(
            text_index,
            start - text_starts[text_index],
            end - start,
            script[start + 1],
            features,
        )

"""Licence detection using an ordered list of signatures.

Text is tokenized into words, so case, punctuation and line breaks are ignored. Keywords act as a prefilter: a
signature's regex runs only on texts that contain one of its keywords, so most texts need no regex matching. A detection
is suppressed if it is contained in another, or if it partially overlaps one of higher priority.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from importlib import resources
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import with_fields
from ledgerlens.llm.texts import map_texts

BASE = "base"
# Confidence by signature kind, in ascending order of priority.
CONFIDENCE = {
    "hint": 0.3,
    BASE: 0.6,
    "name": 0.7,
    "version": 0.85,
    "address": 0.9,
    "passage": 0.95,
    "tag": 1.0,
}

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII to spaces.
_WORD_BYTES = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
_SCAN_SCHEMA = (
    "n_words bigint, detections array<struct<"
    "first_word: bigint, last_word: bigint, label: string, kind: string, confidence: double, suppressed: boolean>>"
)


class Signature(NamedTuple):
    """``pattern`` matches whole words joined by single spaces, and every match contains one of the ``keywords``."""

    kind: str
    label: str
    keywords: tuple[str, ...]
    pattern: str


class Match(NamedTuple):
    first_word: int
    last_word: int
    confidence: float
    signature: int


def parse_signatures(content: str) -> list[Signature]:
    """Parse signatures in the format documented in ``license_signatures.txt``."""
    signatures, macros, kind = [], {}, ""
    for line in content.splitlines():
        if line.startswith("["):
            kind = line.strip("[]")
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            pattern = re.sub("<[a-z]+>", lambda match: macros[match[0]], pattern)
            if keywords == "=":
                macros[label] = f"({pattern})"
            else:
                signatures.append(
                    Signature(kind, label, tuple(keywords.split(",")), pattern)
                )
    return signatures


def load_default_signatures() -> list[Signature]:
    return parse_signatures(
        resources.files(__package__)
        .joinpath("license_signatures.txt")
        .read_text("utf-8")
    )


def scan_licenses(
    documents: DataFrame,
    signatures: Sequence[Signature] | None = None,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ordered ``detections``, and the retained detections' sorted ``labels`` and maximum ``score``.

    Words are runs of ASCII alphanumerics and non-ASCII characters, indexed from 0. Each detection has a ``first_word``,
    ``last_word``, ``label``, ``kind``, ``confidence`` and ``suppressed`` flag. Base phrase labels are retained even when
    suppressed. Among detections with the same span and priority, the earlier signature takes precedence.

    Texts are scanned in full regardless of length. Null or empty text has no words, no labels and a score of 0.
    """
    signatures = load_default_signatures() if signatures is None else list(signatures)
    by_keyword = defaultdict(list)
    for index, signature in enumerate(signatures):
        for keyword in signature.keywords:
            by_keyword[keyword.encode()].append(index)
    scanned = with_fields(
        documents,
        map_texts(
            text,
            partial(map, partial(_scan, signatures, dict(by_keyword))),
            _SCAN_SCHEMA,
        ),
    )
    retained = F.filter(
        "detections", lambda detection: ~detection.suppressed | (detection.kind == BASE)
    )
    return scanned.withColumns(
        {
            "labels": F.array_sort(F.array_distinct(retained["label"])),
            "score": F.coalesce(F.array_max(retained["confidence"]), F.lit(0.0)),
        }
    )


def _scan(
    signatures: Sequence[Signature], gated: Mapping[bytes, list[int]], text: bytes
) -> tuple[int, list[tuple]]:
    words = text.translate(_WORD_BYTES).split()
    candidates = {index for keyword in gated.keys() & words for index in gated[keyword]}
    if not candidates:
        return len(words), []
    normalised = b" %b " % b" ".join(words)
    matches = [
        match
        for index in candidates
        for match in _find_matches(normalised, index, signatures[index])
    ]
    return len(words), [
        (
            first,
            last,
            signatures[index].label,
            signatures[index].kind,
            confidence,
            suppressed,
        )
        for (first, last, confidence, index), suppressed in resolve_overlaps(matches)
    ]


def _find_matches(
    normalised: bytes, signature_index: int, signature: Signature
) -> Iterator[Match]:
    offset, first_word = 0, 0
    for match in re.finditer(f" (?:{signature.pattern})(?= )".encode(), normalised):
        first_word += normalised.count(b" ", offset, match.start())
        offset = match.start()
        yield Match(
            first_word,
            first_word + match[0].count(b" ") - 1,
            CONFIDENCE[signature.kind],
            signature_index,
        )


def resolve_overlaps(matches: Sequence[Match]) -> list[tuple[Match, bool]]:
    """Return ``(match, suppressed)`` pairs sorted by start position, then longest first."""
    ordered = sorted(
        matches, key=lambda m: (m.first_word, -m.last_word, -m.confidence, m.signature)
    )
    retained: set[Match] = set()
    overlapping: list[Match] = []
    for match in ordered:
        overlapping = [
            earlier for earlier in overlapping if earlier.last_word >= match.first_word
        ]
        if overlapping and overlapping[-1].last_word >= match.last_word:
            continue
        if all(earlier.confidence <= match.confidence for earlier in overlapping):
            retained.add(match)
        retained.difference_update(
            earlier for earlier in overlapping if earlier.confidence < match.confidence
        )
        overlapping.append(match)
    return [(match, match not in retained) for match in ordered]

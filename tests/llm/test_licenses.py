from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import jobs, licenses, statements
from ledgerlens.llm.licenses import (
    CONFIDENCE,
    Match,
    parse_signatures,
    resolve_overlaps,
    scan_licenses,
)
from tests.llm import corpora

SIGNATURES = licenses.load_default_signatures()
NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
    "See <https://creativecommons.org/licenses/by-nc-sa/4.0/>": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "the GNU Lesser General Public\n * License, version 2.1": ["gpl", "lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation; either version 3 of the License, or "
    "(at your option) any later version": ["gpl", "gpl-3.0-or-later"],
    "Dual: GPLv2 or the 3-clause BSD license": ["bsd-3-clause", "gpl-2.0"],
    "Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software": [
        "mit"
    ],
    "© 2020 Somebody. Tous droits réservés.": ["all-rights-reserved", "copyright"],
    "Er kam mit seiner Lizenz, to submit license forms to the general public": [],
}


def test_notices_get_their_most_specific_labels(spark):
    scanned_rows = scan_licenses(corpora.documents(spark, NOTICES)).collect()
    assert {row.text: row.labels for row in scanned_rows} == NOTICES
    assert (scanned_rows[0].score, scanned_rows[-1].score) == (1, 0)


def test_default_signatures_are_unique_and_cover_all_kinds():
    assert len({signature.pattern for signature in SIGNATURES}) == len(SIGNATURES) > 250
    assert {signature.kind for signature in SIGNATURES} == set(CONFIDENCE)


def test_every_pattern_match_contains_a_keyword():
    for signature in SIGNATURES:

        @settings(max_examples=12, deadline=None, database=None)
        @given(st.just(signature), st.from_regex(signature.pattern, fullmatch=True))
        def assert_contains_keyword(sig, match):
            assert set(sig.keywords) & set(match.split(" "))

        assert_contains_keyword()


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 12), st.integers(0, 5), st.integers(1, 3)), max_size=8
    )
)
def test_overlap_suppression_matches_brute_force(match_specs):
    matches = [
        Match(first, first + extra_words, confidence, index)
        for index, (first, extra_words, confidence) in enumerate(match_specs)
    ]
    words = {
        match: set(range(match.first_word, match.last_word + 1)) for match in matches
    }

    def contains(a, b):
        wins_tiebreak = (a.confidence, -a.signature) > (b.confidence, -b.signature)
        return words[a] > words[b] or (words[a] == words[b] and wins_tiebreak)

    outermost = [b for b in matches if not any(contains(a, b) for a in matches)]
    unsuppressed = {
        b
        for b in outermost
        if not any(
            words[a] & words[b] and a.confidence > b.confidence for a in outermost
        )
    }
    assert dict(resolve_overlaps(matches)) == {
        match: match not in unsuppressed for match in matches
    }


def test_custom_signatures_return_word_intervals_and_preserve_columns(spark):
    signatures = parse_signatures(
        "[name]\nshort b a b\ncrossing c b c\n[tag]\nstrong d c d\n"
    )
    df = corpora.with_clashing_columns(
        corpora.table(spark, "documents", [(None, "A, b. x b c d")] * 2)
    )
    first, second = scan_licenses(df, signatures).collect()
    actual = [
        (
            detection.label,
            detection.first_word,
            detection.last_word,
            detection.suppressed,
        )
        for detection in first.detections
    ]
    assert actual == [
        ("short", 0, 1, False),
        ("crossing", 3, 4, True),
        ("strong", 4, 5, False),
    ]
    assert first == second
    corpora.assert_clashing_columns_kept([first])


def test_base_phrases_match_reference_sql_on_edge_cases(spark, tmp_path):
    texts = [*corpora.EDGE_CASE_TEXTS, *NOTICES]
    texts += [
        "MIT_license mit-LICENSE\x7fapache\nlicense",
        "émit license mit\u00a0license",
    ]
    texts += [
        "mit licenses",
        "general public license " * 3000,
        corpora.generate_prose(300_000, "long") + " MIT License",
    ]
    data_dir = corpora.write_corpus(tmp_path, documents=enumerate(texts))
    corpora.assert_columns_match(
        jobs.license_labels(spark, data_dir), statements.BASE_LICENSE_PHRASES, data_dir
    )


def test_job_matches_reference_sql(spark, sample_dir):
    corpora.assert_columns_match(
        jobs.license_labels(spark, sample_dir),
        statements.BASE_LICENSE_PHRASES,
        sample_dir,
    )


def test_scan_with_keyword_prefilter_matches_brute_force(spark):
    texts = [*NOTICES, " and ".join(NOTICES), *corpora.EDGE_CASE_TEXTS]
    patterns = [
        re.compile(f"(?:{signature.pattern})(?= |$)") for signature in SIGNATURES
    ]
    for row in scan_licenses(corpora.documents(spark, texts)).collect():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (row.text or "").encode().lower().decode(),
        )
        expected = []
        for signature, pattern in zip(SIGNATURES, patterns, strict=True):
            last = -1
            for first in range(len(words)):
                if first > last and (match := pattern.match(" ".join(words[first:]))):
                    last = first + match[0].count(" ")
                    expected.append((first, last, signature.label, signature.kind))
        assert sorted(detection[:4] for detection in row.detections) == sorted(expected)

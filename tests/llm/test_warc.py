from __future__ import annotations

import gzip
import hashlib
import http.client
import io
import zlib
from collections import defaultdict
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import jobs, statements
from ledgerlens.llm.warc_format import (
    decode_chunks,
    decode_records,
    encode_chunks,
    encode_record,
)
from ledgerlens.llm.warc_reader import read_warc
from ledgerlens.llm.warc_writer import ArchiveLayout, write_warc
from tests.llm import corpora
from tests.rows import values
from tests.sessions import create_session_with_settings

# Synthetic payload that mimics WARC record framing.
FAKE_WARC_RECORD = (
    "\r\n\r\n\r\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n0\r\n\r\n\r\n"
)
CHUNKED_HEAD = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"


def encode_segment(origin_id, number, block, total_length=None):
    first_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        "Content-Type": "application/http",
    }
    headers = (
        first_headers
        if number == 1
        else {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": origin_id}
    )
    return encode_record(
        headers
        | {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": total_length},
        block,
    )


@settings(deadline=None)
@given(
    st.lists(st.binary(max_size=40) | st.just(FAKE_WARC_RECORD.encode()), max_size=5),
    st.integers(1, 30),
)
def test_records_and_chunks_round_trip_for_any_chunk_size(blocks, chunk_size):
    archive = b"".join(
        encode_record({"WARC-Type": "resource"}, encode_chunks(block, chunk_size))
        for block in blocks
    )
    records = decode_records(
        archive[start : start + chunk_size]
        for start in range(0, len(archive), chunk_size)
    )
    assert [(decode_chunks(record.block), record.problem) for record in records] == [
        (block, None) for block in blocks
    ]


def test_decode_chunks_skips_extensions_and_trailers_and_rejects_invalid_framing():
    assert (
        decode_chunks(
            b"2;name=value\r\nab\r\nA \r\n0123456789\r\n000\r\nTrailer: 1\r\n\r\n"
        )
        == b"ab0123456789"
    )
    assert {
        decode_chunks(body)
        for body in (b"", b"2\r\nab\r\n", b"3\r\nab\r\n0\r\n", b"-1\r\n\r\n0\r\n")
    } == {None}


@pytest.mark.parametrize("stated", [0, 2, 4, 100, 9000, 10**17])
def test_wrong_content_length_does_not_affect_other_records(stated):
    # Deliberately corrupt the record's Content-Length.
    corrupt_record = encode_record({}, b"abc").replace(
        b"Length: 3", b"Length: %d" % stated
    )
    valid_blocks = [b"block %d" % number for number in range(5)]
    first, *rest = decode_records(
        [corrupt_record, *(encode_record({}, block) for block in valid_blocks)]
    )
    assert first.problem == "wrong_length"
    assert [(record.block, record.problem) for record in rest] == [
        (block, None) for block in valid_blocks
    ]


def test_oversized_content_length_does_not_consume_rest_of_archive():
    stream = iter(
        [
            b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % 2**40,
            *[encode_record({}, b"x")] * 100,
        ]
    )
    assert next(decode_records(stream)).problem == "wrong_length"
    assert len(list(stream)) == 99


def test_uncompressed_archives_round_trip_across_input_splits(spark, tmp_path):
    blocks = [
        b"",
        FAKE_WARC_RECORD.encode() * 9,
        bytes(range(256)) * 2,
        b"\r\n" * 200,
        b"\r",
        b"\n",
    ]
    for name in ("a", "b"):
        records = (
            encode_record({"WARC-Record-ID": f"{name}{number}"}, block)
            for number, block in enumerate(blocks)
        )
        (tmp_path / f"{name}.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()
    small_split_session = create_session_with_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "101"}
    )
    assert values(
        read_warc(small_split_session, str(tmp_path)),
        "record_id",
        "hex(payload)",
        "problem",
    ) == [
        (f"{name}{number}", block.hex().upper(), None)
        for name in ("a", "b")
        for number, block in enumerate(blocks)
    ]


def test_reassembles_pages_from_segments_across_files(strained, tmp_path):
    htmls = [
        *corpora.EDGE_CASE_TEXTS,
        FAKE_WARC_RECORD * 40,
        corpora.generate_prose(300_000, "long"),
    ]
    pages = [(n, f"http://a.org/{n}", html) for n, html in enumerate(htmls)]
    pages += [
        (None, "é \r\nA: b", "x"),
        (20, None, ""),
        *[(21, "twice", "y" * 120_000)] * 2,
    ]
    pages_df = corpora.with_clashing_columns(corpora.table(strained, "pages", pages))
    write_warc(
        pages_df,
        str(tmp_path / "out"),
        ArchiveLayout(segment_bytes=50_000, chunk_bytes=999, records_per_file=7),
    )
    records_df = read_warc(strained, str(tmp_path / "out"))
    expected_urls = {None: "about:blank", "é \r\nA: b": "%C3%A9%20%0D%0AA:%20b"}
    assert values(
        records_df, "url", "string(payload)", "record_type", "http_status", "problem"
    ) == sorted(
        (expected_urls.get(url, url), html or "", "response", 200, None)
        for _, url, html in pages
    )
    assert max(values(records_df, "segments")) > 7

    for file in tmp_path.glob("out/part-*"):
        remaining = file.read_bytes()
        assert file.name.endswith(".warc.gz")
        while remaining:
            decompressor = zlib.decompressobj(31)
            assert (
                len(list(decode_records([decompressor.decompress(remaining)]))) == 1
                and decompressor.eof
            )
            remaining = decompressor.unused_data


def test_revisit_refers_to_record_with_lowest_page_id(strained, tmp_path):
    htmls = ["é" * 50, "x" * 99, None, "z" * 20_000] * 4
    data_dir = corpora.write_corpus(
        tmp_path, pages=[(20 - n, f"u{n}", html) for n, html in enumerate(htmls)]
    )
    result_df = jobs.archive_round_trip(strained, data_dir, f"{data_dir}/out")
    corpora.assert_columns_match(result_df, statements.ARCHIVED_PAYLOADS, data_dir)
    assert values(result_df.filter("record_type = 'revisit'"), "refers_to") == [
        5,
        5,
        5,
        8,
        8,
        8,
    ]
    headers_by_id = {
        record.record_id: record.headers
        for record in read_warc(strained, f"{data_dir}/out").collect()
    }
    for revisit in (
        headers for headers in headers_by_id.values() if "warc-refers-to" in headers
    ):
        assert (
            headers_by_id[revisit["warc-refers-to"]]["page-id"]
            == revisit["refers-to-page-id"]
        )


def test_reports_corrupt_records_without_affecting_valid_records(spark, tmp_path):
    # These archives are deliberately corrupt.
    body = b"2\r\nab\r\n0\r\n\r\n"
    total_length = len(CHUNKED_HEAD + body)
    continuations = [
        encode_segment("sound", 3, body[4:], total_length),
        encode_segment("sound", 2, body[:4]),
        encode_segment("sound", 2, body[:4]),
        encode_segment("gap", 3, body, total_length),
        encode_segment("unfinished", 2, body),
        encode_segment("headless", 2, body, total_length),
        encode_segment("long", 2, body, total_length - 1),
        encode_segment("framing", 2, body.replace(b"2", b"5"), total_length),
        encode_segment("rivals", 2, body, total_length),
        encode_segment("rivals", 2, body.upper(), total_length),
        encode_segment(None, 2, body),
    ]
    first_segments = [
        encode_segment(name, 1, CHUNKED_HEAD)
        for name in ("sound", "gap", "unfinished", "long", "framing", "rivals")
    ]
    truncated_record = encode_record({"WARC-Record-ID": "cut"}, b"12345678")[:-6]
    record_without_length = b"WARC/1.0\r\nWARC-Record-ID:\r\n unmeasured\r\n\r\nabc"
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(b"".join([*continuations, truncated_record]))
    )
    (tmp_path / "b.warc").write_bytes(
        b"".join([b"noise", record_without_length, *first_segments])
    )
    assert values(
        read_warc(spark, str(tmp_path)), "record_id", "problem", "string(payload)"
    ) == [
        (None, "no_origin", None),
        (None, "stray_bytes", None),
        ("cut", "wrong_length", None),
        ("framing", "broken_chunks", None),
        ("gap", "missing_segment", None),
        ("headless", "missing_segment", None),
        ("long", "wrong_total_length", None),
        ("rivals", "conflicting_segments", None),
        ("sound", None, "ab"),
        ("unfinished", "missing_segment", None),
        ("unmeasured", "no_length", None),
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    corpora.assert_columns_match(
        jobs.archive_round_trip(spark, sample_dir),
        statements.ARCHIVED_PAYLOADS,
        sample_dir,
    )


def test_rejects_segment_size_above_limit():
    with pytest.raises(ValueError, match="8 MiB"):
        ArchiveLayout(segment_bytes=1 << 24)


def test_oversized_url_is_written_as_digest(spark, tmp_path):
    url = "é" * 5_000_000
    path = str(tmp_path / "archives")
    write_warc(
        corpora.table(
            spark, "pages", [(1, url, "x" * 100), (2, "http://a.org", "x" * 100)]
        ),
        path,
    )
    target_uris = values(
        read_warc(spark, path),
        "headers['warc-target-uri']",
        "headers['warc-refers-to-target-uri']",
    )
    digest = f"urn:sha256:{hashlib.sha256(url.encode()).hexdigest()}"
    assert target_uris == [("http://a.org", digest), (digest, None)]


def test_payloads_match_stdlib_http_client(spark, tmp_path):
    htmls = [
        *corpora.EDGE_CASE_TEXTS,
        FAKE_WARC_RECORD * 9,
        corpora.generate_prose(900, 1),
    ]
    pages_df = corpora.table(
        spark,
        "pages",
        ((n, f"http://example.org/{n}", html) for n, html in enumerate(htmls)),
    )
    write_warc(
        pages_df,
        str(tmp_path / "archives"),
        ArchiveLayout(segment_bytes=150, chunk_bytes=33, records_per_file=20),
    )
    archive = io.BytesIO(
        b"".join(
            gzip.decompress(file.read_bytes())
            for file in tmp_path.glob("archives/*.warc.gz")
        )
    )
    segments_by_origin = defaultdict(dict)
    while version := archive.readline():
        headers = http.client.parse_headers(archive)
        origin_id = headers["WARC-Segment-Origin-ID"] or headers["WARC-Record-ID"]
        number = int(headers["WARC-Segment-Number"] or 1)
        segments_by_origin[origin_id][number] = headers, archive.read(
            int(headers["Content-Length"])
        )
        assert (version, archive.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    payloads = {}
    for segments in segments_by_origin.values():
        block = b"".join(segments[number + 1][1] for number in range(len(segments)))
        assert len(segments) == 1 or int(
            segments[len(segments)][0]["WARC-Segment-Total-Length"]
        ) == len(block)
        response = http.client.HTTPResponse(
            SimpleNamespace(makefile=lambda mode, block=block: io.BytesIO(block))
        )
        response.begin()
        payloads[int(segments[1][0]["Page-ID"])] = response.read()
    assert payloads == {n: (html or "").encode() for n, html in enumerate(htmls)}
    records = read_warc(spark, str(tmp_path / "archives")).collect()
    assert {
        int(record.headers["page-id"]): bytes(record.payload) for record in records
    } == payloads

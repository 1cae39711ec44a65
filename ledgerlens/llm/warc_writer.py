"""Write pages to WARC archives, deduplicating payloads with revisit records and segmenting large records."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.distributed.joins import lookup_join
from ledgerlens.llm.texts import iter_text_chunks, encode_utf8
from ledgerlens.llm.warc_format import encode_chunks, encode_head, encode_record
from ledgerlens.sources.files import Folder

PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_MAX_RECORD_BYTES = 1 << 24
# Two fully percent-encoded URLs of this size still fit in a record alongside the largest segment.
_MAX_URL_BYTES = 1 << 20
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 4 * 1024**2


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive size limits, compression level and the minimum payload size for deduplication."""

    segment_bytes: int = 1024**2
    chunk_bytes: int = 4096
    records_per_file: int = 100_000
    min_revisit_bytes: int = 100
    gzip_level: int = 4

    def __post_init__(self) -> None:
        if self.chunk_bytes < 1 or not 0 < self.segment_bytes <= _MAX_RECORD_BYTES // 2:
            raise ValueError(
                "chunks must hold at least a byte, and segments from a byte to 8 MiB"
            )


def write_warc(
    pages_df: DataFrame,
    path: str,
    layout: ArchiveLayout | None = None,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to ``.warc.gz`` files in a new directory.

    The payload is the UTF-8 encoded HTML, stored as a chunked HTTP response. Among pages with identical payloads, the
    lowest id is written as the response and the rest as revisit records. Records that exceed the segment size are split
    into continuation records, which may roll over to the next file. Each record is a separate gzip member, and the page
    id is stored in a Page-ID header.

    Null HTML becomes an empty payload, null or empty URLs become about:blank, and invalid URL characters are
    percent-encoded. URLs over 1 MiB are replaced by a urn:sha256 digest. A page with a null id has no Page-ID header
    and is never the target of a revisit. Duplicate rows are preserved.
    """
    layout = layout or ArchiveLayout()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures_df = pages_df.select(
        F.col("page_id").cast("bigint"),
        encode_utf8("url").alias("url"),
        encode_utf8("html").alias("payload"),
    )
    captures_df = captures_df.withColumns(
        {"digest": F.unhex(F.sha2("payload", 256)), "length": F.octet_length("payload")}
    )
    can_be_revisited = F.isnotnull("page_id") & (
        F.col("length") >= layout.min_revisit_bytes
    )
    original = F.min(F.when(can_be_revisited, F.struct("page_id", "url")))
    # Count short payloads too, since the empty payload may well be the most frequent join key.
    duplicates_df = (
        captures_df.groupBy("digest")
        .agg(original.alias("original"), F.expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    joined_df = lookup_join(
        captures_df, duplicates_df, ["digest"], "left", counted_in="copies"
    ).drop("copies")
    is_revisit = "original IS NOT NULL AND page_id IS DISTINCT FROM original.page_id"
    deduplicated_df = joined_df.withColumns(
        {
            "original": F.expr(f"if({is_revisit}, original, NULL)"),
            "payload": F.expr(f"if({is_revisit}, NULL, payload)"),
        }
    )
    members_df = deduplicated_df.mapInArrow(
        partial(_gzip_members, layout, date), "member binary"
    )
    # Spark's text writer passes raw bytes to any file system and commits each task's files exactly once. It appends a
    # separator to every value, so each gzip member's trailing zero byte is stripped and restored by the separator.
    options = {
        "lineSep": "\0",
        "compression": "none",
        "maxRecordsPerFile": layout.records_per_file,
    }
    members_df.select(F.col("member").cast("string")).write.options(**options).text(
        path
    )
    folder = Folder(pages_df.sparkSession, path)
    for name in folder.names("part-*.txt"):
        folder.move(name, f"{name.removesuffix('.txt')}.warc.gz")


def _gzip_members(
    layout: ArchiveLayout, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def compress_record(record: bytes) -> bytes:
        # A gzip member ends with the most significant byte of the record length, which is zero below `_MAX_RECORD_BYTES`.
        return zlib.compress(record, layout.gzip_level, _GZIP_FRAMING)[:-1]

    captures = (
        capture.as_py() for batch in batches for capture in batch.to_struct_array()
    )
    members = (
        compress_record(record)
        for capture in captures
        for record in _records(layout, date, **capture)
    )
    for chunk in iter_text_chunks(members, _BATCH_BYTES):
        yield pa.record_batch({"member": pa.array(chunk, pa.binary())})


def _records(
    layout: ArchiveLayout,
    date: str,
    page_id: int | None,
    url: bytes,
    payload: bytes | None,
    digest: bytes,
    length: int,
    original: dict | None,
) -> Iterator[bytes]:
    common_headers = {"WARC-Date": date, "WARC-Target-URI": _encode_target_uri(url)}
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        **common_headers,
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "Content-Type": "application/http;msgtype=response",
        PAGE_ID: page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original["page_id"],
        }
        framing_headers = {"Content-Length": length}
        body = b""
    else:
        framing_headers = {"Transfer-Encoding": "chunked"}
        body = encode_chunks(payload, layout.chunk_bytes)
    block = (
        encode_head(
            "HTTP/1.1 200 OK",
            {"Content-Type": "text/html; charset=utf-8", **framing_headers},
        )
        + body
    )

    offsets = range(0, len(block), layout.segment_bytes)
    yield encode_record(
        headers | {"WARC-Segment-Number": 1 if offsets[1:] else None},
        block[: layout.segment_bytes],
    )
    for segment_number, offset in enumerate(offsets[1:], 2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page_id, url, digest, segment_number),
            **common_headers,
            "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(offsets) else None
            ),
        }
        yield encode_record(
            continuation_headers, block[offset : offset + layout.segment_bytes]
        )


def _encode_target_uri(url: bytes) -> str:
    if len(url) > _MAX_URL_BYTES:
        return f"urn:sha256:{hashlib.sha256(url).hexdigest()}"
    return quote(url, safe=punctuation) or "about:blank"


def _record_id(*key_parts: object) -> str:
    """Derive a deterministic id from the content, so that task retries write identical records."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"

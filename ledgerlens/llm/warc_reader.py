"""Read WARC archives and reassemble segmented records."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, repeat
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlens.llm.warc_format import (
    BLANK_LINE,
    LINE_END,
    Record,
    decode_chunks,
    decode_head,
    decode_records,
    parse_int_header,
)

_HEADERS = pa.map_(pa.string(), pa.string())
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "file": pa.string(),
        "headers": _HEADERS,
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "file": pa.string(),
        "segments": pa.int32(),
        "headers": _HEADERS,
        "http_status": pa.int32(),
        "http_headers": _HEADERS,
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
_BATCH_BYTES = 4 * 1024**2
_ROW_BYTES = 2048
_SLICE_ROWS = 256


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a directory, returning one row per logical record.

    The columns are ``record_id``, ``record_type``, ``url``, ``file`` (where the record starts), ``segments`` (a count),
    ``headers``, ``http_status``, ``http_headers``, ``payload`` and ``problem``. Header names are lowercased. The
    payload is the dechunked body for HTTP messages and the content block for all other records.

    Files are streamed, so they can be of any size. For compressed files, only segments are shuffled: they are grouped
    by origin id across files, sorted by segment number, and validated against the total length. Duplicate records are
    preserved.

    Corrupt records are never dropped. They have a null payload, and ``problem`` is one of stray_bytes, no_length,
    wrong_length, no_origin, missing_segment, conflicting_segments, wrong_total_length or broken_chunks. A file with
    corrupt gzip framing fails the read unless ``spark.sql.files.ignoreCorruptFiles`` is set.
    """
    chunks_df = _read_file_chunks(spark, path)
    unsegmented_df = chunks_df.mapInArrow(
        _parse_unsegmented_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    segments_df = chunks_df.mapInArrow(
        _parse_segments, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    sorted_df = segments_df.repartition("origin").sortWithinPartitions(
        "origin", "number", "problem", "file"
    )
    return unsegmented_df.union(
        sorted_df.mapInArrow(_reassemble_records, from_arrow_schema(_RECORD_SCHEMA))
    )


def _read_file_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``file`` as ordered byte chunks in a single partition, without loading it fully into memory."""

    def read_delimited(delimiter: bytes, glob_pattern: str) -> DataFrame:
        return spark.read.text(
            path, lineSep=delimiter.decode(), pathGlobFilter=glob_pattern
        ).select(
            F.col("_metadata.file_path").alias("file"),
            F.concat(F.col("value").cast("binary"), F.lit(delimiter)).alias("piece"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("number"),
        )

    # Spark splits uncompressed files at arbitrary offsets, but record boundaries can only be found by parsing
    # sequentially. Repartition by file and restore the line order with a sort, which can spill to disk.
    uncompressed_df = (
        read_delimited(LINE_END, "*.warc")
        .repartition("file")
        .sortWithinPartitions("file", "split", "number")
    )
    return (
        read_delimited(BLANK_LINE, "*.warc.gz")
        .select("file", "piece")
        .union(uncompressed_df.select("file", "piece"))
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE_ROWS):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, _SLICE_ROWS)),
                strict=True,
            )


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _ROW_BYTES + len(row["payload"] or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _iter_raw_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, str | None, Record]]:
    """Yield ``(file, origin_id, record)`` for each physical record. Only segments have an origin record id."""
    for file, chunks in groupby(_iter_rows(batches), itemgetter(0)):
        for record in decode_records(map(itemgetter(1), chunks)):
            is_continuation = record.headers.get("warc-type") == "continuation"
            if not is_continuation and "warc-segment-number" not in record.headers:
                yield file, None, record
            elif origin_id := record.headers.get(
                "warc-segment-origin-id" if is_continuation else "warc-record-id"
            ):
                yield file, origin_id, record
            else:
                yield file, None, record._replace(problem="no_origin")


def _parse_unsegmented_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        _record_to_row(file, record, 1)
        for file, origin_id, record in _iter_raw_records(batches)
        if not origin_id
    )
    return _to_record_batches(rows, _RECORD_SCHEMA)


def _parse_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        {
            "origin": origin_id,
            "number": parse_int_header(record.headers, "warc-segment-number"),
            "file": file,
            "headers": record.headers,
            "payload": record.block,
            "problem": record.problem,
        }
        for file, origin_id, record in _iter_raw_records(batches)
        if origin_id
    )
    return _to_record_batches(rows, _SEGMENT_SCHEMA)


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups = groupby(_iter_rows(batches), itemgetter(0))
    return _to_record_batches(
        (
            row
            for origin_id, segments in groups
            for row in _merge_segments(origin_id, segments)
        ),
        _RECORD_SCHEMA,
    )


def _merge_segments(origin_id: str, segments: Iterable[tuple]) -> Iterator[dict]:
    """Merge sorted segments into a record, emitted once per copy of its first segment. Duplicates are not buffered."""
    blocks: dict[int | None, bytes] = {}
    first_segment = None
    total_length = None
    error = None
    num_copies = 0
    for _, segment_number, file, headers, block, segment_error in segments:
        first_segment = first_segment or (file, dict(headers))
        num_copies += segment_number == 1
        if segment_number not in blocks:
            blocks[segment_number] = block
            total_length = parse_int_header(dict(headers), "warc-segment-total-length")
            error = error or segment_error
        elif block != blocks[segment_number] and not segment_error:
            error = error or "conflicting_segments"
    if total_length is None or list(blocks) != list(range(1, len(blocks) + 1)):
        error = error or "missing_segment"
    elif total_length != sum(map(len, blocks.values())):
        error = error or "wrong_total_length"
    file, headers = first_segment
    row = _record_to_row(
        file, Record(headers, b"".join(blocks.values()), error), len(blocks)
    )
    return repeat(row | {"record_id": origin_id}, max(num_copies, 1))


def _record_to_row(file: str, record: Record, num_segments: int) -> dict:
    headers, payload, error = record
    status, http_headers = None, None
    if not error and headers.get("content-type", "").lower().startswith(
        "application/http"
    ):
        head, _, payload = payload.partition(BLANK_LINE)
        start_line, http_headers = decode_head(head)
        code = start_line.partition(" ")[2][:3]
        status = int(code) if code.isdecimal() else None
        is_chunked = (
            http_headers.get("transfer-encoding", "").lower().endswith("chunked")
        )
        # Revisit records repeat the response headers but have no body to decode.
        if is_chunked and headers.get("warc-type") != "revisit":
            payload = decode_chunks(payload)
            error = "broken_chunks" if payload is None else None
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "file": file,
        "segments": num_segments,
        "headers": headers,
        "http_status": status,
        "http_headers": http_headers,
        "payload": None if error else payload,
        "problem": error,
    }

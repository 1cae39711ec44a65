"""Encode and decode WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

LINE_END = b"\r\n"
BLANK_LINE = LINE_END * 2

_MAGIC = b"WARC/"
# Spark's maximum value size. There is no point in reading ahead for a larger block.
_MAX_BLOCK_BYTES = 2**31 - 1
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")


class Record(NamedTuple):
    """A WARC record: headers keyed by lowercase name, the content block, and an error code if it is malformed."""

    headers: dict[str, str]
    block: bytes
    problem: str | None = None


def parse_int_header(headers: Mapping[str, str], name: str) -> int | None:
    value = headers.get(name, "")
    return int(value) if value.isdecimal() and len(value) <= 18 else None


def encode_head(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize the start line and headers of a record or response, omitting headers whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def decode_head(head: bytes) -> tuple[str, dict[str, str]]:
    start_line, *lines = _HEADER_FOLD.sub(" ", head.decode(errors="replace")).split(
        "\r\n"
    )
    fields = (line.partition(":") for line in lines)
    return start_line, {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    return (
        encode_head("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + BLANK_LINE
    )


def decode_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Parse one archive's records from arbitrarily split byte chunks, resuming at the next record after corruption."""
    chunks = iter(chunks)
    buffer = bytearray()

    def fill_buffer() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    def read(length: int) -> bytes:
        data = bytes(buffer[:length])
        del buffer[:length]
        return data

    def read_until(delimiter: bytes) -> bytes:
        search_start = 0
        while (index := buffer.find(delimiter, search_start)) < 0:
            search_start = max(len(buffer) - len(delimiter), 0)
            if not fill_buffer():
                return read(len(buffer))
        return read(index)

    while True:
        if unexpected_bytes := read_until(_MAGIC).strip():
            yield Record({}, unexpected_bytes, "stray_bytes")
        if not buffer:
            return
        _, headers = decode_head(read_until(BLANK_LINE))
        read(len(BLANK_LINE))
        length = parse_int_header(headers, "content-length")
        if length is None:
            yield Record(headers, read_until(_MAGIC), "no_length")
            continue
        while (
            length <= _MAX_BLOCK_BYTES
            and len(buffer) < length + len(BLANK_LINE)
            and fill_buffer()
        ):
            continue
        if buffer.startswith(BLANK_LINE, length):
            yield Record(headers, read(length))
        else:
            # Do not skip ahead by the declared length, as it may span valid records.
            yield Record(headers, read_until(_MAGIC), "wrong_length")


def encode_chunks(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunks(body: bytes) -> bytes | None:
    """Decode a body in chunked transfer encoding, ignoring trailers. Return None if the framing is invalid."""
    chunks, start = [], 0
    while size_line := _CHUNK_SIZE.match(body, start):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if not body.startswith(LINE_END, end):
            break
        chunks.append(body[size_line.end() : end])
        start = end + len(LINE_END)
    return None

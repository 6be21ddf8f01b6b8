"""Parse and serialise WARC 1.1 records (ISO 28500)."""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import BinaryIO

Fields = dict[str, list[str]]

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 4
_MAX_LINE_BYTES = 2**20


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Encode fields as ``Name: value`` lines, skipping None values."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return "".join(lines).encode()


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Compress a record as a separate gzip member, so readers can seek to any record."""
    header = format_fields({**fields, "Content-Length": len(block)})
    record = b"".join([b"WARC/1.1\r\n", header, b"\r\n", block, b"\r\n\r\n"])
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def parse_records(stream: BinaryIO) -> Iterator[tuple[Fields, bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    Raises ValueError if the input is malformed or truncated.
    """
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a record, but found {line[:40]!r}")
        fields = _parse_header(stream)
        length, *_ = fields.get("content-length", [""])
        if not length.isdecimal():
            raise ValueError("A record has no valid Content-Length")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError("The last record is cut short")
        yield fields, block


def split_http_message(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into head and body. Accepts the bare LF endings some servers send."""
    head, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return head, b"".join(body)


def _parse_header(stream: BinaryIO) -> Fields:
    fields, values = defaultdict(list), None
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if values and line[0] in " \t":
            values[-1] = f"{values[-1]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            values = fields[name.lower()]
            values.append(value.strip())
    return fields

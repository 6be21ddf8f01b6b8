"""Test WARC round trips and capture assembly with record references in either direction."""

import base64
import gzip
import hashlib
import random
import zlib

import pytest
from pyspark.errors import PythonException

from kerbstone.errors import UnsafeOutputError
from kerbstone.llm.warc_captures import (
    assemble_captures,
    metadata_field,
    resolve_revisits,
)
from kerbstone.llm.warc_reader import read_records
from kerbstone.llm.warc_writer import write_archives
from tests.comparison import sort_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, table, with_placeholder_columns

PAGES_SCHEMA = "page_id long, url string, html string"
RECORDS_SCHEMA = "record_id string, record_type string, concurrent_to array<string>"


def collect_capture_ids(captures):
    id_columns = ("response.record_id", "requests.record_id", "metadata.record_id")
    return sorted(map(tuple, captures.select("capture_id", *id_columns).collect()))


def test_round_trip_preserves_payloads(spark, as_if_large, tmp_path):
    # Embed a fake WARC header in a payload to check that it is not parsed as a new record.
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    bodies = [
        *EDGE_CASE_TEXTS,
        fake_header,
        "long " * 2_000_000,
        *["é" * 500] * 12,
        "x" * 999,
        "x" * 999,
    ]
    rows = [
        (page_id, f"http://example.com/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]
    pages = with_placeholder_columns(
        table(spark, rows, PAGES_SCHEMA), "page payload digest original"
    )
    archive_dir = str(tmp_path / "my archives 100%")
    assert write_archives(pages, archive_dir) == len(rows)

    captures = assemble_captures(read_records(spark, archive_dir))
    page_id_col = metadata_field("page-id").cast("long").alias("page_id")
    flattened = captures.select("capture_id", page_id_col, "requests", "response.*")
    resolved = (
        resolve_revisits(flattened, ["page_id", "payload"]).orderBy("page_id").collect()
    )
    for (page_id, url, body), row in zip(rows, resolved, strict=True):
        payload = (body or "").encode()
        assert (row.page_id, row.target_uri) == (page_id, url)
        assert (row.original or row).payload == payload
        assert (
            base64.b32decode(row.declared_digest[5:]) == hashlib.sha1(payload).digest()
        )
        assert (
            row.requests[0].http_head == f"GET /{page_id} HTTP/1.1\r\nHost: example.com"
        )
    revisits = [row for row in resolved if row.record_type == "revisit"]
    assert [(row.original.page_id, row.payload) for row in revisits] == [(22, b"")] * 11


def test_writes_one_gzip_member_per_record_and_refuses_to_overwrite(spark, tmp_path):
    pages = table(
        spark, [(None, None, None)] + [(1, "a b\r\nX: y", "hi")] * 2, PAGES_SCHEMA
    )
    write_archives(pages.coalesce(1), str(tmp_path))
    (archive,) = tmp_path.glob("*.warc.gz")
    remaining_bytes = archive.read_bytes()
    members = []
    while remaining_bytes:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining_bytes))
        remaining_bytes = decompressor.unused_data
    assert len(members) == 10
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )

    captures = assemble_captures(read_records(spark, str(archive)))
    result = sort_rows(
        captures.select(metadata_field("page-id"), "response.target_uri").collect()
    )
    assert result == [(None, "about:blank"), ("1", "a%20b%0D%0AX:%20y")]
    with pytest.raises(UnsafeOutputError):
        write_archives(pages, str(tmp_path))


def test_joins_records_regardless_of_reference_direction(spark):
    records = [
        *[
            ("a", "response", []),
            ("a-req", "request", ["a"]),
            ("a-meta", "metadata", ["a"]),
        ],
        *[
            ("b", "response", ["b-req"]),
            ("b-req", "request", None),
            ("b-meta", "metadata", ["b"]),
        ],
        *[
            ("c", "revisit", ["c-req"]),
            ("c-req", "request", ["c"]),
            ("c-1", "metadata", ["c-req"]),
        ],
        *[
            ("d", "resource", None),
            ("d-req", "request", ["d"]),
            ("d-1", "metadata", ["d-req"]),
        ],
        *[("d-2", "metadata", ["d-1", None]), ("both", "metadata", ["e", "b"])],
        *[
            ("lost", "request", ["gone"]),
            ("info", "warcinfo", []),
            (None, "request", ["a"]),
        ],
        *[("e", "response", []), ("untyped", None, ["a"])],
    ]
    shuffled = random.Random(1).sample(records * 2, 2 * len(records))
    df = with_placeholder_columns(
        table(spark, shuffled, RECORDS_SCHEMA), "capture_id part record mentions"
    )
    assert collect_capture_ids(assemble_captures(df)) == [
        ("a", "a", ["a-req"], ["a-meta"]),
        ("b", "b", ["b-req"], ["b-meta", "both"]),
        ("c", "c", ["c-req"], ["c-1"]),
        ("d", "d", ["d-req"], ["d-1", "d-2"]),
        ("e", "e", [], []),
        ("lost", None, ["lost"], []),
    ]


def test_splits_oversized_capture_across_rows(spark, as_if_large):
    records = [
        ("a", "response", []),
        *[(f"m{n}", "metadata", ["a"]) for n in range(500)],
    ]
    parts = assemble_captures(
        table(spark, records, RECORDS_SCHEMA), nested_records=100
    ).collect()
    assert [row.part for row in parts if row.response] == [0]
    assert sum(len(row.metadata) for row in parts) == 500
    assert max(len(row.metadata) for row in parts) < 150


def test_reads_third_party_archives_and_reports_truncated_file_name(spark, tmp_path):
    # This record and its truncated copy are synthetic.
    record = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <a>\r\nWARC-Concurrent-To: <b>\r\n"
        b"WARC-Concurrent-To:\r\n <c>\r\nContent-Type: application/http\r\nContent-Length: 21\r\n"
        b"\r\nHTTP/1.0 200 OK\n\nbody\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(record)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(record * 2))
    result = (
        read_records(spark, str(tmp_path)).select("concurrent_to", "payload").collect()
    )
    assert result == [(["<b>", "<c>"], b"body")] * 3

    (tmp_path / "cut.warc").write_bytes(record[:-9])
    with pytest.raises(PythonException, match="cut.warc: The last record is cut short"):
        read_records(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    assert write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path / "none")) == 0
    assert (
        assemble_captures(read_records(spark, str(tmp_path / "none"))).collect() == []
    )

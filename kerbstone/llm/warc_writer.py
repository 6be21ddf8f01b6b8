"""Write pages to WARC archives, with a request, response and metadata record per page.

Tasks write through PyArrow filesystems, so the output can be on a shared disk, HDFS or an object
store. Each task writes one hidden temporary file and then renames it, so a retried task overwrites
its own output. A ``_SUCCESS`` marker indicates that the write is complete.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.errors import UnsafeOutputError
from kerbstone.llm.texts import iter_text_chunks
from kerbstone.llm.warc_format import compress_record, format_fields
from kerbstone.llm.warc_reader import resolve_filesystem
from kerbstone.toolkit.files import join_path, matching, qualify_path, write_text
from kerbstone.toolkit.skew import join_lookup
from kerbstone.toolkit.workspace import materialised

MIN_REVISIT_BYTES = 1000

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> int:
    """Write ``pages`` to a new or empty directory and return the number of pages written.

    ``pages`` must have ``page_id``, ``url`` and ``html`` columns. Other columns are ignored.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    ID stores the payload, and the others become revisit records that refer to it. Request and
    metadata records reference their response in ``WARC-Concurrent-To``, and the metadata record
    holds the ``page-id``.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. A null ID
    is omitted from the metadata and sorts lowest. Duplicate rows produce duplicate records with
    the same record IDs. ``captured_at`` defaults to the current time.
    """
    spark = pages.sparkSession
    if matching(spark, output_dir, "*"):
        raise UnsafeOutputError(
            f"Refusing to add archives to {output_dir}, which is not empty"
        )
    qualified_dir = qualify_path(spark, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        filesystem, path = resolve_filesystem(qualified_dir)
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
        page_count = 0
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            file.write(_build_warcinfo_record(filename, date))
            for batch in chain([first_batch], batches):
                for chunk in iter_text_chunks(batch["payload"]):
                    file.writelines(
                        _serialise_capture(date, **row)
                        for row in batch[chunk].to_pylist()
                    )
                page_count += len(batch)
        filesystem.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch({"pages": [page_count]})

    page_counts = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, "pages long"
    )
    total_pages = page_counts.agg(F.sum("pages")).first()[0] or 0
    write_text(spark, join_path(output_dir, "_SUCCESS"), "")
    return total_pages


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with its ``payload``, ``digest`` and, for revisits, ``original`` page."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        F.struct("page_id", "url").alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    duplicate_digests = (
        pages.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    return join_lookup(
        pages, materialised(duplicate_digests), "digest", row_id="page"
    ).withColumn("original", F.nullif("original", "page"))


def _serialise_capture(
    date: str, page: dict, payload: bytes, digest: bytes, original: dict | None
) -> bytes:
    uri = _encode_target_uri(page)
    response_id = _record_id(date, page, digest)
    common_fields = {"WARC-Date": date, "WARC-Target-URI": uri}

    def build_concurrent_record(
        record_type: str, content_type: str, block: bytes
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(record_type, response_id),
            **common_fields,
        }
        fields |= {"WARC-Concurrent-To": response_id, "Content-Type": content_type}
        return compress_record(fields, block)

    response_fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": response_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        response_fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(date, original, digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_response = (
        b"HTTP/1.1 200 OK\r\n"
        + format_fields(http_headers)
        + b"\r\n"
        + (b"" if original else payload)
    )
    metadata = format_fields({"page-id": page["page_id"]})
    return (
        build_concurrent_record(
            "request", "application/http;msgtype=request", _build_http_request(uri)
        )
        + compress_record(response_fields, http_response)
        + build_concurrent_record("metadata", "application/warc-fields", metadata)
    )


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename, date),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    metadata = {"software": "kerbstone", "format": "WARC File Format 1.1"}
    return compress_record(fields, format_fields(metadata))


def _build_http_request(uri: str) -> bytes:
    host, path = re.match(r"(?:[^/]*//([^/?#]*))?/?([^#]*)", uri).groups("")
    return f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()


def _encode_target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS)


def _record_id(*key_parts: object) -> str:
    """Return a deterministic, name-based UUID, so tasks can reference each other's records."""
    digest = hashlib.sha1(repr(key_parts).encode()).digest()
    return f"<{uuid.UUID(bytes=digest[:16], version=5).urn}>"

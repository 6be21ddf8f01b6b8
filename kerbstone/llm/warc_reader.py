"""Read WARC archives into a DataFrame of records.

Spark lists the files and distributes them across tasks. Each task streams its files through a
PyArrow filesystem, so memory usage is bounded by the largest record rather than the file size.
"""

import hashlib
import io
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from kerbstone.llm.warc_format import Fields, parse_records, split_http_message
from kerbstone.toolkit.files import escape_glob

_BATCH_BYTES = 8 * 2**20
_RECORD_OVERHEAD_BYTES = 1024

_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_sha1": pa.string(),
    }
)


def read_records(spark: SparkSession, path: str, bodies: bool = True) -> DataFrame:
    """Recursively read the ``.warc`` and ``.warc.gz`` files at ``path``, one row per record.

    ``record_id``, ``record_type``, ``target_uri``, ``date``, ``content_type``, ``refers_to`` and
    ``declared_digest`` come from the WARC header and are null if absent. The other columns are the
    ``concurrent_to`` record IDs, the ``http_head`` of an HTTP message, and the stored ``payload``
    with its ``payload_bytes`` and hex-encoded ``payload_sha1``.

    If ``bodies`` is false, HTTP payloads are null but their size and hash are still computed.
    A corrupt file fails the job with an error that includes its path.
    """
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files = (
        spark.read.format("binaryFile")
        .load(escape_glob(path), **options)
        .select("path")
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path in batch["path"].to_pylist():
                try:
                    yield from _read_file(file_path, bodies)
                except (ValueError, OSError) as error:
                    raise OSError(f"Could not read {file_path}: {error}") from error

    return files.mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))


def resolve_filesystem(hadoop_path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a fully qualified Hadoop path."""
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", hadoop_path), safe="/:@")
    )


def _read_file(file_path: str, bodies: bool) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(file_path)
    rows, buffered_bytes = [], 0
    with io.BufferedReader(filesystem.open_input_stream(path), 2**16) as stream:
        for fields, block in parse_records(stream):
            rows.append(_row(fields, block, bodies))
            buffered_bytes += len(block) + _RECORD_OVERHEAD_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _row(fields: Fields, block: bytes, bodies: bool) -> dict:
    row = {
        column: fields[name][0]
        for column, name in _HEADER_COLUMNS.items()
        if name in fields
    }
    is_http = row.get("content_type", "").lower().startswith("application/http")
    if is_http:
        head, block = split_http_message(block)
        row["http_head"] = head.decode("latin-1")
    return row | {
        "concurrent_to": fields.get("warc-concurrent-to", []),
        "payload": block if bodies or not is_http else None,
        "payload_bytes": len(block),
        "payload_sha1": hashlib.sha1(block).hexdigest(),
    }

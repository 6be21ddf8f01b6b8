"""Assemble individual WARC records into one nested row per capture.

Records from the same fetch are linked by ``WARC-Concurrent-To`` and may be in different files.
Link direction varies by crawler, so each record's ``mentions`` holds its own id and its concurrent
ids, and it is assigned to the capture of a record sharing any of them. These joins use only ids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.toolkit.frames import union_all
from kerbstone.toolkit.skew import join_lookup, join_parent
from kerbstone.toolkit.workspace import materialised

MAX_NESTED_RECORDS = 1000

_RESPONSE_TYPES = ("response", "revisit", "resource")
_AUXILIARY_TYPES = ("request", "metadata")


def assemble_captures(
    records: DataFrame, nested_records: int = MAX_NESTED_RECORDS
) -> DataFrame:
    """Group records into ``capture_id``, ``part``, ``response``, ``requests`` and ``metadata``.

    ``records`` must have ``record_id``, ``record_type`` and ``concurrent_to``. Each record is nested
    with all its columns. ``response`` is the response, revisit or resource record that supplies the
    capture id; ``requests`` and ``metadata`` are sorted arrays. Other record types and records with
    a null id are dropped, and identical records are deduplicated.

    A request or metadata record matching several captures is assigned to the one with the smallest
    id. An unmatched record becomes its own capture with a null ``response``. Each capture is one
    row with ``part`` 0, unless it exceeds ``nested_records``, in which case it is split into
    additional rows with a null response.
    """
    record_type = F.col("record_type")
    records = materialised(
        records.filter(
            F.col("record_id").isNotNull()
            & record_type.isin(*_RESPONSE_TYPES, *_AUXILIARY_TYPES)
        )
    )
    is_response = record_type.isin(*_RESPONSE_TYPES)
    assignments = _split_large_captures(
        _resolve_capture_ids(records.filter(is_response), records.filter(~is_response)),
        nested_records,
    )

    def record_if_type(*types: str) -> Column:
        return F.when(F.col("record.record_type").isin(*types), F.col("record"))

    return (
        records.select("record_id", F.struct("*").alias("record"))
        .join(assignments, "record_id", "left")
        .groupBy(
            F.coalesce("capture_id", "record_id").alias("capture_id"),
            F.coalesce("part", F.lit(0)).alias("part"),
        )
        .agg(
            F.min(record_if_type(*_RESPONSE_TYPES)).alias("response"),
            F.sort_array(F.collect_set(record_if_type("request"))).alias("requests"),
            F.sort_array(F.collect_set(record_if_type("metadata"))).alias("metadata"),
        )
        .withColumns(
            {name: F.array_distinct(name) for name in ("requests", "metadata")}
        )
    )


def metadata_field(name: str) -> Column:
    """Return the value of the first ``name: value`` line in a capture's metadata, or null."""
    lines = F.array_join(F.col("metadata.payload").cast("array<string>"), "\n")
    values = F.regexp_extract_all(lines, F.lit(rf"(?im)^\Q{name}\E:[ \t]*(.*)$"))
    return F.get(values, 0)


def resolve_revisits(captures: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the ``refers_to`` capture, or null.

    ``captures`` must have ``capture_id`` and ``refers_to``, and is read twice.
    """
    originals = captures.select(
        F.col("capture_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    captures = captures.drop("original")
    is_revisit = F.col("refers_to").isNotNull()
    revisits = join_parent(
        captures.filter(is_revisit), originals, "refers_to", row_id="capture_id"
    )
    return captures.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _resolve_capture_ids(
    responses: DataFrame, auxiliary_records: DataFrame
) -> DataFrame:
    """Propagate ``capture_id`` from responses to transitively linked auxiliary records."""
    linked_ids = F.array_prepend(
        F.coalesce("concurrent_to", F.array()), F.col("record_id")
    )
    frontier = responses.select(
        F.col("record_id").alias("capture_id"), linked_ids.alias("mentions")
    )
    unresolved = auxiliary_records.select("record_id", linked_ids.alias("mentions"))
    resolved_dfs = []
    while True:
        capture_lookup = (
            frontier.select(F.explode("mentions").alias("mention"), "capture_id")
            .groupBy("mention")
            .agg(F.min("capture_id").alias("capture_id"))
        )
        unresolved_links = unresolved.withColumn("mention", F.explode("mentions"))
        joined = materialised(
            join_parent(unresolved_links, capture_lookup, "mention", row_id="record_id")
            .groupBy("record_id")
            .agg(
                F.min("capture_id").alias("capture_id"),
                F.min("mentions").alias("mentions"),
            )
        )
        frontier = joined.filter(F.col("capture_id").isNotNull())
        unresolved = joined.filter(F.col("capture_id").isNull()).drop("capture_id")
        resolved_dfs.append(frontier.drop("mentions"))
        if frontier.isEmpty() or unresolved.isEmpty():
            return union_all(resolved_dfs)


def _split_large_captures(assignments: DataFrame, nested_records: int) -> DataFrame:
    large_captures = (
        assignments.groupBy("capture_id")
        .count()
        .filter(F.col("count") > nested_records)
    )
    part = F.pmod(F.xxhash64("record_id"), F.ceil(F.col("count") / nested_records))
    return join_lookup(
        assignments, materialised(large_captures), "capture_id", row_id="record_id"
    ).select("record_id", "capture_id", part.cast("int").alias("part"))

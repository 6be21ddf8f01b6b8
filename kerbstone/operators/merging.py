"""Deduplicate feed records and upsert them into a register.

Each feed record replaces a whole row. For each cleaned key, the most recently exported record is
kept, with ties broken by highest ``record_id``, so merges are idempotent and order-independent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.operators.cleaning import clean, lacks_key
from kerbstone.schemas import Register
from kerbstone.toolkit.frames import last_per_key
from kerbstone.toolkit.workspace import materialised

RECORD_VERSION_COLUMNS = ("exported_at", "record_id")
CHANGE_TYPES = ("inserted", "updated", "unchanged")


def get_rejected_records(feed: DataFrame, register: Register) -> DataFrame:
    """Return the distinct raw records that are missing a primary key."""
    return feed.filter(lacks_key(register)).distinct()


def get_latest_records(
    feed: DataFrame, register: Register, per_export: bool = False
) -> DataFrame:
    """Return the latest cleaned record per key, with its version columns appended.

    Records are deduplicated before parsing. With ``per_export``, keep one per key and export time.
    """
    keyed_records = feed.filter(~lacks_key(register)).withColumn(
        register.key, F.trim(register.key)
    )
    keys = [register.key]
    order_by = RECORD_VERSION_COLUMNS
    if per_export:
        keys = [register.key, "exported_at"]
        order_by = ["record_id"]
    latest_records = last_per_key(keyed_records, keys, order_by, register.columns[1:])
    return clean(latest_records, register).select(
        *register.columns, *RECORD_VERSION_COLUMNS
    )


def merge(target: DataFrame, updates: DataFrame, register: Register) -> DataFrame:
    """Upsert ``updates`` into ``target`` in one join, adding ``change`` and ``occurrence`` columns.

    ``change`` is null for rows with no matching update. ``occurrence`` is the row number within a
    key, so it exceeds 1 only for duplicate keys in ``target``; it reuses the join's sort.
    """
    key = register.key
    row = F.struct(*register.columns[1:])
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .when(old != new, "updated")
    )
    occurrence = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return (
        target.select(key, row.alias("old"), occurrence.alias("occurrence"))
        .join(updates.select(key, row.alias("new")), key, "full")
        .select(
            key,
            F.coalesce(new, old).alias("row"),
            change_type.alias("change"),
            "occurrence",
        )
        .select(key, "row.*", "change", "occurrence")
    )


def with_null_version(table: DataFrame, register: Register) -> DataFrame:
    """Add null version columns to non-feed rows to match the :func:`get_latest_records` schema."""
    feed_schema = register.feed_schema
    return table.select(
        *register.columns,
        *[
            F.lit(None).cast(feed_schema[name].dataType).alias(name)
            for name in RECORD_VERSION_COLUMNS
        ],
    )


def filter_newer_than_stored(
    updates: DataFrame, stored: DataFrame, register: Register
) -> DataFrame:
    """Drop updates whose key has an equal or newer ``stored`` version, ignoring unversioned rows.

    Only keys and versions are compared. The stale keys are materialised so Spark knows when they
    are small enough to broadcast, which avoids shuffling the other columns of ``updates``.
    """
    version = F.struct(*RECORD_VERSION_COLUMNS)
    versioned_rows = stored.filter(F.col("record_id").isNotNull())
    stored_versions = versioned_rows.select(register.key, version.alias("_was"))
    stale_updates = updates.join(stored_versions, register.key).filter(
        F.col("_was") >= version
    )
    return updates.join(
        materialised(stale_updates.select(register.key)), register.key, "anti"
    )

"""Ad hoc jobs over the raw feeds. Each writes plain Parquet tables without modifying its input."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from kerbstone.errors import DuplicateKeyError
from kerbstone.operators import cleaning, merging
from kerbstone.portfolio import Portfolio
from kerbstone.schemas import ASSETS, REGISTERS, TEXT, Register, build_schema
from kerbstone.session import run_in_parallel
from kerbstone.sources.data_folder import write_table
from kerbstone.toolkit.files import join_path
from kerbstone.toolkit.frames import create_local_dataframe

QUARANTINE = "quarantine"

_MERGE_COUNTS = (*merging.CHANGE_TYPES, "rejected", "row_count")


def clean_feeds(feeds: Mapping[Register, DataFrame], output_dir: str) -> DataFrame:
    """Clean and write the five feeds, overwriting previous output, and return their row counts."""

    def clean_feed(register: Register) -> tuple[Register, DataFrame]:
        cleaned = cleaning.clean(feeds[register], register)
        return register, write_table(
            cleaned, output_dir, cleaning.cleaned_name(register)
        )

    return cleaning.cleaning_row_counts(
        dict(run_in_parallel(feeds[ASSETS].sparkSession, clean_feed, feeds))
    )


def merge_feeds(
    portfolio: Portfolio, feeds: Mapping[Register, DataFrame], output_dir: str
) -> DataFrame:
    """Upsert each feed into a copy of its register and validate key uniqueness.

    ``output_dir`` can be used as the data directory for any report. Records with a missing key are
    written unmodified to its ``quarantine`` subdirectory. Returns the inserted, updated, unchanged
    and rejected counts for each register, along with its row count after the merge.
    """
    spark = portfolio.assets.sparkSession

    def merge_feed(register: Register) -> tuple:
        feed = feeds[register]
        rejected_metrics = Observation()
        latest_records = merging.get_latest_records(feed, register)
        merge_counts = write_merged(
            portfolio[register], latest_records, register, output_dir
        )
        rejected_records = merging.get_rejected_records(feed, register)
        write_table(
            rejected_records.observe(rejected_metrics, F.count("*").alias("rejected")),
            join_path(output_dir, QUARANTINE),
            register.feed_name,
        )
        counts = merge_counts | rejected_metrics.get
        return register.name, *(counts[name] for name in _MERGE_COUNTS)

    audit_rows = run_in_parallel(spark, merge_feed, REGISTERS)
    schema = build_schema(table_name=TEXT, **dict.fromkeys(_MERGE_COUNTS, LongType()))
    return create_local_dataframe(spark, audit_rows, schema)


def write_merged(
    target: DataFrame, updates: DataFrame, register: Register, output_dir: str
) -> dict[str, int]:
    """Upsert ``updates`` (one row per key) into ``target`` and write the result.

    Returns the total row count and the count for each change type. Duplicate keys raise
    :class:`DuplicateKeyError` and leave any previous output intact.
    """
    merge_metrics = Observation()
    duplicate_metrics = Observation()
    change_counts = [
        F.count_if(F.col("change") == change).alias(change)
        for change in merging.CHANGE_TYPES
    ]
    is_duplicate = (F.col("occurrence") > 1) & F.col(register.key).isNotNull()
    top_duplicate = F.max(F.when(is_duplicate, F.struct("occurrence", register.key)))
    merged = (
        merging.merge(target, updates, register)
        .observe(merge_metrics, F.count("*").alias("row_count"), *change_counts)
        .observe(
            duplicate_metrics,
            top_duplicate["occurrence"].alias("rows"),
            top_duplicate[register.key].alias("key"),
        )
    )

    def require_unique_keys() -> None:
        count = duplicate_metrics.get["rows"]
        key = duplicate_metrics.get["key"]
        if count:
            raise DuplicateKeyError([(register.name, key, count)])

    write_table(
        merged.select(register.columns), output_dir, register.name, require_unique_keys
    )
    return merge_metrics.get

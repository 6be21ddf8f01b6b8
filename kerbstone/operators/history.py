"""Build a register's SCD Type 2 history (row versions and validity intervals) from a feed.

Each version depends on the records before and after it. To limit skew, hot keys are partitioned by
hour: windows run within each hour, then over hourly summaries to carry values across boundaries.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbstone.functions.exact import zero_if_null
from kerbstone.functions.labels import differs
from kerbstone.operators.merging import get_latest_records
from kerbstone.schemas import Register
from kerbstone.toolkit.skew import find_hot_keys
from kerbstone.toolkit.workspace import materialised

_MIN_HOUR_SENTINEL = -(10**9)


def build_register_history(
    table: DataFrame, feed: DataFrame, register: Register
) -> DataFrame:
    """Return row history with ``version``, ``valid_from``, ``valid_to`` and ``changed_columns``.

    A stored row is version 1 and has a null ``valid_from``. Each cleaned record that differs from
    the previous version creates a new one. Records with the same key and export time are
    deduplicated, keeping the highest ``record_id``.
    """
    key = register.key
    value_columns = register.columns[1:]
    records = get_latest_records(feed, register, per_export=True)
    states = materialised(
        table.unionByName(records, allowMissingColumns=True).select(
            key,
            F.col("exported_at").alias("valid_from"),
            F.struct(*value_columns).alias("row"),
        )
    )
    is_hot = find_hot_keys(states, [key], "valid_from").is_hot
    hour = F.unix_date(F.to_date("valid_from")) * 24 + F.hour("valid_from")
    states = states.withColumn(
        "hour", F.coalesce(F.when(is_hot, hour), F.lit(_MIN_HOUR_SENTINEL))
    )

    changes = _with_previous_state(states, key, is_hot).filter(
        differs("row", "previous")
    )
    changed_columns = [
        F.when(differs(f"row.{name}", f"previous.{name}"), name)
        for name in value_columns
    ]
    return _assign_versions(changes, key, is_hot).select(
        key,
        "version",
        "valid_from",
        "valid_to",
        "row.*",
        F.when(F.col("version") > 1, F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )


def _build_history_windows(key: str) -> tuple[WindowSpec, WindowSpec]:
    """Return two windows per key: over the rows within an hour, and over the hourly summaries."""
    within_hour = Window.partitionBy(key, "hour").orderBy("valid_from")
    return within_hour, Window.partitionBy(key).orderBy("hour")


def _with_previous_state(states: DataFrame, key: str, is_hot: Column) -> DataFrame:
    within_hour, across_hours = _build_history_windows(key)
    hour_boundaries = (
        states.filter(is_hot)
        .groupBy(key, "hour")
        .agg(F.max(F.struct("valid_from", "row")).row.alias("last"))
        .select(key, "hour", F.lag("last").over(across_hours).alias("before_hour"))
    )
    previous = F.coalesce(F.lag("row").over(within_hour), "before_hour")
    return states.join(hour_boundaries, [key, "hour"], "left").withColumn(
        "previous", previous
    )


def _assign_versions(changes: DataFrame, key: str, is_hot: Column) -> DataFrame:
    within_hour, across_hours = _build_history_windows(key)
    hour_boundaries = (
        changes.filter(is_hot)
        .groupBy(key, "hour")
        .agg(F.count("*").alias("opened"), F.min("valid_from").alias("first"))
        .select(
            key,
            "hour",
            (F.sum("opened").over(across_hours) - F.col("opened")).alias("earlier"),
            F.lead("first").over(across_hours).alias("after_hour"),
        )
    )
    return changes.join(hour_boundaries, [key, "hour"], "left").withColumns(
        {
            "version": (
                zero_if_null("earlier") + F.row_number().over(within_hour)
            ).cast("int"),
            "valid_to": F.coalesce(
                F.lead("valid_from").over(within_hour), "after_hour"
            ),
        }
    )

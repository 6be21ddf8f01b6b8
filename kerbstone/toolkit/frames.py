"""General DataFrame utilities shared by several operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from kerbstone.functions.exact import ColumnOrName


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def prepend_key_hash(*keys: str) -> list[ColumnOrName]:
    """Prefix the keys with their hash. Grouping is unchanged, but sorting is about twice as fast.

    Spark sorts on an eight-byte prefix where it can, and ids rarely differ within that prefix.
    """
    return [F.xxhash64(*keys), *keys]


def window_by(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys``. The caller must bound the number of rows per key."""
    return Window.partitionBy(*prepend_key_hash(*keys))


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the order and value columns of each key's last row, sorted by ``order_cols``.

    Partial aggregation means that each task shuffles one row per key, regardless of input size.
    """
    return (
        df.groupBy(*prepend_key_hash(*keys))
        .agg(F.max(F.struct(*order_cols, *value_cols)).alias("_last"))
        .select(*keys, "_last.*")
    )


def semi_join_on_key(stored_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``stored_df`` whose key occurs in ``batch_df``.

    Spark broadcasts the batch's keys when it knows the batch is small, so a large stored table is
    scanned without a shuffle.
    """
    return stored_df.join(batch_df.select(key).distinct(), key, "semi")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that reading it needs no Python worker."""
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast a final result's decimal columns to double, the type that reporting tools expect."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})

"""Bucketed Parquet tables that can be joined on the bucket key without a shuffle.

Spark reads bucketing metadata from its catalog, so a folder is registered as an external table
only while it is being written or opened. Dropping the external table does not delete its files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbstone.toolkit.files import estimate_input_bytes, qualify_path
from kerbstone.toolkit.skew import find_hot_keys
from kerbstone.toolkit.workspace import materialised

_SMALLEST_BUCKET_BYTES = 2**18


@dataclass(frozen=True)
class Buckets:
    """A bucket spec that hash-partitions rows by ``key`` into ``count`` buckets."""

    key: str
    count: int

    @classmethod
    def fitting(cls, df: DataFrame, key: str) -> "Buckets":
        """Create a spec with one bucket per shuffle partition, or fewer to avoid tiny buckets.

        A join still shuffles the table if it has fewer buckets than the other side has partitions.
        """
        spark = df.sparkSession
        max_buckets = max(estimate_input_bytes(df) // _SMALLEST_BUCKET_BYTES, 1)
        return cls(
            key, min(max_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
        )

    @property
    def number(self) -> Column:
        """The bucket ID that Spark assigns to each row."""
        return F.pmod(F.hash(self.key), F.lit(self.count))

    def outgrown_by(self, df: DataFrame) -> bool:
        return self.fitting(df, self.key).count > 2 * self.count

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per bucket."""
        return df.repartition(self.count, self.key)

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition like :meth:`aligned`, but salt hot keys to split them across write tasks."""
        df = materialised(df.withColumn("_row", F.monotonically_increasing_id()))
        hot_keys = find_hot_keys(df, [self.key], "_row")
        return df.repartitionById(self.count, self.number + hot_keys.row_slice).drop(
            "_row"
        )

    def write(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        with _temporary_table_name(spark) as table_name:
            bucketed_writer = writer.bucketBy(self.count, self.key).sortBy(self.key)
            bucketed_writer.saveAsTable(
                table_name, "parquet", path=qualify_path(spark, path)
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS LOCATION :path",
                {"path": qualify_path(spark, path)},
            )
            return spark.table(table_name)

    def holding(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Prune a DataFrame from :meth:`read` to the files of the buckets that the keys hash to."""
        bucket_ids = [
            bucket_id
            for (bucket_id,) in keys_df.select(self.number).distinct().collect()
        ]
        file_bucket_id = F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast(
            "int"
        )
        return (
            df.filter(file_bucket_id.isin(bucket_ids))
            if len(bucket_ids) < self.count
            else df
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"kerbstone_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

"""Detect repeated reactive work on an asset, a sign that repairs are no longer cost-effective."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbstone.functions.exact import total
from kerbstone.functions.labels import is_reactive_work
from kerbstone.sources.stored_table import UpsertTable
from kerbstone.streaming.job import StreamJob
from kerbstone.toolkit.files import join_path
from kerbstone.toolkit.frames import window_by


class RepeatFailures(StreamJob):
    """Sessionises each asset's reactive orders into episodes with gaps of up to ``max_gap_days``.

    Single-order episodes are stored too, since a late-arriving order may still connect them. A batch
    replaces all episodes of the affected assets, so extended or merged episodes leave no stale rows.
    """

    def __init__(self, spark: SparkSession, folder: str, max_gap_days: int = 30):
        super().__init__(spark, folder)
        self.max_gap_days = max_gap_days
        self.episodes = UpsertTable(spark, join_path(folder, "episodes"), "asset_id")

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        if tag == self.episodes.tag:
            return
        intervals = (
            batch_df.filter(is_reactive_work())
            .dropna(subset=["asset_id", "work_date"])
            .groupBy("asset_id", F.col("work_date").alias("first_date"))
            .agg(
                F.count("*").alias("work_orders"),
                total("labor_hours").alias("labor_hours"),
            )
            .withColumn("last_date", F.col("first_date"))
        )
        if self.episodes.version:
            intervals = intervals.unionByName(self.episodes.matching(intervals))
        self.episodes.upsert(self._fuse(intervals), tag)

    def _fuse(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals that overlap or are at most ``max_gap_days`` apart.

        The window partition is bounded, as an asset has at most two intervals per day.
        """
        window = window_by("asset_id").orderBy("first_date", "last_date")
        max_prev_end = F.max("last_date").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.repartition("asset_id")
            .withColumn(
                "opens", F.datediff("first_date", max_prev_end) > self.max_gap_days
            )
            .withColumn("episode", F.count_if("opens").over(window))
            .groupBy("asset_id", "episode")
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                F.sum("work_orders").alias("work_orders"),
                F.sum("labor_hours").cast("decimal(24,1)").alias("labor_hours"),
            )
            .drop("episode")
        )

    def result(self) -> DataFrame:
        return self.episodes.read().filter(F.col("work_orders") > 1)

"""Track each asset's latest condition from a stream of inspections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.labels import is_true
from kerbstone.functions.scoring import is_poor
from kerbstone.operators.condition import INSPECTION_ORDER, filter_dated_inspections
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.sources.stored_table import UpsertTable
from kerbstone.streaming.job import StreamJob
from kerbstone.toolkit.files import join_path
from kerbstone.toolkit.frames import window_by


class LatestCondition(StreamJob):
    """Stores each asset's inspection count and ``last`` two inspections, ordered by date and id.

    No other state is needed, because a late-arriving inspection either replaces one of the two or
    only increments the count.
    """

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
    ):
        super().__init__(spark, folder)
        self.policy = policy
        self.assets = UpsertTable(spark, join_path(folder, "condition"), "asset_id")

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        if tag == self.assets.tag:
            return
        new_df = filter_dated_inspections(batch_df)
        inspection_struct = F.struct(*INSPECTION_ORDER, "condition_score")
        inspections = new_df.select("asset_id", inspection_struct.alias("finding"))
        counts = new_df.groupBy("asset_id").agg(F.count("*").alias("inspection_count"))
        if self.assets.version:
            stored_df = self.assets.matching(new_df)
            inspections = inspections.union(
                stored_df.select("asset_id", F.explode("last"))
            )
            counts = (
                counts.unionByName(stored_df.select(counts.columns))
                .groupBy("asset_id")
                .agg(F.sum("inspection_count").alias("inspection_count"))
            )
        self.assets.upsert(
            _get_latest_two_inspections(inspections).join(counts, "asset_id"), tag
        )

    def result(self) -> DataFrame:
        latest = F.get("last", 0)
        prev_score = F.get("last", 1)["condition_score"]
        turned_poor = is_poor(latest["condition_score"], self.policy) & ~is_poor(
            prev_score, self.policy
        )
        return self.assets.read().select(
            "asset_id",
            latest["inspection_id"].alias("inspection_id"),
            latest["inspection_date"].alias("inspection_date"),
            latest["condition_score"].alias("condition_score"),
            prev_score.alias("previous_score"),
            "inspection_count",
            is_true(turned_poor).alias("turned_poor"),
        )


def _get_latest_two_inspections(inspections: DataFrame) -> DataFrame:
    """Return each asset's latest two inspections as an array, newest first.

    Spark also applies the rank limit before the shuffle, so a task emits at most two rows per asset.
    """
    recency_window = window_by("asset_id").orderBy(F.desc("finding"))
    latest_two = F.array_compact(
        F.array("finding", F.lead("finding").over(recency_window))
    )
    return (
        inspections.withColumn("recency", F.row_number().over(recency_window))
        .filter(F.col("recency") <= 2)
        .withColumn("last", latest_two)
        .filter(F.col("recency") == 1)
        .select("asset_id", "last")
    )

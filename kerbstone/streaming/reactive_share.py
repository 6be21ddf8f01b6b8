"""Track the monthly share of reactive spend from a stream of cost lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.exact import percentage, total
from kerbstone.functions.labels import is_reactive_work, is_true
from kerbstone.functions.periods import month_label, month_number
from kerbstone.operators.rollups import aggregate_order_totals
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.sources.stored_table import UpsertTable
from kerbstone.streaming.job import StreamJob
from kerbstone.toolkit.files import join_path

_MEASURE_COLUMNS = ("line_count", "total_spend_aud", "reactive_spend_aud")


class MonthlyReactiveShare(StreamJob):
    """Aggregates cost lines by the month of their work order, however late they arrive."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        work_orders: DataFrame,
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(spark, folder)
        self.policy = policy
        self.work_orders = work_orders.filter(F.col("work_date").isNotNull())
        self.months = UpsertTable(spark, join_path(folder, "months"), "work_month")

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        if tag == self.months.tag:
            return
        monthly_totals = (
            aggregate_order_totals(batch_df)
            .join(self.work_orders, "work_order_id")
            .groupBy(month_number("work_date").alias("work_month"))
            .agg(
                F.sum("line_count").alias("line_count"),
                total("actual_cost_aud").alias("total_spend_aud"),
                total("actual_cost_aud", is_reactive_work()).alias(
                    "reactive_spend_aud"
                ),
            )
            .withColumn("work_month", month_label("work_month"))
        )
        if self.months.version:
            monthly_totals = (
                monthly_totals.unionByName(self.months.read())
                .groupBy("work_month")
                .agg(*[F.sum(name).alias(name) for name in _MEASURE_COLUMNS])
            )
        self.months.replace(monthly_totals, tag)

    def result(self) -> DataFrame:
        share = percentage("reactive_spend_aud", "total_spend_aud")
        return self.months.read().withColumns(
            {
                "reactive_share_pct": share,
                "is_peak": is_true(share > self.policy.reactive_peak_pct),
            }
        )

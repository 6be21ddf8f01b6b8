"""Stream-stream join of invoice cost lines to work orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.labels import differs
from kerbstone.functions.parsing import is_blank
from kerbstone.sources.stored_table import AppendTable, UpsertTable
from kerbstone.streaming.job import StreamJob
from kerbstone.toolkit.files import join_path
from kerbstone.toolkit.frames import union_all
from kerbstone.toolkit.skew import join_parent
from kerbstone.toolkit.workspace import intermediates, materialised

_WORK_ORDER_COLUMNS = ("work_order_id", "asset_id", "work_date")
_COST_LINE_COLUMNS = (
    "cost_id",
    "work_order_id",
    "line_asset_id",
    "cost_date",
    "amount_aud",
)


class OrderCostMatch(StreamJob):
    """Joins each cost line to its work order if it is dated up to ``max_lag_days`` after it.

    Matched pairs are appended to ``matches``. A line that arrives before its order is buffered in
    ``waiting``. Each order arrives only once, so its lines are then evicted, matched or not. Lines
    with a blank join key would be buffered indefinitely, so they are stored in ``unlinked``.

    Buffered lines are bucketed by work order id, so a batch reads only the buckets of the orders
    that it references, and writes only the lines of those orders.
    """

    def __init__(self, spark: SparkSession, folder: str, max_lag_days: int = 90):
        super().__init__(spark, folder)
        self.max_lag_days = max_lag_days
        self.orders = UpsertTable(spark, join_path(folder, "orders"), "work_order_id")
        self.matches = AppendTable(spark, join_path(folder, "matches"))
        self.unlinked = AppendTable(spark, join_path(folder, "unlinked"))
        self.waiting = UpsertTable(
            spark,
            join_path(folder, "waiting"),
            "work_order_id",
            unique=False,
            removed=F.col("settled"),
        )

    @staticmethod
    def interleave(work_orders: DataFrame, cost_lines: DataFrame) -> DataFrame:
        """Union both streams into the job's input, dropping rows that can never match."""
        lines = cost_lines.withColumnsRenamed(
            {"linked_work_order_id": "work_order_id", "asset_id": "line_asset_id"}
        ).dropna(subset=["work_order_id", "cost_date"])
        orders = work_orders.dropna(subset=["work_date"])
        return orders.select(*_WORK_ORDER_COLUMNS).unionByName(
            lines.select(*_COST_LINE_COLUMNS), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        if tag == self.waiting.tag:
            return
        orders = batch_df.filter(F.col("cost_id").isNull()).select(*_WORK_ORDER_COLUMNS)
        lines = batch_df.filter(F.col("cost_id").isNotNull()).select(
            *_COST_LINE_COLUMNS
        )
        if tag != self.orders.tag:
            self.orders.upsert(orders, tag)

        has_order = F.col("work_date").isNotNull()
        is_unlinked = is_blank(F.col("work_order_id"))
        with intermediates(self.spark):
            new_df = join_parent(
                lines, self.orders.matching(lines), "work_order_id", row_id="cost_id"
            )
            buffered_dfs = [
                df.withColumn("waited", F.lit(True))
                for df in self._held(batch_df, orders)
            ]
            joined = materialised(
                union_all([new_df.withColumn("waited", F.lit(False)), *buffered_dfs])
            )
            matched = joined.filter(_lag_days().between(0, self.max_lag_days))
            self.matches.append(matched.drop("waited"), tag)
            self.unlinked.append(
                joined.filter(is_unlinked & ~has_order).select(*_COST_LINE_COLUMNS), tag
            )
            buffer_updates = joined.filter(
                ~is_unlinked & (F.col("waited") | ~has_order)
            )
            self.waiting.upsert(
                buffer_updates.select(*_COST_LINE_COLUMNS, has_order.alias("settled")),
                tag,
            )

    def _held(self, batch_df: DataFrame, orders: DataFrame) -> list[DataFrame]:
        """Return buffered lines for the batch's order ids, joined to any newly arrived orders."""
        if not self.waiting.version:
            return []
        buffered_lines = materialised(
            self.waiting.matching(batch_df).select(*_COST_LINE_COLUMNS)
        )
        joined_dfs = [join_parent(buffered_lines, orders, "work_order_id", "cost_id")]
        if not orders.filter(is_blank(F.col("work_order_id"))).isEmpty():
            unlinked = self.unlinked.read()
            joined_dfs.append(
                join_parent(unlinked, orders, "work_order_id", "cost_id", "inner")
            )
        return joined_dfs

    def result(self) -> DataFrame:
        return self.matches.read().select(
            "cost_id",
            *_WORK_ORDER_COLUMNS,
            "cost_date",
            "amount_aud",
            _lag_days().alias("lag_days"),
            differs("asset_id", "line_asset_id").alias("asset_differs"),
        )


def _lag_days() -> Column:
    return F.datediff("cost_date", "work_date")

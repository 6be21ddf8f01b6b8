"""Streaming queries that process all available files in a data folder and then stop.

Rerunning a job with the same ``output_dir`` reads only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.plans.catalog import query
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.schemas import COST_LINES, INSPECTIONS, WORK_ORDERS
from kerbstone.sources.data_folder import DataFolder
from kerbstone.streaming.cost_ingest import CostIngest
from kerbstone.streaming.latest_condition import LatestCondition
from kerbstone.streaming.order_cost_match import OrderCostMatch
from kerbstone.streaming.reactive_share import MonthlyReactiveShare
from kerbstone.streaming.repeat_failures import RepeatFailures
from kerbstone.toolkit.workspace import create_temp_folder


@query
def stream_cost_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate cost records, marking each as accepted or quarantined."""
    job = CostIngest(spark, output_dir or create_temp_folder(spark, "cost-ingest"))
    return job.catch_up(DataFolder(spark, data_dir).feed_stream(COST_LINES))


@query
def stream_latest_condition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each asset's latest condition, flagging assets that have just turned poor."""
    job = LatestCondition(
        spark, output_dir or create_temp_folder(spark, "latest-condition"), policy
    )
    return job.catch_up(DataFolder(spark, data_dir).register_stream(INSPECTIONS))


@query
def stream_monthly_reactive_share(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the monthly reactive share of spend from the cost lines posted so far."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or create_temp_folder(spark, "reactive-share")
    job = MonthlyReactiveShare(spark, output_dir, data.work_orders, policy)
    return job.catch_up(data.register_stream(COST_LINES))


@query
def stream_order_cost_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join work orders to their cost lines dated up to 90 days later, flagging asset mismatches."""
    data = DataFolder(spark, data_dir)
    job = OrderCostMatch(
        spark, output_dir or create_temp_folder(spark, "order-cost-match")
    )
    events_df = job.interleave(
        data.register_stream(WORK_ORDERS), data.register_stream(COST_LINES)
    )
    return job.catch_up(events_df)


@query
def stream_repeat_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find repeat failures by sessionising each asset's unplanned orders with a 30-day gap."""
    job = RepeatFailures(
        spark, output_dir or create_temp_folder(spark, "repeat-failures")
    )
    return job.catch_up(DataFolder(spark, data_dir).register_stream(WORK_ORDERS))

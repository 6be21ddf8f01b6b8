"""Queries for maintenance activity and costs."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators import spend
from kerbstone.plans.catalog import query
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.sources.data_folder import DataFolder


@query
def reactive_share_alerts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return months where the reactive share of maintenance spend exceeds the alert threshold."""
    data = DataFolder(spark, data_dir)
    trend = spend.monthly_maintenance_trend(data.work_orders, data.cost_lines)
    return spend.reactive_share_alerts(trend, policy)


@query
def sustained_reactive_share(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each asset type's trailing twelve-month reactive share with the review thresholds."""
    data = DataFolder(spark, data_dir)
    return spend.sustained_reactive_share(
        data.work_orders, data.cost_lines, data.assets, policy
    )


@query
def preventive_coverage(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare last year's unplanned work for assets with and without prior-year planned work."""
    data = DataFolder(spark, data_dir)
    return spend.preventive_coverage(
        data.assets, data.work_orders, data.cost_lines, policy.last_full_year
    )


@query
def work_cost_variance(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare actual and standard work order costs by asset type and maintenance type."""
    data = DataFolder(spark, data_dir)
    return spend.work_cost_variance(
        data.work_orders, data.cost_lines, data.assets, policy
    )


@query
def work_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work order cost percentiles by asset type and maintenance type."""
    data = DataFolder(spark, data_dir)
    return spend.work_cost_percentiles(data.work_orders, data.cost_lines, data.assets)


@query
def serviced_assets_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct asset counts per maintenance type, by month and trailing year."""
    return spend.serviced_assets_estimate(DataFolder(spark, data_dir).work_orders)


@query
def fiscal_year_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot spend by cost type for each fiscal year, department and funding source."""
    data = DataFolder(spark, data_dir)
    return spend.fiscal_year_spend(data.cost_lines, data.assets)

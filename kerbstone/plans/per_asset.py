"""Intermediate per-asset queries used to build the reports."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators import base, condition, rollups
from kerbstone.plans.catalog import query
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.sources.data_folder import DataFolder


@query
def asset_lifecycle(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each asset's age and percentage of expected life consumed."""
    assets = DataFolder(spark, data_dir).assets
    return base.asset_lifecycle(
        assets.select("asset_id", "install_date", "expected_life_years"), policy
    )


@query
def latest_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all inspections from each asset's latest inspection date."""
    return condition.latest_condition(DataFolder(spark, data_dir).inspections)


@query
def work_order_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join work orders to their cost lines, keeping orders with no costs."""
    data = DataFolder(spark, data_dir)
    return rollups.work_order_costs(data.work_orders, data.cost_lines)


@query
def cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lifetime cost per asset, with subtotals for maintenance and each cost type."""
    return rollups.cost_rollup(DataFolder(spark, data_dir).cost_lines)


@query
def maintenance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work order counts and the latest work date per asset."""
    return rollups.maintenance_rollup(DataFolder(spark, data_dir).work_orders)


@query
def reactive_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unplanned work and its cost by the work order's asset ID."""
    data = DataFolder(spark, data_dir)
    return rollups.reactive_rollup(data.work_orders, data.cost_lines)


@query
def recent_reactive_rollup(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate recent unplanned cost per asset, as used in the renewal priority score."""
    data = DataFolder(spark, data_dir)
    return rollups.recent_reactive_rollup(data.work_orders, data.cost_lines, policy)


@query
def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total, maintenance, reactive and planned spend by the cost line's asset ID."""
    data = DataFolder(spark, data_dir)
    return rollups.spend_rollup(data.cost_lines, data.work_orders)

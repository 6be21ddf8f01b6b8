"""Queries for the analyst reports."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators import base, kpis, spend
from kerbstone.plans.catalog import query
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.sources.data_folder import DataFolder


@query
def analyst_asset_table(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each asset with its site, latest inspection, work and costs, worst condition first."""
    return base.analyst_asset_table(DataFolder(spark, data_dir).portfolio, policy)


@query
def portfolio_kpis(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the portfolio KPIs as a single row of numeric columns."""
    return kpis.portfolio_kpis(DataFolder(spark, data_dir).portfolio, policy)


@query
def asset_type_kpis(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return condition and spend per asset class, attributing spend to the cost line's asset."""
    return kpis.asset_type_kpis(DataFolder(spark, data_dir).portfolio, policy)


@query
def monthly_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and reactive maintenance spend per work month."""
    data = DataFolder(spark, data_dir)
    return spend.monthly_spend_trend(data.work_orders, data.cost_lines)


@query
def suburb_flood_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return condition, high-risk asset count and reactive spend per suburb and flood zone."""
    return kpis.suburb_flood_risk(DataFolder(spark, data_dir).portfolio)

"""Queries for the dashboard reports and their base table."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators import base, deterioration, kpis, renewal, spatial, spend
from kerbstone.plans.catalog import query
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.sources.data_folder import DataFolder


@query
def asset_base(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return all assets enriched with location, latest condition, age and spend."""
    return base.asset_base(DataFolder(spark, data_dir).portfolio, policy)


@query
def kpi_summary(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the nine headline KPIs, one per row, with values formatted as strings."""
    base_df = base.build_aggregated_asset_base(
        DataFolder(spark, data_dir).portfolio, policy
    )
    return kpis.kpi_summary(base_df, policy)


@query
def asset_type_summary(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate condition, backlog and spend by asset type."""
    base_df = base.build_aggregated_asset_base(
        DataFolder(spark, data_dir).portfolio, policy
    )
    return kpis.asset_type_summary(base_df, policy)


@query
def suburb_risk_summary(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate condition, flood exposure and spend by suburb."""
    base_df = base.build_aggregated_asset_base(
        DataFolder(spark, data_dir).portfolio, policy
    )
    return kpis.suburb_risk_summary(base_df, policy)


@query
def monthly_maintenance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work volume, spend and reactive share by month."""
    data = DataFolder(spark, data_dir)
    return spend.monthly_maintenance_trend(data.work_orders, data.cost_lines)


@query
def annual_condition_trend(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the mean score and poor or critical inspection count by year and asset type."""
    data = DataFolder(spark, data_dir)
    return deterioration.annual_condition_trend(data.inspections, data.assets, policy)


@query
def renewal_priority_register(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the top 25 renewals by priority score, each with a recommended action."""
    candidates = base.select_register_candidates(
        DataFolder(spark, data_dir).portfolio, policy
    )
    return renewal.renewal_priority_register(candidates, policy)


@query
def portfolio_drilldown(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Roll up key metrics at suburb, ward and portfolio level, overall and by asset type."""
    base_df = base.build_aggregated_asset_base(
        DataFolder(spark, data_dir).portfolio, policy
    )
    return kpis.portfolio_drilldown(base_df, policy)


@query
def condition_map_grid(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate condition and flood exposure into 0.01-degree grid cells."""
    data = DataFolder(spark, data_dir)
    return spatial.condition_map_grid(
        data.assets, data.locations, data.inspections, policy
    )

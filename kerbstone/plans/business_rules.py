"""Queries that derive labels and estimates from the policy's business rules."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators import rules
from kerbstone.plans.catalog import query
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.sources.data_folder import DataFolder


@query
def label_fiscal_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each cost line's fiscal year by date and flag mismatches with the recorded year."""
    lines = rules.label_fiscal_years(DataFolder(spark, data_dir).cost_lines)
    return lines.select(
        "cost_id", "cost_date", "recorded_fiscal_year", "fiscal_year", "differs"
    )


@query
def classify_condition(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Derive each inspection's state from its score and flag mismatches with the recorded state."""
    return rules.classify_condition(
        DataFolder(spark, data_dir).inspections, policy
    ).select(
        "inspection_id",
        "condition_score",
        "recorded_state",
        "condition_state",
        "differs",
    )


@query
def rate_inspection_risk(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Derive a risk rating per inspection and asset site."""
    data = DataFolder(spark, data_dir)
    return rules.rate_inspection_risk(
        data.inspections, data.assets, data.locations, policy
    ).select(
        "inspection_id", "location_id", "asset_id", "condition_score", "risk_rating"
    )


@query
def assign_criticality(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Derive each asset's criticality from its class and suburb, preserving the recorded value."""
    data = DataFolder(spark, data_dir)
    sites = rules.assign_criticality(data.assets, data.locations, data.suburbs, policy)
    return sites.select(
        "asset_id", "location_id", "recorded_criticality", "criticality"
    )


@query
def classify_flood_exposure(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Derive each site's flood zone from suburb and asset class, preserving the recorded value."""
    data = DataFolder(spark, data_dir)
    sites = rules.classify_flood_exposure(
        data.assets, data.locations, data.suburbs, policy
    )
    return sites.select(
        "asset_id", "location_id", "recorded_zone", "exposure", "flood_risk_zone"
    )


@query
def model_condition(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate each asset's condition score from age, class, flood zone and criticality."""
    data = DataFolder(spark, data_dir)
    sites = rules.model_condition(data.assets, data.locations, policy)
    return sites.select("asset_id", "location_id", "modelled_score")


@query
def maintenance_demand(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate each asset's three-year maintenance demand from its latest condition score."""
    data = DataFolder(spark, data_dir)
    return rules.maintenance_demand(data.assets, data.inspections, policy)


@query
def classify_work_orders(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Derive each work order's planned flag, contractor flag, cost type and funding source."""
    data = DataFolder(spark, data_dir)
    return rules.classify_work_orders(data.work_orders, data.assets, policy)


@query
def estimate_work_costs(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate each work order's cost at standard rates."""
    data = DataFolder(spark, data_dir)
    orders = rules.estimate_work_costs(data.work_orders, data.assets, policy)
    return orders.select("work_order_id", "asset_id", "estimated_cost_aud")

"""Renewal planning queries, from priority scoring to budgeted schedules."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators import base, budgets, kpis, renewal, spatial
from kerbstone.plans.catalog import query
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.sources.data_folder import DataFolder


@query
def priority_scores(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the renewal priority score for each asset."""
    base_df = base.asset_base(DataFolder(spark, data_dir).portfolio, policy)
    return renewal.priority_scores(base_df, policy).select(
        "asset_id",
        "suburb",
        "latest_condition_score",
        "capital_pipeline_aud",
        "priority_score",
    )


@query
def recommendations(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the recommended action for each asset."""
    base_df = base.asset_base(DataFolder(spark, data_dir).portfolio, policy)
    return renewal.recommendations(base_df, policy).select(
        "asset_id", "latest_condition_score", "reactive_cost_24m_aud", "recommendation"
    )


@query
def suburb_renewal_shortlist(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the 25 highest-priority assets in each suburb."""
    base_df = base.build_aggregated_asset_base(
        DataFolder(spark, data_dir).portfolio, policy
    )
    return renewal.suburb_renewal_shortlist(base_df, policy)


@query
def uninspected_asset_priorities(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate a provisional priority from modelled condition for assets never scored."""
    return renewal.uninspected_asset_priorities(
        DataFolder(spark, data_dir).portfolio, policy
    )


@query
def renewal_candidates(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return assets whose latest condition warrants renewal, with likelihood and estimated cost."""
    data = DataFolder(spark, data_dir)
    return renewal.renewal_candidates(data.assets, data.inspections, policy)


@query
def renewal_funding_gap(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each asset's expected renewal cost with its planned capital spend."""
    data = DataFolder(spark, data_dir)
    return renewal.renewal_funding_gap(
        data.assets, data.inspections, data.cost_lines, policy
    )


@query
def renewal_programs(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank asset types by backlog and planned capital, and assign each to one of two programs."""
    base_df = base.build_aggregated_asset_base(
        DataFolder(spark, data_dir).portfolio, policy
    )
    return renewal.renewal_programs(kpis.asset_type_summary(base_df, policy), policy)


@query
def end_of_life_profile(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Sum the replacement value of assets reaching the end of their expected life each year."""
    return renewal.end_of_life_profile(DataFolder(spark, data_dir).assets, policy)


@query
def renewal_work_packages(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Cluster nearby assets in poor condition into renewal work packages."""
    data = DataFolder(spark, data_dir)
    return spatial.renewal_work_packages(
        data.assets, data.locations, data.inspections, policy
    )


@query
def renewal_budget_schedule(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Schedule renewal candidates over ten years in priority order, within a budget."""
    base_df = base.build_aggregated_asset_base(
        DataFolder(spark, data_dir).portfolio, policy
    )
    return renewal.renewal_budget_schedule(base_df, policy)


@query
def funded_renewal_schedule(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Schedule renewal candidates over ten years, within the allocated capital budgets."""
    data = DataFolder(spark, data_dir)
    budgets_df = budgets.get_upcoming_budgets(data.capital_budgets, 10, policy)
    base_df = base.build_aggregated_asset_base(data.portfolio, policy)
    return renewal.funded_renewal_schedule(base_df, budgets_df, policy)


@query
def capital_budget_outlook(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each year's capital budget, spend, plans, renewals due and remaining backlog."""
    data = DataFolder(spark, data_dir)
    return budgets.capital_budget_outlook(
        data.capital_budgets, data.cost_lines, data.assets, policy
    )


@query
def uneconomic_repairs(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return assets whose annual repair cost exceeds their annualised renewal cost."""
    data = DataFolder(spark, data_dir)
    return renewal.uneconomic_repairs(
        data.assets, data.work_orders, data.cost_lines, policy
    )


@query
def flood_resilience_review(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarise the value, backlog and overdue inspections of flood-exposed assets by suburb."""
    return spatial.flood_resilience_review(
        DataFolder(spark, data_dir).portfolio, policy
    )

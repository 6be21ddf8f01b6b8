"""Queries that track asset condition over time."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators import condition, deterioration
from kerbstone.plans.catalog import query
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.sources.data_folder import DataFolder


@query
def condition_change(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the change in mean score per asset type between the first and last trend years."""
    data = DataFolder(spark, data_dir)
    return deterioration.condition_change(
        data.inspections, data.assets, *policy.trend_years
    )


@query
def quarter_end_backlog(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return condition and backlog per asset type at each quarter end in the trend years."""
    data = DataFolder(spark, data_dir)
    return deterioration.quarter_end_backlog(
        data.inspections, data.assets, *policy.trend_years, policy
    )


@query
def deterioration_rates(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the annual rate of change in each asset's condition score."""
    data = DataFolder(spark, data_dir)
    return deterioration.deterioration_rates(data.inspections, data.assets, policy)


@query
def condition_transitions(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return annual transition probabilities between condition states for each asset type."""
    data = DataFolder(spark, data_dir)
    return deterioration.condition_transitions(data.inspections, data.assets, policy)


@query
def condition_projection(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Project each asset type's condition state distribution over the next twenty years."""
    data = DataFolder(spark, data_dir)
    return deterioration.condition_projection(data.inspections, data.assets, policy)


@query
def work_order_condition_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset's nearest condition scores before and after each work order."""
    data = DataFolder(spark, data_dir)
    return deterioration.work_order_condition_effect(data.work_orders, data.inspections)


@query
def overdue_inspections(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return assets that are overdue for inspection."""
    data = DataFolder(spark, data_dir)
    return condition.overdue_inspections(
        data.assets, data.locations, data.inspections, policy
    )

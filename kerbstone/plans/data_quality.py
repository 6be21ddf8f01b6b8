"""Data quality checks for register errors that distort the reports."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators import audits
from kerbstone.plans.catalog import query
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.sources.data_folder import DataFolder


@query
def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with an unmatched asset or work order foreign key."""
    return audits.orphan_references(DataFolder(spark, data_dir).portfolio)


@query
def double_counted_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets duplicated by join fan-out in the dashboard, with the overstated amounts."""
    return audits.double_counted_assets(DataFolder(spark, data_dir).portfolio)


@query
def reactive_spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets whose reactive spend differs between the dashboard and analyst reports."""
    data = DataFolder(spark, data_dir)
    return audits.reactive_spend_reconciliation(data.work_orders, data.cost_lines)


@query
def duplicate_cost_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected duplicate cost lines posted under a different ID."""
    return audits.duplicate_cost_postings(DataFolder(spark, data_dir).cost_lines)


@query
def register_value_faults(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count blank and suspect values in each validated register column."""
    return audits.register_value_faults(DataFolder(spark, data_dir).portfolio, policy)

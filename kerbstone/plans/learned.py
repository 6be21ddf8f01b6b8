"""Model-based queries. The first four hold out last year and return its actuals for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.models import (
    condition_score,
    reactive_risk,
    remaining_life,
    renewal_timing,
    spend_forecast,
    work_order_cost,
)
from kerbstone.models.inspector_bias import fit_inspector_bias
from kerbstone.plans.catalog import query
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.sources.data_folder import DataFolder


@query
def learn_condition_score(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Predict condition scores from register features for all assets, even uninspected ones."""
    data = DataFolder(spark, data_dir)
    return condition_score.learn_condition_score(
        data.assets, data.locations, data.inspections, policy
    )


@query
def learn_reactive_risk(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Predict each asset's probability of needing unplanned work within a year."""
    return reactive_risk.learn_reactive_risk(
        DataFolder(spark, data_dir).portfolio, policy
    )


@query
def learn_work_order_cost(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Predict the cost of each recent work order, including those with no recorded cost."""
    data = DataFolder(spark, data_dir)
    return work_order_cost.predict_work_order_cost(
        data.work_orders, data.cost_lines, data.assets, policy
    )


@query
def forecast_monthly_spend(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Forecast monthly maintenance spend per suburb over a one-year horizon."""
    data = DataFolder(spark, data_dir)
    return spend_forecast.forecast_monthly_spend(
        data.work_orders,
        data.cost_lines,
        data.locations,
        data.suburbs,
        policy.last_full_year,
    )


@query
def learn_remaining_life(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Predict the years remaining until each asset reaches poor condition."""
    return remaining_life.learn_remaining_life(
        DataFolder(spark, data_dir).portfolio, policy
    )


@query
def optimise_renewal_timing(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build a ten-year maintain-or-renew schedule per asset, minimising cost within a budget."""
    portfolio = DataFolder(spark, data_dir).portfolio
    life_estimates = remaining_life.learn_remaining_life(portfolio, policy)
    outlook = renewal_timing.build_renewal_outlook(
        portfolio.assets, life_estimates, portfolio.cost_lines, policy
    )
    return renewal_timing.optimise_renewal_timing(outlook, policy)


@query
def inspector_bias(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate each inspector's scoring bias, controlling for asset and inspection date."""
    data = DataFolder(spark, data_dir)
    return fit_inspector_bias(data.inspections, data.assets, policy)

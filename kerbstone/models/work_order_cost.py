"""Predict work order costs from historical actuals instead of the policy's standard rates."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.credibility import clean_labour_hours
from kerbstone.functions.exact import round_estimate
from kerbstone.models.linear import Features, fit_robust, quantise
from kerbstone.operators.rollups import with_asset_columns, with_order_totals
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.toolkit.workspace import materialised

_CATEGORICAL_COLUMNS = ("maintenance_type", "asset_type", "contractor_used")
_TYPICAL_LABOR_HOURS = 8
_SMALL_COST_AUD = 100
_TYPICAL_RELATIVE_ERROR = 0.3


def predict_work_order_cost(
    work_orders: DataFrame,
    cost_lines: DataFrame,
    assets: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return predicted and actual costs for orders dated since the start of the last full year.

    The model is trained on all earlier orders with a known cost. The target uses an inverse
    hyperbolic sine transform, which behaves like a logarithm but is defined for zero costs and
    credits. Effects are therefore multiplicative, and the robust loss yields a typical cost that is
    insensitive to outlier invoices.
    """
    actual_cost = F.col("actual_cost_aud")
    in_training_period = F.col("work_date") < date(policy.last_full_year, 1, 1)
    dated_orders = work_orders.filter(F.col("work_date").isNotNull())
    orders = materialised(
        with_order_totals(
            with_asset_columns(dated_orders, assets, "asset_type"), cost_lines
        ).select(
            "work_order_id",
            "work_date",
            "labor_hours",
            *_CATEGORICAL_COLUMNS,
            actual_cost,
        )
    )
    model = fit_robust(
        orders.filter(in_training_period & actual_cost.isNotNull()),
        _build_features(policy),
        F.asinh(actual_cost / _SMALL_COST_AUD),
        fallback=math.asinh(policy.work.materials / _SMALL_COST_AUD),
        usual_error=_TYPICAL_RELATIVE_ERROR,
    )
    cost = F.greatest(F.sinh("level") * _SMALL_COST_AUD, F.lit(0.0))
    predicted_cost = round_estimate(cost, 2).alias("predicted_cost_aud")
    scored_orders = model.score(orders.filter(~in_training_period), "level")
    return scored_orders.select("work_order_id", predicted_cost, actual_cost)


def _build_features(policy: Policy) -> Features:
    """Build features, quantising log hours and binning dates by year so orders share examples."""
    log_hours = quantise(F.log(clean_labour_hours() / _TYPICAL_LABOR_HOURS), 0.05)
    maintenance_types = (*policy.work.planned_types, *policy.work.unplanned_types)
    has_valid_date = F.col("work_date") >= policy.plausible_since
    year_offset = F.least(F.year("work_date") - policy.as_of.year, F.lit(1))
    return Features(
        numbers={
            "size": log_hours,
            "size_squared": log_hours * log_hours,
            "size_unknown": log_hours.isNull(),
            **{
                f"size_of_kind_{index}": F.when(
                    F.col("maintenance_type") == maintenance_type, log_hours
                )
                for index, maintenance_type in enumerate(maintenance_types)
            },
            "years_of_inflation": F.when(has_valid_date, year_offset),
            "date_unknown": ~has_valid_date,
        },
        labels=_CATEGORICAL_COLUMNS,
    )

"""Forecast one year of monthly maintenance spend per suburb.

Suburb-level series are too noisy to estimate seasonality or trend, so both are estimated for the
whole portfolio and allocated by each suburb's share of historical spend (a top-down forecast). The
full history is used, exponentially weighted with a four-year half-life.
"""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions.exact import MONEY_TOTAL, zero_if_null, total
from kerbstone.functions.periods import month_label, month_number, month_number_of
from kerbstone.operators.rollups import aggregate_order_totals
from kerbstone.toolkit.frames import prepend_key_hash
from kerbstone.toolkit.skew import join_parent
from kerbstone.toolkit.workspace import materialised

_HALF_LIFE_MONTHS = 48
_OUTLIER_PEAK_MULTIPLIER = 3
_SPARSE_SHARE_THRESHOLD = 0.5
_OTHER_MONTH_WEIGHT = 1e-3
_GROWTH_LIMITS = (0.5, 2.0)
_MAX_TREND_YEARS = 10


def forecast_monthly_spend(
    work_orders: DataFrame,
    cost_lines: DataFrame,
    locations: DataFrame,
    suburbs: DataFrame,
    year: int,
) -> DataFrame:
    """Return forecast and actual spend for each listed suburb and month of ``year``.

    The forecast is fitted on earlier work orders. Each order is attributed to the suburb of its
    asset's site with the lowest ``location_id``. Historical monthly spend is capped at a multiple
    of the suburb's 90th percentile to limit the effect of outliers.
    """
    start_month = month_number_of(year, 1)
    month = F.col("month")
    in_scope = F.col("work_date") <= date(year, 12, 31)
    spend = materialised(
        _aggregate_spend_by_suburb(
            work_orders.filter(in_scope), cost_lines, locations
        ).join(suburbs, "suburb", "semi")
    )
    p90_spend = F.percentile("spend", 0.9).over(Window.partitionBy("suburb"))
    history = spend.filter(month < start_month).withColumn(
        "spend",
        F.least(
            F.col("spend"), (p90_spend * _OUTLIER_PEAK_MULTIPLIER).cast(MONEY_TOTAL)
        ),
    )
    monthly_totals = dict(
        history.groupBy(month).agg(F.sum("spend").cast("double")).collect()
    )
    last_month = max(monthly_totals, default=start_month)
    weighted_total = sum(
        amount * _recency(last_month - past_month)
        for past_month, amount in monthly_totals.items()
    )
    forecast_ratios = [
        amount / weighted_total if weighted_total > 0 else 0.0
        for amount in seasonal_forecast(
            monthly_totals, range(start_month, start_month + 12)
        )
    ]

    forecast = (
        F.greatest("past_spend", F.lit(0)) * F.lit(forecast_ratios)[month - start_month]
    )
    weighted_spend = F.col("spend") * _recency(last_month - month)
    suburb_totals = history.groupBy("suburb").agg(
        F.sum(weighted_spend).alias("past_spend")
    )
    return (
        suburbs.join(suburb_totals, "suburb", "left")
        .withColumn(
            "month", F.explode(F.sequence(F.lit(start_month), F.lit(start_month + 11)))
        )
        .join(spend, ["suburb", "month"], "left")
        .select(
            "suburb",
            month_label(month).alias("work_month"),
            F.round(forecast, 2).alias("forecast_aud"),
            zero_if_null("spend").alias("actual_aud"),
        )
    )


def _aggregate_spend_by_suburb(
    work_orders: DataFrame, cost_lines: DataFrame, locations: DataFrame
) -> DataFrame:
    first_suburb = F.min_by("suburb", "location_id").alias("suburb")
    asset_suburbs = locations.groupBy(*prepend_key_hash("asset_id")).agg(first_suburb)
    return (
        join_parent(
            work_orders, asset_suburbs, "asset_id", row_id="work_order_id", how="inner"
        )
        .join(aggregate_order_totals(cost_lines), "work_order_id")
        .groupBy("suburb", month_number("work_date").alias("month"))
        .agg(total("actual_cost_aud").alias("spend"))
    )


def seasonal_forecast(totals: Mapping[int, float], months: range) -> list[float]:
    """Forecast the given months from historical totals keyed by month number.

    Growth is the weighted median year-over-year ratio. Each forecast is the weighted median of the
    growth-adjusted totals for that calendar month. Medians prevent one-off events such as storms
    from being treated as seasonality. Older months are down-weighted, as are sparse months that
    contain only a few misdated orders.
    """
    # Exclude months without positive net spend, as their weight would be zero.
    past_months = np.array(
        sorted(month for month, amount in totals.items() if amount > 0)
    )
    if not len(past_months):
        return [0.0] * len(months)
    amounts = np.array([totals[month] for month in past_months])
    completeness = np.minimum(
        amounts / (np.median(amounts[-12:]) * _SPARSE_SHARE_THRESHOLD), 1
    )
    weights = _recency(past_months[-1] - past_months) * completeness**2

    _, current_idx, prior_idx = np.intersect1d(
        past_months, past_months + 12, return_indices=True
    )
    pair_weights = np.minimum(weights[current_idx], weights[prior_idx])
    yoy_ratio = (
        _weighted_median(amounts[current_idx] / amounts[prior_idx], pair_weights)
        if len(pair_weights)
        else 1.0
    )
    growth = np.clip(yoy_ratio, *_GROWTH_LIMITS)

    def forecast_month(month: int) -> float:
        projected = amounts * growth ** np.minimum(
            (month - past_months) / 12, _MAX_TREND_YEARS
        )
        return _weighted_median(
            projected,
            weights * np.where((month - past_months) % 12, _OTHER_MONTH_WEIGHT, 1),
        )

    return [forecast_month(month) for month in months]


def _recency(months_ago: Column | np.ndarray | int) -> Column | np.ndarray | float:
    return 0.5 ** (months_ago / _HALF_LIFE_MONTHS)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    return float(
        values[order][np.searchsorted(weights[order].cumsum(), weights.sum() / 2)]
    )

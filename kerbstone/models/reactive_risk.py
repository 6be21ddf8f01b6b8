"""Predict each asset's probability of needing unplanned work within a year."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.credibility import valid_age_years, valid_life_years
from kerbstone.functions.exact import (
    clamp,
    zero_if_null,
    round_estimate,
    unrounded_mean,
)
from kerbstone.functions.labels import is_reactive_work, is_true
from kerbstone.models import asset_facts
from kerbstone.models.linear import Features, fit_logistic, quantise
from kerbstone.operators.condition import filter_valid_inspections
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.portfolio import Portfolio
from kerbstone.toolkit.workspace import materialised


def learn_reactive_risk(
    portfolio: Portfolio, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each asset's predicted ``probability`` of unplanned work last year.

    ``had_unplanned`` holds the actual outcome. The model is trained on the year before last and
    applied to last year, using features as of the start of each year. To avoid data leakage,
    records that are undated or dated from the start of last year onwards do not affect predictions.
    """
    first_year, last_year = policy.trend_years
    years = range(min(first_year, last_year - 2), last_year + 1)
    histories = materialised(_build_asset_histories(portfolio, years, policy))
    examples = _build_last_year_snapshot(histories, years[:-1])
    model = fit_logistic(
        examples, _build_features(), F.col("had_unplanned"), fallback=0.0
    )
    probability = round_estimate(1 / (1 + F.exp(-F.col("log_odds"))), 6)
    return model.score(_build_last_year_snapshot(histories, years), "log_odds").select(
        "asset_id", probability.alias("probability"), "had_unplanned"
    )


def _build_asset_histories(
    portfolio: Portfolio, years: range, policy: Policy
) -> DataFrame:
    """Aggregate work order and inspection history per asset.

    Work orders are counted for each of ``years`` and for all earlier years combined. Mean scores
    are computed as of the start of each of the last two years.
    """
    work_filters = {
        "unplanned": is_reactive_work(),
        "other": ~is_true(is_reactive_work()),
    }
    period_filters = {year: F.year("work_date") == year for year in years}
    period_filters["older"] = F.year("work_date") < years[0]
    work_counts = portfolio.work_orders.groupBy("asset_id").agg(
        *[
            F.count_if(is_work_type & in_period).alias(f"{work_type}_{period}")
            for work_type, is_work_type in work_filters.items()
            for period, in_period in period_filters.items()
        ]
    )
    score = F.col("condition_score")
    inspection_year = F.year("inspection_date")
    score_aggs = [
        unrounded_mean(F.when(inspection_year < cutoff, score)).alias(f"score_{cutoff}")
        for cutoff in years[-2:]
    ]
    scores = (
        filter_valid_inspections(portfolio.inspections, policy)
        .groupBy("asset_id")
        .agg(*score_aggs)
    )
    return (
        asset_facts.from_registers(portfolio.assets, portfolio.locations)
        .join(work_counts, "asset_id", "left")
        .join(scores, "asset_id", "left")
    )


def _build_last_year_snapshot(histories: DataFrame, years: range) -> DataFrame:
    """Add feature inputs as of the start of the final year in ``years``, and that year's outcome."""
    *prior_years, target_year = years
    return histories.withColumns(
        {
            "opening_day": F.lit(date(target_year, 1, 1)),
            "past_score": F.col(f"score_{target_year}"),
            "past_unplanned": sum(F.col(f"unplanned_{year}") for year in prior_years)
            / len(prior_years),
            "past_other": sum(F.col(f"other_{year}") for year in prior_years)
            / len(prior_years),
            "had_unplanned": zero_if_null(f"unplanned_{target_year}") > 0,
        }
    )


def _build_features() -> Features:
    score = F.col("past_score")
    life_ratio = valid_age_years(F.col("opening_day")) / valid_life_years()
    return Features(
        numbers={
            "unplanned_work": quantise(F.log1p("past_unplanned"), 0.1),
            "other_work": quantise(F.log1p("past_other"), 0.1),
            "older_unplanned_work": quantise(F.log1p("unplanned_older"), 0.5),
            "older_other_work": quantise(F.log1p("other_older"), 0.5),
            "score": quantise(score - 3, 0.25),
            "score_unknown": score.isNull(),
            "life_used": quantise(clamp(life_ratio, 0, 1.5) - 0.5, 0.25),
        },
        labels=("asset_type", "flood_level"),
    )

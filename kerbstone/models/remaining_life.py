"""Estimate the years remaining until each asset reaches poor condition.

A single asset's inspections are too few and noisy to be reliable. Its current score and annual
deterioration rate are therefore precision-weighted averages of its own history and predictions
from similar assets (empirical Bayes). Uninspected assets use the model predictions alone.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.credibility import valid_life_years
from kerbstone.functions.exact import (
    clamp,
    zero_if_null,
    round_estimate,
    unrounded_mean,
)
from kerbstone.functions.labels import is_planned_work, is_reactive_work, is_true
from kerbstone.functions.periods import DAYS_PER_YEAR, mean_date, years_between
from kerbstone.functions.scoring import BEST_SCORE, WORST_SCORE
from kerbstone.models import asset_facts
from kerbstone.models.condition_score import fit_condition, predict_condition
from kerbstone.models.linear import Features, fit_linear, quantise
from kerbstone.operators.condition import filter_valid_inspections
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.portfolio import Portfolio
from kerbstone.toolkit.workspace import materialised

_MIN_DETERIORATION_PER_YEAR = 0.01
_MIN_SHARE_OF_LEARNED_RATE = 0.5
_MIN_VARIANCE = 1e-6
# Scores cannot fall below 1, so assets near that floor would appear to have stopped deteriorating.
_MIN_TRAINING_SCORE = 1.5


@dataclass(frozen=True)
class _VarianceComponents:
    """Inspection noise variance, and prior variances of the true score and deterioration rate."""

    inspection: float
    score: float
    loss: float


def learn_remaining_life(
    portfolio: Portfolio, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate each asset's score, annual deterioration and remaining life on the reporting date.

    ``remaining_years`` is 0 for assets already in poor condition. ``poor_by`` is the reporting date
    plus the remaining life.
    """
    assets = materialised(_build_asset_histories(portfolio, policy))
    condition_model = fit_condition(assets)
    wear_model = fit_linear(
        assets.filter(
            (F.col("time_spread") > 0) & (F.col("mean_score") >= _MIN_TRAINING_SCORE)
        ),
        _build_wear_features(),
        F.col("own_loss"),
        fallback=float(policy.curve.loss_over_life) / asset_facts.TYPICAL_LIFE_YEARS,
        weight=F.col("time_spread"),
    )
    predictions = wear_model.score(
        condition_model.score(assets, "learned_score"), "learned_loss"
    ).withColumn("years_since", years_between("scored_on", F.lit(policy.as_of)))
    return _compute_life_estimates(
        materialised(predict_condition(condition_model, predictions, policy.as_of)),
        policy,
    )


def _compute_life_estimates(assets: DataFrame, policy: Policy) -> DataFrame:
    """Blend observed and predicted values, then extrapolate the current score and remaining life."""
    variances = _estimate_variances(assets)
    count = zero_if_null("inspection_count")
    deterioration_rate = _shrinkage_estimate(
        "own_loss", F.col("time_spread"), "learned_loss", variances.loss, variances
    )
    min_rate = F.col("learned_loss") * _MIN_SHARE_OF_LEARNED_RATE
    baseline_score = _shrinkage_estimate(
        "mean_score", count, "learned_score", variances.score, variances
    )
    current_score = F.coalesce(
        baseline_score - F.col("loss") * F.col("years_since"), "predicted_score"
    )
    remaining_years = (F.col("score") - float(policy.poor_below_score)) / F.col("loss")
    remaining_days = (F.col("years") * DAYS_PER_YEAR).cast("int")
    return (
        assets.withColumn(
            "loss",
            F.greatest(
                deterioration_rate, min_rate, F.lit(_MIN_DETERIORATION_PER_YEAR)
            ),
        )
        .withColumn("score", current_score)
        .withColumn("score", clamp(F.col("score"), WORST_SCORE, BEST_SCORE))
        .withColumn("years", F.greatest(remaining_years, F.lit(0.0)))
        .select(
            "asset_id",
            "asset_type",
            count.alias("inspection_count"),
            round_estimate("score", 3).alias("estimated_score"),
            round_estimate("loss", 4).alias("score_loss_per_year"),
            round_estimate("years", 2).alias("remaining_years"),
            F.date_add(F.lit(policy.as_of), remaining_days).alias("poor_by"),
        )
    )


def _build_asset_histories(portfolio: Portfolio, policy: Policy) -> DataFrame:
    """Return one row per asset with its linear score trend and repair counts.

    A minor renewal causes a one-off score increase that would look like slow deterioration, so the
    trend columns are set to null for assets that had one.
    """
    score = F.col("condition_score")
    year_offset = years_between(F.lit(policy.as_of), "inspection_date")
    slope = F.regr_slope(score, year_offset)
    trends = (
        filter_valid_inspections(portfolio.inspections, policy)
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("inspection_count"),
            unrounded_mean(score).alias("mean_score"),
            mean_date("inspection_date").alias("scored_on"),
            (-slope).alias("own_loss"),
            F.regr_sxx(score, year_offset).alias("time_spread"),
            (
                F.regr_syy(score, year_offset) - slope * F.regr_sxy(score, year_offset)
            ).alias("misfit"),
        )
    )
    is_past = F.col("work_date").between(policy.plausible_since, policy.as_of)
    repairs = portfolio.work_orders.groupBy("asset_id").agg(
        F.count_if(is_past & is_reactive_work()).alias("unplanned"),
        F.count_if(is_past & is_planned_work()).alias("planned"),
        F.bool_or(is_past & (F.col("maintenance_type") == "Minor Renewal")).alias(
            "lifted"
        ),
    )
    trend_columns = ("own_loss", "time_spread", "misfit")
    return (
        asset_facts.from_registers(portfolio.assets, portfolio.locations)
        .join(trends, "asset_id", "left")
        .join(repairs, "asset_id", "left")
        .withColumns(
            {
                name: F.when(~is_true(F.col("lifted")), F.col(name))
                for name in trend_columns
            }
        )
    )


def _build_wear_features() -> Features:
    return Features(
        numbers={
            "ageing_speed": asset_facts.TYPICAL_LIFE_YEARS / valid_life_years() - 1,
            "unplanned_work": quantise(F.log1p("unplanned"), 1),
            "planned_work": quantise(F.log1p("planned"), 1),
        },
        labels=("asset_type", "flood_level"),
    )


def _estimate_variances(assets: DataFrame) -> _VarianceComponents:
    """Estimate variance components by the method of moments: residual variance minus noise."""
    count = F.col("inspection_count")
    time_spread = F.col("time_spread")
    has_trend = time_spread > 0
    noise_variance = zero_if_null(
        F.try_divide(F.sum("misfit"), F.sum(F.when(has_trend, count - 2)))
    )
    score_mse = F.avg((F.col("mean_score") - F.col("learned_score")) ** 2)
    weighted_rate_sse = F.sum(
        time_spread * (F.col("own_loss") - F.col("learned_loss")) ** 2
    )
    estimates = assets.agg(
        noise_variance,
        score_mse - noise_variance * F.avg(1 / count),
        F.try_divide(
            weighted_rate_sse - noise_variance * F.count_if(has_trend),
            F.sum(time_spread),
        ),
    ).first()
    return _VarianceComponents(
        *(max(variance or 0.0, _MIN_VARIANCE) for variance in estimates)
    )


def _shrinkage_estimate(
    observed_column: str,
    observation_weight: Column,
    prior_column: str,
    prior_variance: float,
    variances: _VarianceComponents,
) -> Column:
    """Return the precision-weighted mean of observed and prior values, or the prior if unobserved."""
    reliability = observation_weight / (
        observation_weight + variances.inspection / prior_variance
    )
    return F.col(prior_column) + zero_if_null(
        reliability * (F.col(observed_column) - F.col(prior_column))
    )

"""Predict condition scores from register attributes instead of the policy's fixed penalties."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.credibility import (
    valid_age_years,
    valid_date,
    valid_life_years,
)
from kerbstone.functions.exact import clamp, round_estimate, unrounded_mean
from kerbstone.functions.periods import mean_date
from kerbstone.functions.scoring import BEST_SCORE, WORST_SCORE, is_valid_score
from kerbstone.models import asset_facts
from kerbstone.models.linear import Features, LinearModel, fit_linear, quantise
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.toolkit.workspace import materialised

_WORN_OUT_LIFE_RATIO = 1.4


def _build_features() -> Features:
    """Build features as of the ``scored_on`` date. Deterioration slows beyond the expected life."""
    age = valid_age_years(F.col("scored_on"))
    expected_life = valid_life_years()
    life_ratio = age / F.coalesce(expected_life, F.lit(asset_facts.TYPICAL_LIFE_YEARS))
    life_ratio = quantise(clamp(life_ratio, 0, _WORN_OUT_LIFE_RATIO), 0.01)
    known_life_ratio = F.when(expected_life.isNotNull(), life_ratio)
    return Features(
        numbers={
            "life_used": known_life_ratio,
            "life_used_past_half": F.greatest(known_life_ratio - 0.5, F.lit(0)),
            "life_used_past_full": F.greatest(known_life_ratio - 1, F.lit(0)),
            "usual_life_used": F.when(expected_life.isNull(), life_ratio),
            "life_unknown": expected_life.isNull() & age.isNotNull(),
            "age_unknown": age.isNull(),
        },
        labels=asset_facts.ASSET_LABELS,
    )


def fit_condition(assets: DataFrame) -> LinearModel:
    """Fit the condition model on assets with a non-null ``mean_score``.

    ``assets`` must also have ``flood_level`` and ``scored_on``, the mean inspection date.
    """
    inspected = assets.filter(F.col("mean_score").isNotNull())
    midpoint_score = (WORST_SCORE + BEST_SCORE) / 2
    return fit_linear(
        inspected, _build_features(), F.col("mean_score"), fallback=midpoint_score
    )


def predict_condition(model: LinearModel, assets: DataFrame, as_of: date) -> DataFrame:
    """Add each asset's ``predicted_score`` as of the given date."""
    scored = model.score(
        assets.withColumn("scored_on", F.lit(as_of)), "predicted_score"
    )
    clamped_score = clamp(F.col("predicted_score"), WORST_SCORE, BEST_SCORE)
    return scored.withColumn("predicted_score", clamped_score).drop("scored_on")


def learn_condition_score(
    assets: DataFrame,
    locations: DataFrame,
    inspections: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each asset's predicted score on the reporting date and its mean score for last year.

    Last year's inspections are held out, so ``actual_score`` can be used for evaluation. Earlier
    scores are used only as training targets, so predictions apply equally to uninspected assets.
    Each asset is one training example regardless of its inspection count. An inspection with a
    placeholder date contributes to the mean score but not to the mean date.
    """
    inspection_date = F.col("inspection_date")
    score = F.col("condition_score")
    is_held_out = F.year(inspection_date) == policy.last_full_year
    history = (
        inspections.filter(is_valid_score(score))
        .filter(inspection_date <= date(policy.last_full_year, 12, 31))
        .groupBy("asset_id")
        .agg(
            unrounded_mean(F.when(~is_held_out, score)).alias("mean_score"),
            mean_date(F.when(~is_held_out, valid_date("inspection_date"))).alias(
                "scored_on"
            ),
            unrounded_mean(F.when(is_held_out, score)).alias("actual_score"),
        )
    )
    model_inputs = materialised(
        asset_facts.from_registers(assets, locations).join(history, "asset_id", "left")
    )
    return predict_condition(
        fit_condition(model_inputs), model_inputs, policy.as_of
    ).select(
        "asset_id",
        round_estimate("predicted_score", 4).alias("predicted_score"),
        "actual_score",
    )

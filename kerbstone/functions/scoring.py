"""Policy-driven scoring and cost formulas. Register columns are referenced by their schema names."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbstone.functions.exact import ColumnOrName, as_column, clamp, rounded_ratio
from kerbstone.functions.labels import band, lookup
from kerbstone.functions.periods import DAYS_PER_YEAR
from kerbstone.policy import Policy
from kerbstone.schemas import SCORE

WORST_SCORE = 1
BEST_SCORE = 5
WORST_STATE = "Critical"

# Recommended actions, from most to least urgent.
RENEW_NOW = "Immediate renewal or major intervention"
RENEW_NEXT = "Prioritise in next capital works program"
REVIEW_STRATEGY = "Review maintenance strategy and scope renewal"
MONITOR = "Monitor through annual inspection cycle"


def is_poor(score: ColumnOrName, policy: Policy) -> Column:
    return as_column(score) < policy.poor_below_score


def is_valid_score(score: ColumnOrName) -> Column:
    """Check whether a score is in range, which excludes placeholders such as 0.0 and 9.9."""
    return as_column(score).between(WORST_SCORE, BEST_SCORE)


def _age_days(policy: Policy) -> Column:
    return F.datediff(F.lit(policy.as_of), "install_date")


def lifecycle(policy: Policy) -> dict[str, Column]:
    """Return ``age_years`` and ``life_consumed_pct``, uncapped and rounded to 1 decimal place.

    Each uses a single division of exactly representable numbers, so floating-point error does not
    affect the rounded result.
    """
    age_days = _age_days(policy)
    life_days = F.col("expected_life_years") * DAYS_PER_YEAR
    return {
        "age_years": (age_days / DAYS_PER_YEAR).cast("decimal(12,1)"),
        "life_consumed_pct": F.try_divide(age_days * 100.0, life_days).cast(
            "decimal(12,1)"
        ),
    }


def flood_points(policy: Policy) -> Column:
    """Return the flood zone's contribution to the renewal priority score."""
    return lookup(
        "flood_risk_zone", policy.priority.flood_zone, policy.priority.other_flood_zone
    )


def priority_score(score: ColumnOrName, policy: Policy) -> Column:
    """Compute the renewal priority score, rounded to 2 decimal places.

    Returns null if a numeric input is null or the replacement value is 0.
    """
    weights = policy.priority
    life_pct = F.col("life_consumed_pct")
    asset_value = F.col("replacement_value_aud")
    points = (
        (BEST_SCORE - as_column(score)) * weights.per_condition_point
        + lookup("criticality", weights.criticality, weights.other_criticality)
        + flood_points(policy)
        + F.when(life_pct > 100, weights.past_expected_life).otherwise(
            life_pct * weights.per_life_percent
        )
    )
    weighted_reactive_cost = F.col("reactive_cost_24m_aud") * weights.reactive_burden
    return rounded_ratio(points * asset_value + weighted_reactive_cost, asset_value)


def recommendation(score: ColumnOrName, policy: Policy) -> Column:
    """Return the most urgent applicable action, using only reactive cost if the score is null."""
    rules = policy.renewal
    return (
        F.when(as_column(score) < rules.immediate_below_score, RENEW_NOW)
        .when(is_poor(score, policy), RENEW_NEXT)
        .when(
            F.col("reactive_cost_24m_aud") > rules.review_above_reactive_cost,
            REVIEW_STRATEGY,
        )
        .otherwise(MONITOR)
    )


def condition_states(policy: Policy) -> list[str]:
    """List all labels that :func:`condition_state` can return."""
    return [*policy.state_floors, WORST_STATE]


def condition_state(score: ColumnOrName, policy: Policy) -> Column:
    return band(score, policy.state_floors, WORST_STATE)


def risk_rating(score: ColumnOrName, policy: Policy) -> Column:
    """Return an inspection's risk rating, or null for an unmapped criticality or flood zone.

    The risk index is summed left to right in binary floating point to match historical ratings.
    A score of 3.2 without boosts therefore falls just below the ``Moderate`` threshold.
    """
    rules = policy.risk
    risk_index = (
        (BEST_SCORE - as_column(score).cast("double"))
        + lookup("criticality", rules.criticality_boost).cast("double")
        + lookup("flood_risk_zone", rules.flood_boost).cast("double")
    )
    return band(risk_index, rules.rating_floors, "Low")


def modelled_score(policy: Policy) -> Column:
    """Estimate condition from age, type, flood zone and criticality; null if any is unknown."""
    curve = policy.curve
    initial_score = (
        F.lit(curve.new_score)
        - lookup("asset_type", curve.type_penalty)
        - lookup("flood_risk_zone", curve.flood_penalty)
        - lookup("criticality", curve.criticality_penalty)
    )
    life_days = F.col("expected_life_years") * Decimal(DAYS_PER_YEAR)
    numerator = initial_score * life_days - _age_days(policy) * curve.loss_over_life
    return clamp(
        rounded_ratio(numerator, life_days, places=1), WORST_SCORE, BEST_SCORE
    ).cast(SCORE)


def standard_cost(policy: Policy) -> Column:
    """Compute a work order's cost at standard rates.

    Returns null if labour hours are null or the maintenance type is unmapped.
    """
    rules = policy.work
    rate = lookup("contractor_used", {"No": rules.in_house_rate}, rules.contractor_rate)
    materials_cost = (
        lookup("maintenance_type", rules.materials_multiplier) * rules.materials
    )
    is_capital_work = F.col("maintenance_type").isin(*rules.capital_types)
    uplift = F.coalesce(
        lookup("asset_type", rules.uplift),
        F.when(is_capital_work, lookup("asset_type", rules.capital_work_uplift)),
        F.lit(Decimal(1)),
    )
    return F.round((F.col("labor_hours") * rate + materials_cost) * uplift, 2)


def renewal_likelihood(score: ColumnOrName, policy: Policy) -> Column:
    """Return the probability that an asset needs renewal; 0 if unscored or no rule matches."""
    rules, score = policy.renewal, as_column(score)
    is_critical_low_score = (F.col("criticality") == "Critical") & (
        score <= rules.critical_up_to_score
    )
    return (
        F.when(score <= rules.certain_up_to_score, Decimal(1))
        .when(is_critical_low_score, rules.critical_likelihood)
        .otherwise(Decimal(0))
    )


def renewal_cost(policy: Policy) -> Column:
    """Return an asset's estimated renewal cost, unrounded."""
    return F.col("replacement_value_aud") * policy.renewal.cost_fraction

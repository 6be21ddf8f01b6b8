"""Renewal prioritisation, cost estimation and budget scheduling."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions import scoring
from kerbstone.functions.credibility import valid_life_years
from kerbstone.functions.exact import zero_if_null, rounded_ratio, total
from kerbstone.functions.labels import PLANNED_CAPITAL, has_cost_type, lookup
from kerbstone.functions.periods import DAYS_PER_YEAR, fiscal_year_label
from kerbstone.operators.base import (
    DEFAULT_REGISTER_LIMIT,
    asset_lifecycle,
    join_latest_inspections,
)
from kerbstone.operators.condition import get_current_scores, filter_dated_inspections
from kerbstone.operators.funding import allocate_budgets_in_order
from kerbstone.operators.rollups import recent_reactive_rollup
from kerbstone.operators.rules import model_condition
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.portfolio import Portfolio
from kerbstone.toolkit.workspace import materialised

_SCORE_COLUMN = "latest_condition_score"
_REGISTER_COLUMNS = (
    "asset_id",
    "asset_name",
    "asset_type",
    "suburb",
    "criticality",
    "flood_risk_zone",
    "latest_condition_score",
    "latest_condition_state",
    "latest_risk_rating",
    "age_years",
    "life_consumed_pct",
    "reactive_cost_24m_aud",
    "capital_pipeline_aud",
    "priority_score",
    "recommendation",
)


def _priority_sort_order() -> list[Column]:
    return [F.desc("priority_score"), F.desc("capital_pipeline_aud")]


def priority_scores(base: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add a ``priority_score`` from condition, criticality, flood risk, age and recent repairs."""
    return base.withColumn(
        "priority_score", scoring.priority_score(_SCORE_COLUMN, policy)
    )


def recommendations(base: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add a ``recommendation`` based on the latest condition score and recent repairs."""
    return base.withColumn(
        "recommendation", scoring.recommendation(_SCORE_COLUMN, policy)
    )


def renewal_priority_register(
    base: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    length: int = DEFAULT_REGISTER_LIMIT,
) -> DataFrame:
    """Return the top ``length`` renewals by priority.

    All output columns are used as tie-breakers, so the result is deterministic.
    """
    return (
        recommendations(priority_scores(base, policy), policy)
        .select(*_REGISTER_COLUMNS)
        .orderBy(*_priority_sort_order(), *map(F.asc_nulls_last, _REGISTER_COLUMNS))
        .limit(length)
    )


def suburb_renewal_shortlist(
    base: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    length: int = DEFAULT_REGISTER_LIMIT,
) -> DataFrame:
    """Return the top ``length`` distinct assets by priority in each suburb.

    Spark also applies the rank limit before the shuffle, so each task shuffles few rows even for a
    skewed suburb.
    """
    priority_window = Window.partitionBy("suburb").orderBy(
        *_priority_sort_order(), "asset_id"
    )
    return (
        priority_scores(base.filter(F.col("suburb").isNotNull()), policy)
        .groupBy("asset_id", "suburb", "capital_pipeline_aud")
        .agg(F.max("priority_score").alias("priority_score"))
        .filter(F.col("priority_score").isNotNull())
        .withColumn("suburb_rank", F.row_number().over(priority_window))
        .filter(F.col("suburb_rank") <= length)
        .select(
            "suburb",
            "suburb_rank",
            "asset_id",
            "priority_score",
            "capital_pipeline_aud",
        )
    )


def uninspected_asset_priorities(
    portfolio: Portfolio, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate priority from modelled condition for each site of a never-scored asset."""
    scored = filter_dated_inspections(portfolio.inspections).filter(
        F.col("condition_score").isNotNull()
    )
    recent_costs = recent_reactive_rollup(
        portfolio.work_orders, portfolio.cost_lines, policy
    )
    unscored_assets = (
        asset_lifecycle(portfolio.assets, policy)
        .join(scored.select("asset_id").distinct(), "asset_id", "anti")
        .join(recent_costs, "asset_id", "left")
        .withColumn("reactive_cost_24m_aud", zero_if_null("reactive_cost_24m_aud"))
    )
    return model_condition(unscored_assets, portfolio.locations, policy).select(
        "asset_id",
        "location_id",
        "modelled_score",
        scoring.priority_score("modelled_score", policy).alias("priority_score"),
        scoring.recommendation("modelled_score", policy).alias("recommendation"),
    )


def renewal_candidates(
    assets: DataFrame, inspections: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return latest inspections that indicate a renewal, with likelihood and unweighted cost."""
    return (
        join_latest_inspections(assets, inspections, "inner")
        .select(
            "asset_id",
            "inspection_id",
            "condition_score",
            scoring.renewal_likelihood("condition_score", policy).alias("likelihood"),
            F.round(scoring.renewal_cost(policy), 2).alias("renewal_estimate_aud"),
        )
        .filter(F.col("likelihood") > 0)
    )


def renewal_funding_gap(
    assets: DataFrame,
    inspections: DataFrame,
    cost_lines: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare expected renewal cost with planned capital for assets that have either."""
    planned_capital = (
        cost_lines.filter(has_cost_type(PLANNED_CAPITAL))
        .groupBy("asset_id")
        .agg(F.sum("amount_aud").alias("planned"))
    )
    likelihood = F.col("likelihood")
    planned_funding = zero_if_null("planned")
    expected_cost = F.round(likelihood * scoring.renewal_cost(policy), 2)
    required_funding = F.when(likelihood == 0, 0).otherwise(expected_cost)
    return (
        assets.join(get_current_scores(inspections), "asset_id", "left")
        .join(planned_capital, "asset_id", "left")
        .withColumn("likelihood", scoring.renewal_likelihood("current_score", policy))
        .filter((likelihood != 0) | (planned_funding != 0))
        .select(
            "asset_id",
            "current_score",
            "likelihood",
            required_funding.alias("need_aud"),
            planned_funding.alias("planned_aud"),
            (required_funding - planned_funding).alias("gap_aud"),
        )
    )


def uneconomic_repairs(
    assets: DataFrame,
    work_orders: DataFrame,
    cost_lines: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return assets whose annualised reactive repair cost exceeds their annualised renewal cost.

    Repair cost is averaged from ``recent_since`` to ``as_of``, and renewal cost is amortised over
    the expected life. ``payback_years`` is the renewal cost divided by the annual repair cost.
    """
    orders_to_date = work_orders.filter(F.col("work_date") <= policy.as_of)
    period_days = F.lit((policy.as_of - policy.recent_since).days + 1)
    scaled_repair_cost = F.col("reactive_cost_24m_aud") * Decimal(DAYS_PER_YEAR)
    renewal_cost = scoring.renewal_cost(policy)
    yearly_repairs = F.col("yearly_repairs_aud")
    return (
        assets.join(
            recent_reactive_rollup(orders_to_date, cost_lines, policy), "asset_id"
        )
        .select(
            "asset_id",
            "asset_type",
            F.round(renewal_cost, 2).alias("renewal_estimate_aud"),
            rounded_ratio(renewal_cost, valid_life_years()).alias("yearly_renewal_aud"),
            rounded_ratio(scaled_repair_cost, period_days).alias("yearly_repairs_aud"),
        )
        .filter(
            (F.col("renewal_estimate_aud") > 0)
            & (yearly_repairs > F.col("yearly_renewal_aud"))
        )
        .withColumn(
            "payback_years", rounded_ratio("renewal_estimate_aud", yearly_repairs, 1)
        )
    )


def renewal_programs(
    type_summary: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank asset classes by backlog and by planned capital, and assign each a renewal program.

    Structures get a separate program so that a few high-value assets do not mask a broad backlog.
    The unpartitioned windows are safe because the input has only one row per asset class.
    """
    program_by_type = dict.fromkeys(
        policy.structure_types, "High-value capital program"
    )
    program = lookup("asset_type", program_by_type, default="Service backlog program")
    return type_summary.select(
        "asset_type",
        "poor_critical_assets",
        "capital_pipeline_aud",
        F.rank()
        .over(Window.orderBy(F.desc("poor_critical_assets")))
        .alias("backlog_rank"),
        F.rank()
        .over(Window.orderBy(F.desc("capital_pipeline_aud")))
        .alias("value_rank"),
        program.alias("program"),
    )


def end_of_life_profile(
    assets: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate replacement value by asset class and end-of-life year.

    Assets already past their end of life are counted in the reporting year.
    """
    life_years = F.col("expected_life_years")
    due_year = F.col("due_year")
    end_year = F.greatest(
        F.year("install_date") + life_years.cast("long"), F.lit(policy.as_of.year)
    )
    has_end_year = F.col("install_date").isNotNull() & (life_years > 0)
    value_due = F.when(due_year.isNotNull(), F.col("replacement_value_aud"))
    return (
        assets.groupBy("asset_type", F.when(has_end_year, end_year).alias("due_year"))
        .agg(
            F.count("*").alias("asset_count"),
            total("replacement_value_aud").alias("replacement_value_aud"),
        )
        .withColumn(
            "cumulative_value_aud",
            F.sum(value_due).over(Window.partitionBy("asset_type").orderBy(due_year)),
        )
    )


def renewal_budget_schedule(
    base: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    years: int = 10,
    budget_divisor: int = 12,
) -> DataFrame:
    """Allocate annual budgets to renewal candidates in strict priority order.

    The annual budget is the candidates' total cost divided by ``budget_divisor``, rounded down to
    the cent. Each year's allocation stops at the first asset that exceeds the remaining budget, and
    unspent funds do not carry over. Assets that cost more than a full annual budget are skipped.
    ``fiscal_year`` is null for unfunded assets.
    """
    candidates = _build_costed_candidates(base, policy)
    total_cents = int(candidates.agg(total("renewal_estimate_aud") * 100).first()[0])
    return _schedule_renewals(
        candidates, [Decimal(total_cents // budget_divisor).scaleb(-2)] * years, policy
    )


def funded_renewal_schedule(
    base: DataFrame, budgets: Sequence[Decimal], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Schedule renewals like :func:`renewal_budget_schedule`, with an explicit budget per year."""
    return _schedule_renewals(_build_costed_candidates(base, policy), budgets, policy)


def _build_costed_candidates(base: DataFrame, policy: Policy) -> DataFrame:
    return materialised(
        priority_scores(base, policy)
        .groupBy(
            "asset_id",
            F.round(scoring.renewal_cost(policy), 2).alias("renewal_estimate_aud"),
        )
        .agg(
            F.max("priority_score").alias("priority_score"),
            F.max(scoring.renewal_likelihood(_SCORE_COLUMN, policy)).alias(
                "likelihood"
            ),
        )
        .filter((F.col("likelihood") > 0) & (F.col("renewal_estimate_aud") > 0))
    )


def _schedule_renewals(
    candidates: DataFrame, budgets: Sequence[Decimal], policy: Policy
) -> DataFrame:
    sort_order = [F.desc("priority_score"), "asset_id"]
    allocations = allocate_budgets_in_order(
        candidates, sort_order, F.col("renewal_estimate_aud"), budgets
    )
    return allocations.select(
        "asset_id",
        "priority_score",
        "renewal_estimate_aud",
        "queue_position",
        fiscal_year_label(F.col("funded_year") + policy.next_fiscal_year).alias(
            "fiscal_year"
        ),
    )

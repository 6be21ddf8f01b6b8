"""Optimise asset renewal timing to minimise whole-of-life cost within a yearly budget.

Each asset can be renewed in any plan year or deferred beyond the planning horizon. The budgets are
the only constraints that couple assets, so the problem is solved by Lagrangian relaxation:

1. Compute the present value of each asset's options over an infinite horizon.
2. Solve for each year's surcharge per renewal dollar (the Lagrange multiplier) at which demand fits
   the budget. Assets with similar delay costs are pooled to bound the problem size.
3. Select each asset's cheapest option under those surcharges.
4. Allocate funding in priority order to enforce the budgets exactly. Renewals that do not fit are
   deferred to the next year.
"""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.exact import clamp, zero_if_null, round_estimate, total
from kerbstone.functions.labels import has_work_order_id, lookup
from kerbstone.functions.periods import fiscal_year_label
from kerbstone.functions.scoring import BEST_SCORE, WORST_SCORE, renewal_cost
from kerbstone.operators.funding import allocate_budgets_in_order
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.toolkit.workspace import materialised

_PRICING_BATCH_SIZE = 500
_POOL_STEPS = 25
_POOL_RESOLUTION = 0.01
_SMOOTHING_SCHEDULE = np.geomspace(2, 0.002, 600)


@dataclass(frozen=True)
class Economics:
    """Economic assumptions for renewal planning.

    If ``yearly_budget_aud`` is unset, the budget is ``budget_share`` of the portfolio's replacement
    value. An asset's expected annual failure cost is ``failure_loss`` times its criticality-weighted
    value, times the square of its score's shortfall below the poor-condition threshold.
    """

    years: int = 10
    discount_rate: float = 0.05
    yearly_budget_aud: Decimal | None = None
    budget_share: Decimal = Decimal("0.015")
    failure_loss: float = 0.08


DEFAULT_ECONOMICS = Economics()


def build_renewal_outlook(
    assets: DataFrame,
    remaining_life: DataFrame,
    cost_lines: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the optimiser's per-asset inputs from remaining-life estimates and cost history.

    ``upkeep`` is the annual maintenance cost in sound condition, estimated by adjusting spend in
    the trend years for wear. ``stake`` is the criticality-weighted replacement value.
    """
    first_year, last_year = policy.trend_years
    spend = (
        cost_lines.filter(
            has_work_order_id() & F.year("cost_date").between(first_year, last_year)
        )
        .groupBy("asset_id")
        .agg(
            (F.sum("amount_aud").cast("double") / policy.trend_length_years).alias(
                "yearly_spend"
            )
        )
    )
    wear_factor, _ = _make_cost_factor_fn(policy, _positive_part)(
        F.col("estimated_score")
    )
    weight = 1 + lookup("criticality", policy.risk.criticality_boost, 0)
    return (
        assets.join(remaining_life.drop("asset_type"), "asset_id")
        .join(spend, "asset_id", "left")
        .select(
            "asset_id",
            F.col("estimated_score").alias("score"),
            F.col("score_loss_per_year").alias("loss"),
            (_positive_part(F.col("yearly_spend")) / wear_factor).alias("upkeep"),
            _positive_part(F.col("replacement_value_aud") * weight).alias("stake"),
            F.round(renewal_cost(policy), 2).alias("renewal_cost"),
        )
    )


def optimise_renewal_timing(
    outlook: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    economics: Economics = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Return the ``action``, expected score and costs for each asset and plan year.

    Each asset is renewed at most once, at the start of a year. Assets whose renewal cost is unknown
    or exceeds the yearly budget are maintained throughout the plan.
    """
    year = F.col("year")
    funded_year = F.col("funded_year")
    score = F.when(
        year >= funded_year, BEST_SCORE - F.col("loss") * (year - funded_year)
    ).otherwise(F.col("score") - F.col("loss") * year)
    wear_factor, failure_factor = _make_cost_factor_fn(policy, _positive_part)(
        F.col("expected_score")
    )
    risk_cost = F.col("stake") * failure_factor * economics.failure_loss
    return (
        choose_renewal_years(outlook, policy, economics)
        .withColumn("year", F.explode(F.sequence(F.lit(0), F.lit(economics.years - 1))))
        .withColumn("expected_score", F.greatest(score, F.lit(WORST_SCORE)))
        .select(
            "asset_id",
            fiscal_year_label(year + policy.next_fiscal_year).alias("fiscal_year"),
            F.when(year == funded_year, "renew").otherwise("maintain").alias("action"),
            round_estimate("expected_score", 2).alias("expected_score"),
            round_estimate(F.col("upkeep") * wear_factor, 2).alias(
                "maintenance_cost_aud"
            ),
            round_estimate(risk_cost, 2).alias("risk_cost_aud"),
            zero_if_null(F.when(year == funded_year, F.col("renewal_cost"))).alias(
                "renewal_cost_aud"
            ),
            "whole_of_life_cost_aud",
            "yearly_budget_aud",
        )
    )


def choose_renewal_years(
    outlook: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    economics: Economics = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Add ``funded_year`` (zero-based, null if unfunded) and ``whole_of_life_cost_aud``."""
    years = economics.years
    cost = F.col("renewal_cost")
    price = F.greatest(cost, F.lit(0)).cast("double")
    option_costs = _make_option_cost_fn(policy, economics)(
        "score", "loss", "upkeep", "stake", price
    )
    assets = materialised(outlook.withColumn("options", option_costs))
    budget = economics.yearly_budget_aud
    if budget is None:
        value = (
            assets.agg(total(cost, cost > 0)).first()[0] / policy.renewal.cost_fraction
        )
        budget = round(value * economics.budget_share, 2)

    is_fundable = (cost > 0) & (cost <= budget)
    unit_costs = [
        F.try_divide(F.col("options")[year], price) for year in range(years + 1)
    ]
    surcharges = _solve_budget_surcharges(
        *_pool_assets(assets.filter(is_fundable), unit_costs), float(budget)
    )
    adjusted_costs = F.array(
        [unit_costs[year] + surcharge for year, surcharge in enumerate(surcharges)]
    )
    proposals = _propose_renewal_years(
        assets.withColumn("charged", F.when(is_fundable, adjusted_costs)), years
    )
    priority_order = ["wanted_year", F.desc("urgency"), "asset_id"]
    allocations = allocate_budgets_in_order(
        proposals, priority_order, cost, [budget] * years, "earliest_year"
    )
    selected_cost = F.col("options")[F.coalesce("funded_year", F.lit(years))]
    return allocations.select(
        *outlook.columns,
        "funded_year",
        round_estimate(selected_cost, 2).alias("whole_of_life_cost_aud"),
        F.lit(budget).alias("yearly_budget_aud"),
    )


def _propose_renewal_years(assets: DataFrame, years: int) -> DataFrame:
    """Derive each asset's preferred renewal year and one-year delay cost from its ``charged`` costs.

    An asset deferred only by the surcharge may be renewed a year earlier to use unspent budget.
    """
    cheapest_year = F.array_position("charged", F.array_min("charged")).cast("int") - 1
    preferred_year = F.col("wanted_year")
    is_fundable = F.col("charged").isNotNull()
    deferred_year = F.least(preferred_year + 1, F.lit(years))
    is_cheaper_earlier = is_fundable & (
        F.get("options", preferred_year - 1) < F.get("options", preferred_year)
    )
    return (
        assets.withColumn("wanted_year", F.coalesce(cheapest_year, F.lit(years)))
        .withColumn(
            "earliest_year",
            F.when(is_cheaper_earlier, preferred_year - 1).otherwise(preferred_year),
        )
        .withColumn(
            "urgency",
            F.get("charged", deferred_year) - F.get("charged", deferred_year - 1),
        )
        .drop("charged")
    )


def _positive_part(value: Column) -> Column:
    return F.greatest(value, F.lit(0.0))


def _make_cost_factor_fn(policy: Policy, positive_part: Callable) -> Callable:
    """Return a function mapping scores (columns or arrays) to maintenance and failure multipliers."""
    wear_threshold = float(policy.demand.wear_below_score)
    poor_threshold = float(policy.poor_below_score)
    wear_per_point = float(policy.demand.wear_per_point)

    def compute_factors(score):
        wear_factor = 1 + wear_per_point * positive_part(wear_threshold - score)
        return wear_factor, positive_part(poor_threshold - score) ** 2

    return compute_factors


def _make_option_cost_fn(policy: Policy, economics: Economics) -> Callable[..., Column]:
    """Return a UDF that prices renewal in each plan year, plus the cheapest deferral beyond the plan.

    After renewal, an asset repeats its cheapest renewal cycle indefinitely, or is never renewed
    again if that costs less. Costs are summed until scores reach their minimum; after that, annual
    costs are constant and the tail is a geometric series. Assets without a renewal cost are never
    renewed. The UDF captures plain numbers, so executors do not need to import this package.
    """
    compute_factors = _make_cost_factor_fn(policy, lambda value: np.maximum(value, 0))
    years = economics.years
    failure_loss = economics.failure_loss
    best_score, worst_score = BEST_SCORE, WORST_SCORE
    annual_discount = 1 / (1 + economics.discount_rate)
    batch_size = _PRICING_BATCH_SIZE
    # Beyond this many years, the discount factor falls below machine epsilon.
    max_horizon = np.log(np.finfo(float).eps) / np.log(annual_discount)

    def price_batch(assets: np.ndarray) -> np.ndarray:
        score, loss_rate, base_maintenance, weighted_value, price = assets.T[:, :, None]
        horizon = min(
            (best_score - worst_score) / loss_rate[loss_rate > 0].min(initial=np.inf),
            max_horizon,
        )
        elapsed = np.arange(years + horizon + 2)
        discount = annual_discount**elapsed

        def compute_cumulative_and_total_costs(
            initial_score: np.ndarray | int,
        ) -> tuple[np.ndarray, ...]:
            wear_factor, failure_factor = compute_factors(
                np.maximum(initial_score - loss_rate * elapsed, worst_score)
            )
            yearly_costs = (
                base_maintenance * wear_factor
                + weighted_value * failure_loss * failure_factor
            ) * discount
            cumulative = yearly_costs.cumsum(axis=1) - yearly_costs
            return cumulative, cumulative[:, -1:] + yearly_costs[:, -1:] / (
                1 - annual_discount
            )

        costs_from_new, total_from_new = compute_cumulative_and_total_costs(best_score)
        cycle_costs = (costs_from_new + price * discount)[:, 1:] / (1 - discount[1:])
        renewal_total = price + np.minimum(
            cycle_costs.min(axis=1, keepdims=True), total_from_new
        )
        running_costs, no_renewal_total = compute_cumulative_and_total_costs(score)
        totals = np.hstack(
            [
                np.where(
                    price > 0,
                    running_costs + renewal_total * discount,
                    no_renewal_total,
                ),
                no_renewal_total,
            ]
        )
        return np.column_stack([totals[:, :years], totals[:, years:].min(axis=1)])

    @F.arrow_udf("array<double>")
    def compute_option_costs(*columns: pa.Array) -> pa.Array:
        assets = np.column_stack([column.to_numpy() for column in columns])
        costs = np.empty((len(assets), years + 1))
        # Batch assets by deterioration rate so that few batches need the longest horizon.
        sorted_indices = np.argsort(assets[:, 1])
        for batch_indices in np.split(
            sorted_indices, range(batch_size, len(assets), batch_size)
        ):
            costs[batch_indices] = price_batch(assets[batch_indices])
        return pa.ListArray.from_arrays(
            np.arange(0, costs.size + 1, years + 1), costs.ravel()
        )

    return compute_option_costs


def _pool_assets(
    assets: DataFrame, unit_costs: list[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each asset pool's total renewal cost and its option costs per renewal dollar.

    Assets are pooled by the cost of a one-year delay at the start, middle and end of the plan, using
    51 buckets for each. This gives at most 51^3 pools regardless of portfolio size.
    """
    last_year = len(unit_costs) - 2
    delay_costs = [
        unit_costs[year + 1] - unit_costs[year]
        for year in sorted({0, last_year // 2, last_year})
    ]
    log_scaled = [
        F.rint(4 * F.asinh(delay_cost / _POOL_RESOLUTION)) for delay_cost in delay_costs
    ]
    buckets = [clamp(bucket, -_POOL_STEPS, _POOL_STEPS) for bucket in log_scaled]
    amounts = [
        F.col("renewal_cost"),
        *(F.col("options")[year] for year in range(len(unit_costs))),
    ]
    sums = F.array([F.sum(amount).cast("double") for amount in amounts])
    pools = assets.groupBy(*buckets).agg(sums.alias("sums")).collect()
    pool_totals = np.array(sorted(pool.sums for pool in pools)).reshape(
        -1, len(amounts)
    )
    return pool_totals[:, 0], pool_totals[:, 1:] / pool_totals[:, :1]


def _solve_budget_surcharges(
    pool_costs: np.ndarray, unit_costs: np.ndarray, budget: float
) -> list[float]:
    """Solve for the surcharges that keep each year's demand within budget.

    Each pool is distributed across its options by an annealed softmax, and each iteration updates
    the surcharges by the log ratio of demand to budget (Sinkhorn scaling). Deferral beyond the plan
    has no surcharge.
    """
    surcharges = np.zeros(unit_costs.shape[1])
    for temperature in _SMOOTHING_SCHEDULE if len(pool_costs) else []:
        adjusted_costs = unit_costs + surcharges
        weights = np.exp(
            (adjusted_costs.min(axis=1, keepdims=True) - adjusted_costs) / temperature
        )
        demand = (pool_costs / weights.sum(axis=1)) @ weights[:, :-1]
        log_demand_ratio = np.log(np.maximum(demand / budget, 1e-9))
        surcharges[:-1] = np.maximum(
            surcharges[:-1] + temperature * log_demand_ratio, 0
        )
    return surcharges.tolist()

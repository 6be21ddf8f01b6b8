"""Tests for the renewal plan against a dynamic programming reference and a cost lower bound."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.types import DoubleType

from kerbstone.models.renewal_timing import Economics, choose_renewal_years
from kerbstone.plans import learned
from kerbstone.schemas import MONEY, TEXT, build_schema
from tests.builders import make_dataframe

YEARS, DISCOUNT = 10, 1 / 1.05
OUTLOOK_SCHEMA = build_schema(
    asset_id=TEXT,
    **dict.fromkeys(["score", "loss", "upkeep", "stake"], DoubleType()),
    renewal_cost=MONEY,
)


def compute_renewal_option_costs(asset):
    """Return the cost of renewing in each plan year or later, using value iteration over age."""

    def compute_annual_costs(initial_score):
        score = np.maximum(initial_score - asset["loss"] * np.arange(400), 1)
        maintenance_cost = asset["upkeep"] * (1 + 0.55 * np.maximum(3.4 - score, 0))
        return (
            maintenance_cost + 0.08 * asset["stake"] * np.maximum(2.5 - score, 0) ** 2
        )

    new_asset_costs = compute_annual_costs(5)
    cost_to_go = np.zeros(400)
    for _ in range(500):
        deferral_costs = new_asset_costs + DISCOUNT * np.append(
            cost_to_go[1:], cost_to_go[-1]
        )
        cost_to_go = np.minimum(
            deferral_costs, asset["renewal_cost"] + deferral_costs[0]
        )
    renewal_cost_to_go = asset["renewal_cost"] + cost_to_go[0]
    cumulative_cost = 0
    option_costs = []
    for year, cost in enumerate(compute_annual_costs(asset["score"])):
        option_costs.append(cumulative_cost + DISCOUNT**year * renewal_cost_to_go)
        cumulative_cost += DISCOUNT**year * cost
    return [*option_costs[:YEARS], min(option_costs[YEARS:])]


@pytest.fixture(scope="module")
def assets():
    rng = random.Random(0)
    return [
        {
            "asset_id": f"A{i:04d}",
            "score": rng.uniform(1, 5),
            "loss": rng.uniform(0.04, 0.2),
            "upkeep": asset_value * rng.uniform(0, 0.03),
            "stake": asset_value * rng.choice([1.0, 1.35, 1.65]),
            "renewal_cost": asset_value * 2 // 5,
        }
        for i, asset_value in enumerate(rng.choices(range(50_000, 500_000), k=1000))
    ]


@pytest.fixture(scope="module")
def options(assets):
    return np.array([compute_renewal_option_costs(asset) for asset in assets])


def run_renewal_plan(spark, assets, budget):
    economics = Economics(yearly_budget_aud=Decimal(budget))
    schedule_df = choose_renewal_years(
        make_dataframe(spark, OUTLOOK_SCHEMA, assets), economics=economics
    )
    schedule = schedule_df.orderBy("asset_id").fillna({"funded_year": YEARS}).toPandas()
    return schedule.funded_year.to_numpy(), schedule.whole_of_life_cost_aud.to_numpy()


def test_unconstrained_budget_selects_optimal_year_for_every_asset(
    spark, assets, options
):
    years, costs = run_renewal_plan(spark, assets, budget=10**12)
    assert years.tolist() == options.argmin(axis=1).tolist()
    assert costs == pytest.approx(options.min(axis=1), rel=1e-4)


def test_costs_use_infinite_horizon_at_low_discount_rate(spark):
    stable_asset = {
        "asset_id": "A",
        "score": 5.0,
        "loss": 0.0,
        "upkeep": 10.0,
        "stake": 0.0,
    }
    degraded_asset = {
        "asset_id": "B",
        "score": 1.0,
        "loss": 0.1,
        "upkeep": 0.0,
        "stake": 100.0,
    }
    economics = Economics(discount_rate=0.001, yearly_budget_aud=Decimal(0))
    schedule_df = choose_renewal_years(
        make_dataframe(spark, OUTLOOK_SCHEMA, [stable_asset, degraded_asset]),
        economics=economics,
    )
    costs = [
        row.whole_of_life_cost_aud for row in schedule_df.orderBy("asset_id").collect()
    ]
    assert costs == pytest.approx([10 * 1001, 0.08 * 100 * 1.5**2 * 1001])


def test_constrained_plan_is_within_budget_and_near_optimal(spark, assets, options):
    renewal_costs = np.array([asset["renewal_cost"] for asset in assets])
    budget = 4_000_000
    years, costs = run_renewal_plan(spark, assets, budget)
    assert np.bincount(years, renewal_costs)[:YEARS].max() <= budget
    assert costs == pytest.approx(options[np.arange(len(assets)), years], rel=1e-4)

    # Non-negative Lagrange multipliers give a lower bound (weak duality); subgradient ascent tightens it.
    multipliers, lower_bound = np.zeros(YEARS + 1), 0
    for step in range(1, 3000):
        penalised_costs = options + np.outer(renewal_costs, multipliers)
        lower_bound = max(
            lower_bound, penalised_costs.min(axis=1).sum() - budget * multipliers.sum()
        )
        subgradient = (
            np.bincount(penalised_costs.argmin(axis=1), renewal_costs, YEARS + 1)[
                :YEARS
            ]
            / budget
            - 1
        )
        multipliers[:YEARS] = np.maximum(
            multipliers[:YEARS] + subgradient / (step + 10), 0
        )
    savings, max_savings = options[:, YEARS].sum() - np.array(
        [costs.sum(), lower_bound]
    )
    assert 0.98 * max_savings <= savings <= max_savings


def test_plan_covers_every_asset_and_year_of_edge_case_portfolio(spark, awkward_dir):
    schedule = learned.optimise_renewal_timing(spark, awkward_dir).toPandas()
    assert schedule.notna().all(axis=None)
    assert (
        len(schedule)
        == len(schedule.groupby(["asset_id", "fiscal_year"]))
        == 80 * YEARS
    )
    renewals = schedule[schedule.action == "renew"]
    assert len(renewals) > 0 and renewals.asset_id.is_unique
    assert (renewals.expected_score == 5).all()
    assert (
        schedule.groupby("fiscal_year").renewal_cost_aud.sum().max()
        <= schedule.yearly_budget_aud.min()
    )

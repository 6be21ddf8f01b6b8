"""Tests for the policy scoring formulas, using worked examples and boundary values."""

from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pytest

from kerbstone import DEFAULT_POLICY
from kerbstone.errors import PolicyError
from kerbstone.functions import scoring
from kerbstone.operators import rules
from kerbstone.policy import load_policy
from kerbstone.schemas import (
    COST_LINES,
    DATE,
    HOURS,
    INTEGER,
    MONEY,
    SCORE,
    TEXT,
    build_schema,
)
from tests.builders import make_dataframe, table
from tests.comparison import plain, collect_sorted_rows

ASSET_SCHEMA = build_schema(
    install_date=DATE,
    expected_life_years=INTEGER,
    replacement_value_aud=MONEY,
    criticality=TEXT,
    flood_risk_zone=TEXT,
    score=SCORE,
    reactive_cost_24m_aud=MONEY,
    asset_type=TEXT,
)
WORK_ORDER_SCHEMA = build_schema(
    maintenance_type=TEXT, labor_hours=HOURS, contractor_used=TEXT, asset_type=TEXT
)


def evaluate(spark, assets, *columns, policy=DEFAULT_POLICY):
    df = (
        make_dataframe(spark, ASSET_SCHEMA, assets)
        .withColumns(scoring.lifecycle(policy))
        .select(*columns)
    )
    return [row if len(columns) > 1 else row[0] for row in plain(df.collect())]


def test_age_priority_and_risk_match_worked_examples(spark):
    examples = {
        ("2002-02-27", 16, 65022.15, "Medium", "Low", 1.0, 13304.36): (
            24.1,
            150.4,
            149.65,
        ),
        ("2009-06-07", 18, 45883.62, "Medium", "Moderate", 1.0, 8887.13): (
            16.8,
            93.3,
            146.78,
        ),
        ("1994-12-26", 50, 482801.97, "High", "High", 1.6, 2032.01): (
            31.2,
            62.5,
            113.00,
        ),
        ("1987-02-14", 43, 554278.88, "Medium", "Low", 1.2, 3743.06): (
            39.1,
            90.9,
            110.51,
        ),
        ("1992-09-10", 56, 4857963.05, "Critical", "High", 2.0, 12985.07): (
            33.5,
            59.9,
            109.86,
        ),
    }
    assets = [
        dict(zip(ASSET_SCHEMA.fieldNames(), values, strict=False))
        for values in examples
    ]
    priority = scoring.priority_score("score", DEFAULT_POLICY)
    actual = evaluate(spark, assets, "age_years", "life_consumed_pct", priority)
    assert actual == [*examples.values()]
    risks = evaluate(spark, assets, scoring.risk_rating("score", DEFAULT_POLICY))
    assert risks == ["Critical", "Critical", "Critical", "High", "Critical"]


def test_priority_steps_up_when_rounded_life_consumed_exceeds_100_pct(spark):
    base_asset = {"expected_life_years": 100, "replacement_value_aud": 1, "score": 5}
    install_dates = [
        DEFAULT_POLICY.as_of - timedelta(days) for days in (29_206, 36_540, 36_547)
    ]
    assets = [
        {**base_asset, "reactive_cost_24m_aud": 0, "install_date": day}
        for day in install_dates
    ]
    priority = scoring.priority_score("score", DEFAULT_POLICY)
    actual = evaluate(spark, assets, "life_consumed_pct", priority)
    assert actual == [(80.0, 7 + 10), (100.0, 7 + 12.5), (100.1, 7 + 18)]


def test_life_consumed_rounds_half_away_from_zero(spark):
    assets = [
        {"install_date": "2022-03-24", "expected_life_years": life}
        for life in (64, -64, 0)
    ]
    assert evaluate(spark, assets, "life_consumed_pct") == [6.3, -6.3, None]


def test_priority_is_null_for_null_numeric_input_or_zero_divisor(spark):
    base_asset = dict(
        zip(
            ASSET_SCHEMA.fieldNames(),
            ("2000-01-01", 50, 10, None, None, 3, 0),
            strict=False,
        )
    )
    overrides = [
        {"score": None},
        {"replacement_value_aud": 0},
        {"expected_life_years": 0},
        {},
    ]
    priority = scoring.priority_score("score", DEFAULT_POLICY)
    assert evaluate(
        spark, [base_asset | override for override in overrides], priority
    ) == [None, None, None, 61.56]


def test_recommendation_thresholds_are_exclusive(spark):
    cases = {
        (1.9, 0): scoring.RENEW_NOW,
        (2.0, 0): scoring.RENEW_NEXT,
        (2.5, 20000.01): scoring.REVIEW_STRATEGY,
        (2.5, 20000): scoring.MONITOR,
        (None, 0): scoring.MONITOR,
    }
    assets = [{"score": score, "reactive_cost_24m_aud": cost} for score, cost in cases]
    action = scoring.recommendation("score", DEFAULT_POLICY)
    assert evaluate(spark, assets, action) == [*cases.values()]


def test_condition_state_lower_bounds_are_inclusive(spark):
    cases = {
        4.5: "Excellent",
        4.4: "Good",
        2.5: "Fair",
        1.5: "Poor",
        0: "Critical",
        None: None,
    }
    state = scoring.condition_state("score", DEFAULT_POLICY)
    assert evaluate(spark, [{"score": score} for score in cases], state) == [
        *cases.values()
    ]


def test_risk_is_summed_in_binary_floating_point(spark):
    cases = {
        (3.2, "Low"): "Low",
        (3.4, "Moderate"): "Moderate",
        (3.4, "moderate"): None,
    }
    assets = [
        {"score": score, "criticality": "Medium", "flood_risk_zone": zone}
        for score, zone in cases
    ]
    rating = scoring.risk_rating("score", DEFAULT_POLICY)
    assert evaluate(spark, assets, rating) == [*cases.values()]


def test_modelled_score_is_clamped_and_propagates_nulls(spark):
    footpath = {
        "asset_type": "Footpath",
        "criticality": "Medium",
        "flood_risk_zone": "Low",
    }
    cases = {"2006-03-24": 3.0, "1950-01-01": 1.0, "2040-01-01": 5.0, None: None}
    assets = [
        {**footpath, "expected_life_years": 40, "install_date": day} for day in cases
    ]
    assert evaluate(spark, assets, scoring.modelled_score(DEFAULT_POLICY)) == [
        *cases.values()
    ]


def test_standard_cost_matches_worked_examples(spark):
    cases = {
        ("Reactive Repair", 10, "No", "Drainage Line"): 1100 + 1450,
        ("Emergency Repair", 10, None, "Drainage Line"): 4928.13,
        ("Routine Servicing", 2, "Yes", "Bridge"): 1379.50,
        ("Routine Servicing", 0, "No", None): 580,
        ("Storm Clean-up", 2, "No", "Bridge"): None,
    }
    orders_df = make_dataframe(
        spark,
        WORK_ORDER_SCHEMA,
        [dict(zip(WORK_ORDER_SCHEMA.names, case, strict=True)) for case in cases],
    )
    costs = plain(orders_df.select(scoring.standard_cost(DEFAULT_POLICY)).collect())
    assert [cost for (cost,) in costs] == [*cases.values()]


def test_fiscal_year_starts_on_july_first(spark):
    cost_dates = ["2025-06-30", "2025-07-01", None]
    cost_lines_df = table(
        spark,
        COST_LINES,
        [{"cost_date": day, "fiscal_year": "FY2025"} for day in cost_dates],
    )
    actual = collect_sorted_rows(
        rules.label_fiscal_years(cost_lines_df), "fiscal_year", "differs"
    )
    assert actual == [(None, True), ("FY2025", False), ("FY2026", True)]


def test_policy_file_overrides_only_specified_keys(spark, tmp_path):
    path = tmp_path / "policy.toml"
    lines = [
        "as_of = 2030-07-01",
        "poor_below_score = 3",
        "[priority.flood_zone]",
        "Tidal = 1.5",
    ]
    path.write_text("\n".join(lines))
    policy = load_policy(str(path))

    weights = replace(DEFAULT_POLICY.priority, flood_zone={"Tidal": Decimal("1.5")})
    overrides = {
        "as_of": date(2030, 7, 1),
        "poor_below_score": Decimal(3),
        "priority": weights,
    }
    assert policy == replace(DEFAULT_POLICY, **overrides)
    assert (policy.trend_years, policy.next_fiscal_year) == ((2026, 2029), 2032)
    asset = {"install_date": "2020-07-01", "score": 2.9}
    actual = evaluate(
        spark, [asset], "age_years", scoring.is_poor("score", policy), policy=policy
    )
    assert actual == [(10.0, True)]


@pytest.mark.parametrize(
    "text", ["as_off = 2030-07-01", "as_of = 'soon'", "risk = 1", "= ="]
)
def test_invalid_policy_file_raises_policy_error(tmp_path, text):
    (tmp_path / "policy.toml").write_text(text)
    with pytest.raises(PolicyError):
        load_policy(str(tmp_path / "policy.toml"))

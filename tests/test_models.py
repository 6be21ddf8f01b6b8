"""Tests for the learned models: holdout accuracy, data leakage and coverage of dirty rows."""

import math
import random
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from kerbstone import DEFAULT_POLICY, DataFolder
from kerbstone.models.linear import Features, fit_linear, fit_logistic
from kerbstone.models.remaining_life import learn_remaining_life
from kerbstone.models.spend_forecast import seasonal_forecast
from kerbstone.plans import learned
from kerbstone.plans.maintenance_sql import COSTED_ORDERS
from kerbstone.schemas import TEXT, build_schema
from tests.awkward import generate_edge_case_tables
from tests.builders import make_dataframe, portfolio, write_data_folder
from tests.comparison import sort_rows, run_sql

SUBURB_SPEND_SQL = f"""
SELECT suburb, strftime(work_date, '%Y-%m') AS work_month, sum(spend) AS spend
FROM ({COSTED_ORDERS})
JOIN (SELECT DISTINCT ON (asset_id) * FROM locations ORDER BY location_id) USING (asset_id)
GROUP BY ALL"""

# Per holdout query: the prediction column, its valid range, and reference SQL for other columns.
HOLDOUT_CASES = {
    learned.learn_condition_score: (
        "predicted_score",
        (1, 5),
        """SELECT asset_id, sum(condition_score)::DOUBLE / count(condition_score) FROM assets
        LEFT JOIN (
            FROM inspections WHERE year(inspection_date) = 2025 AND condition_score BETWEEN 1 AND 5
        ) USING (asset_id) GROUP BY 1""",
    ),
    learned.learn_reactive_risk: (
        "probability",
        (0, 1),
        """SELECT asset_id,
            count() FILTER (year(work_date) = 2025 AND planned_unplanned = 'Unplanned') > 0
        FROM assets LEFT JOIN work_orders USING (asset_id) GROUP BY 1""",
    ),
    learned.learn_work_order_cost: (
        "predicted_cost_aud",
        (0, 1e18),
        f"SELECT work_order_id, spend FROM ({COSTED_ORDERS}) WHERE year(work_date) >= 2025",
    ),
    learned.forecast_monthly_spend: (
        "forecast_aud",
        (0, 1e18),
        f"""SELECT suburb, work_month, coalesce(spend, 0)
        FROM (SELECT suburb, printf('2025-%02d', unnest(range(1, 13))) AS work_month FROM suburbs)
        LEFT JOIN ({SUBURB_SPEND_SQL}) USING (suburb, work_month)""",
    ),
}


@pytest.fixture(scope="module")
def other_future_dir(tmp_path_factory):
    """Write the edge-case portfolio with inspections, orders and order costs altered from 2025."""
    tables = generate_edge_case_tables()
    for row in tables["inspections"]:
        if str(row["inspection_date"] or "2025") >= "2025":
            row["condition_score"] = "1.1"
    future_order_ids = set()
    for row in tables["work_orders"]:
        if str(row["work_date"] or "2025") >= "2025":
            row["planned_unplanned"] = "Unplanned"
            future_order_ids.add(row["work_order_id"])
    for row in tables["cost_lines"]:
        if row["linked_work_order_id"] in future_order_ids:
            row["amount_aud"] = "777"
    return write_data_folder(tmp_path_factory.mktemp("other_future"), tables)


@pytest.mark.parametrize("query", HOLDOUT_CASES, ids=lambda query: query.__name__)
def test_predicts_every_row_without_data_leakage(
    spark, awkward_dir, other_future_dir, query
):
    prediction_column, (lower_bound, upper_bound), reference_sql = HOLDOUT_CASES[query]
    result_df = query(spark, awkward_dir)
    assert result_df.columns[-2] == prediction_column
    rows = sort_rows(result_df.collect())
    altered_rows = sort_rows(query(spark, other_future_dir).collect())

    assert [(*row[:-2], row[-1]) for row in rows] == sort_rows(
        run_sql(awkward_dir, reference_sql)[1]
    )
    assert all(lower_bound <= row[-2] <= upper_bound for row in rows)
    assert [row[-1] for row in altered_rows] != [row[-1] for row in rows]
    assert [row[-2] for row in altered_rows] == pytest.approx(
        [row[-2] for row in rows], rel=1e-9
    )


def test_condition_score_rmse_is_well_below_standard_deviation(spark, medium_dir):
    predictions = learned.learn_condition_score(spark, medium_dir).toPandas().dropna()
    rmse = math.sqrt(
        ((predictions.predicted_score - predictions.actual_score) ** 2).mean()
    )
    assert rmse <= 0.55 * predictions.actual_score.std()


def test_reactive_risk_ranks_assets_and_is_calibrated(spark, medium_dir):
    predictions = learned.learn_reactive_risk(spark, medium_dir).toPandas()
    ranks = predictions.probability.rank()
    is_positive = predictions.had_unplanned
    roc_auc = (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()
    assert roc_auc >= 0.75
    assert predictions.probability.mean() == pytest.approx(is_positive.mean(), abs=0.04)


def test_work_order_cost_outperforms_median_baseline(spark, medium_dir):
    predictions = learned.learn_work_order_cost(spark, medium_dir).toPandas().dropna()
    median_sql = f"SELECT median(spend)::DOUBLE FROM ({COSTED_ORDERS}) WHERE year(work_date) < 2025"
    _, [(median,)] = run_sql(medium_dir, median_sql)
    mae = (predictions.predicted_cost_aud - predictions.actual_cost_aud).abs().mean()
    assert mae <= 0.5 * (median - predictions.actual_cost_aud).abs().mean()


def test_spend_forecast_outperforms_seasonal_naive_baseline(spark, medium_dir):
    rows = learned.forecast_monthly_spend(spark, medium_dir).collect()
    history = {
        row[:2]: float(row[2] or 0) for row in run_sql(medium_dir, SUBURB_SPEND_SQL)[1]
    }
    baseline = [
        history.get((row.suburb, row.work_month.replace("2025", "2024")), 0)
        for row in rows
    ]
    actual, forecast = np.array([(row.actual_aud, row.forecast_aud) for row in rows]).T
    assert np.abs(forecast - actual).sum() <= 0.85 * np.abs(baseline - actual).sum()


def test_seasonal_forecast_ignores_spikes_and_negligible_early_spend():
    def expected_spend(month):
        return (100 + 10 * (month % 12)) * 1.1 ** (month // 12)

    history = {month: expected_spend(month) for month in range(36)} | {14: 5000.0}
    history |= dict.fromkeys(range(-24, 0), 1.0)
    months = range(36, 48)
    assert seasonal_forecast(history, months) == pytest.approx(
        [expected_spend(month) for month in months]
    )
    assert seasonal_forecast({}, range(2)) == [0, 0]


def test_spend_forecast_is_robust_to_outlier_invoice(spark, tmp_path):
    work_dates = [
        date(year, month, 1) for year in (2022, 2023, 2024) for month in range(1, 13)
    ]
    orders = {f"{suburb} {day}": (suburb, day) for suburb in "AB" for day in work_dates}
    tables = {
        "suburbs": [{"suburb": suburb} for suburb in "AB"],
        "locations": [
            dict.fromkeys(["location_id", "asset_id", "suburb"], name) for name in "AB"
        ],
        "work_orders": [
            {"work_order_id": work_order_id, "asset_id": asset_id, "work_date": day}
            for work_order_id, (asset_id, day) in orders.items()
        ],
        "cost_lines": [
            {"linked_work_order_id": work_order_id, "amount_aud": 100}
            for work_order_id in orders
        ],
    }
    tables["cost_lines"][5]["amount_aud"] = 1_000_000
    rows = learned.forecast_monthly_spend(
        spark, write_data_folder(tmp_path, tables)
    ).collect()
    assert [row.forecast_aud for row in rows] == pytest.approx([100] * 24, rel=0.05)


def test_linear_model_recovers_weights_with_unnormalised_categories(spark):
    effects = {"Road": 0, " ROAD ": 0, "Bridge": 5, "bridge": 5}
    examples = [
        {"x": float(x), "kind": category, "y": 1.0 + 2 * x + effect}
        for x in range(100)
        for category, effect in effects.items()
    ]
    train_df = make_dataframe(
        spark, build_schema(x=DoubleType(), kind=TEXT, y=DoubleType()), examples
    )
    features = Features({"x": F.col("x")}, ["kind"])
    model = fit_linear(train_df, features, F.col("y"), fallback=0)
    assert model.weights["x"] == pytest.approx(2, rel=0.01)
    predictions = dict(
        model.score(train_df.where("x = 0"), "fitted")
        .select("kind", "fitted")
        .collect()
    )
    assert predictions["bridge"] - predictions[" ROAD "] == pytest.approx(5, rel=0.01)

    assert (
        fit_linear(train_df.limit(0), features, F.col("y"), fallback=3).intercept == 3
    )
    assert fit_linear(
        train_df, features, F.lit(4.0), fallback=0
    ).intercept == pytest.approx(4)
    assert fit_logistic(train_df, features, F.lit(False), fallback=0).intercept < -10


def test_linear_model_fits_high_cardinality_feature_with_rare_categories(spark):
    examples = [{"kind": f"class {n % 150}", "y": float(n % 150)} for n in range(3000)]
    examples += [{"kind": "rare", "y": 200.0}] * 3 + [{"kind": None, "y": 75.0}]
    train_df = make_dataframe(spark, build_schema(kind=TEXT, y=DoubleType()), examples)
    model = fit_linear(train_df, Features({}, ["kind"]), F.col("y"), fallback=0)
    predictions = model.score(train_df.distinct(), "fitted").toPandas()
    assert (
        len(predictions) == 152 and (predictions.fitted - predictions.y).abs().max() < 2
    )


def test_spend_forecast_uses_old_history_for_inactive_suburb(spark, tmp_path):
    work_dates = [
        date(year, month, 1) for year in range(2010, 2020) for month in range(1, 13)
    ]
    tables = {
        "suburbs": [{"suburb": "A"}],
        "locations": [dict.fromkeys(["location_id", "asset_id", "suburb"], "A")],
        "work_orders": [
            {"work_order_id": str(day), "asset_id": "A", "work_date": day}
            for day in work_dates
        ],
        "cost_lines": [
            {"linked_work_order_id": str(day), "amount_aud": 100} for day in work_dates
        ],
    }
    rows = learned.forecast_monthly_spend(
        spark, write_data_folder(tmp_path, tables)
    ).collect()
    assert [row.forecast_aud for row in rows] == pytest.approx([100] * 12)


def test_work_order_cost_trains_on_orders_with_zero_cost_or_invalid_date(
    spark, tmp_path
):
    date_and_cost_by_type = {"warranty": ("2024-01-01", 0), "old": ("1900-01-01", 5000)}
    date_and_cost_by_type["usual"] = ("2024-01-01", 800)
    train_orders = [
        (order_type, *fields) for order_type, fields in date_and_cost_by_type.items()
    ] * 100
    train_orders += [("usual", "1900-01-01", 800)] * 100 + [
        ("usual", "2024-01-01", -90_000)
    ] * 3
    orders = [
        *train_orders,
        *((order_type, "2025-01-01", None) for order_type in date_and_cost_by_type),
    ]
    tables = {
        "work_orders": [
            {"work_order_id": str(i), "maintenance_type": order_type, "work_date": day}
            for i, (order_type, day, _) in enumerate(orders)
        ],
        "cost_lines": [
            {"linked_work_order_id": str(i), "amount_aud": amount}
            for i, (_, _, amount) in enumerate(orders)
        ],
    }
    rows = learned.learn_work_order_cost(
        spark, write_data_folder(tmp_path, tables)
    ).collect()
    predicted_costs = [row.predicted_cost_aud for row in sorted(rows)]
    assert predicted_costs == pytest.approx([0, 5000, 800], rel=0.05, abs=5)


def test_reactive_risk_uses_old_work_orders(spark, tmp_path):
    repairs = [
        {"asset_id": str(i), "work_date": day, "planned_unplanned": "Unplanned"}
        for i in range(50)
        for day in ("2012-01-01", "2024-01-01")[: 1 + (i > 0)]
    ]
    tables = {
        "assets": [{"asset_id": str(n)} for n in range(100)],
        "work_orders": repairs,
    }
    rows = learned.learn_reactive_risk(
        spark, write_data_folder(tmp_path, tables)
    ).collect()
    risk_by_asset = {row.asset_id: row.probability for row in rows}
    assert risk_by_asset["0"] > risk_by_asset["99"] + 0.5


def test_remaining_life_recovers_known_deterioration_rate(spark):
    rng = random.Random(0)
    assets = []
    inspections = []
    remaining_years = {}
    for i in range(400):
        expected_life = rng.choice([20, 40, 80])
        age = rng.randint(6, 15)
        annual_loss = 3.8 / expected_life * rng.uniform(0.9, 1.1)
        asset = {"asset_id": f"A{i}"}
        install_date = date(2026 - age, 3, 24)
        assets.append(
            asset | {"install_date": install_date, "expected_life_years": expected_life}
        )
        remaining_years[asset["asset_id"]] = max(2.5 / annual_loss - age, 0)
        for years_ago in range(1, 6) if i % 4 else []:
            score = round(5 - annual_loss * (age - years_ago) + rng.gauss(0, 0.1), 1)
            inspection_date = date(2026 - years_ago, 3, 24)
            inspections.append(
                asset | {"inspection_date": inspection_date, "condition_score": score}
            )

    tables = portfolio(
        spark, assets=[*assets, {"asset_id": "blank"}], inspections=inspections
    )
    predictions = learn_remaining_life(tables).toPandas().set_index("asset_id")
    assert predictions.drop(columns="asset_type").notna().all(axis=None)
    expected = pd.Series(remaining_years)
    mae = (predictions.remaining_years - expected).abs().mean()
    assert mae < 0.15 * (expected - expected.median()).abs().mean()


def test_remaining_life_score_forecast_outperforms_last_inspection_baseline(
    spark, medium_dir
):
    backtest_policy = replace(DEFAULT_POLICY, as_of=date(2023, 12, 31))
    predictions = learn_remaining_life(
        DataFolder(spark, medium_dir).portfolio, backtest_policy
    ).toPandas()
    columns, holdout_rows = run_sql(
        medium_dir,
        """SELECT asset_id, (max(inspection_date) - DATE '2023-12-31') / 365.25 AS years,
            arg_max(condition_score, inspection_date)::DOUBLE AS actual,
            arg_max(condition_score::DOUBLE, inspection_date) FILTER (year(inspection_date) < 2024)
                AS last_known
        FROM inspections WHERE condition_score BETWEEN 1 AND 5 AND year(inspection_date) < 2026
        GROUP BY 1 HAVING years > 1""",
    )
    joined = predictions.merge(pd.DataFrame(holdout_rows, columns=columns).dropna())
    forecast = (
        joined.estimated_score - joined.score_loss_per_year * joined.years
    ).clip(1, 5)
    mae = (forecast - joined.actual).abs().mean()
    assert mae < 0.9 * (joined.last_known - joined.actual).abs().mean()

"""Tests for inspector bias estimates, using a dense least squares fit as the reference."""

import re

import numpy as np
import pandas as pd
import pytest

from kerbstone.plans.learned import inspector_bias
from tests.builders import write_data_folder
from tests.comparison import collect_sorted_rows, run_sql

SCORES_SQL = """
SELECT asset_id, coalesce('is ' || asset_type, 'none') AS asset_type,
    translate(trim(inspector, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        AS name,
    (inspection_date - DATE '2024-01-01') / 365 AS years, condition_score::DOUBLE AS score
FROM inspections JOIN assets USING (asset_id)
WHERE inspection_date BETWEEN '2000-01-01' AND '2026-03-24' AND condition_score BETWEEN 1 AND 5
    AND name <> ''"""


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_biases_match_joint_least_squares_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    columns, rows = run_sql(data_dir, SCORES_SQL)
    scores = pd.DataFrame(rows, columns=columns)
    inspector_dummies, asset_dummies, type_dummies = (
        pd.get_dummies(scores[column], dtype=float)
        for column in ("name", "asset_id", "asset_type")
    )
    design = np.hstack(
        [inspector_dummies, asset_dummies, type_dummies.mul(scores.years, axis=0)]
    )
    ridge = np.diag(
        np.where(np.arange(design.shape[1]) < inspector_dummies.shape[1], 10, 1e-9)
    )
    coefficients = np.linalg.solve(design.T @ design + ridge, design.T @ scores.score)

    result = inspector_bias(spark, data_dir).toPandas().sort_values("inspector")
    assert list(result.inspector) == list(inspector_dummies.columns)
    assert list(result.inspection_count) == list(inspector_dummies.sum())
    assert list(result.mean_score) == pytest.approx(
        list(scores.groupby("name").score.mean())
    )
    assert list(result.bias) == pytest.approx(coefficients[: len(result)], abs=1e-4)


@pytest.fixture
def paired_dir(tmp_path):
    """Write ten assets inspected by A and B on the same day, with A scoring one point higher."""
    assets = [{"asset_id": f"asset {i}"} for i in range(10)]
    inspections = [
        asset
        | {
            "inspection_date": "2025-01-01",
            "inspector": inspector,
            "condition_score": score,
        }
        for asset in assets
        for inspector, score in (("A", 4), ("B", 3))
    ]
    return write_data_folder(tmp_path, {"assets": assets, "inspections": inspections})


def test_solver_iterations_do_not_shuffle_by_asset(
    spark, paired_dir, configure, monkeypatch, written_plans
):
    monkeypatch.setattr("kerbstone.sources.buckets._SMALLEST_BUCKET_BYTES", 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    biases = dict(
        collect_sorted_rows(inspector_bias(spark, paired_dir), "inspector", "bias")
    )
    assert biases == pytest.approx({"A": 0.25, "B": -0.25}, abs=1e-4)

    iteration_plans = [plan for plan in written_plans if " AS image" in plan]
    assert iteration_plans
    for plan in iteration_plans:
        # Expect two shuffles: the solver state and each task's partial sums per inspector.
        assert (
            re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["inspector"] * 2
        )


def test_biases_are_unchanged_when_inspectors_exceed_broadcast_limit(
    spark, paired_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr("kerbstone.models.inspector_bias._MAX_BROADCAST_INSPECTORS", 1)
    biases = dict(
        collect_sorted_rows(inspector_bias(spark, paired_dir), "inspector", "bias")
    )
    assert biases == pytest.approx({"A": 0.25, "B": -0.25}, abs=1e-4)


def test_result_is_empty_without_inspections(spark, empty_dir):
    assert inspector_bias(spark, empty_dir).collect() == []

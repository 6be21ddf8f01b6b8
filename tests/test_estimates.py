"""Test sketch estimates and the Markov projection against exact counts and matrix arithmetic."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbstone import DEFAULT_POLICY
from kerbstone.functions.scoring import condition_states
from kerbstone.operators import spend
from kerbstone.plans import condition_history, maintenance
from kerbstone.plans.condition_history_sql import CONDITION_TRANSITIONS
from kerbstone.plans.maintenance_sql import COSTED_ORDERS
from kerbstone.plans.sql_terms import state
from tests.builders import portfolio
from tests.comparison import assert_rows_equal, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(result, sorted_costs):
    assert result.work_orders == len(sorted_costs)
    for quantile, cost in [
        (0.5, result.p50_aud),
        (0.9, result.p90_aud),
        (0.99, result.p99_aud),
    ]:
        ranks = range(
            bisect_left(sorted_costs, cost) + 1, bisect_right(sorted_costs, cost) + 1
        )
        assert any(
            abs(rank - quantile * len(sorted_costs)) <= 0.001 * len(sorted_costs) + 1
            for rank in ranks
        )


def assert_approx_count(estimate, true_count):
    assert estimate >= 1
    assert abs(estimate - true_count) <= max(2, 0.05 * true_count)


def test_percentiles_are_observed_costs_within_rank_tolerance(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        f"""SELECT asset_type, maintenance_type, list(spend::DOUBLE ORDER BY spend)
        FROM ({COSTED_ORDERS}) WHERE spend IS NOT NULL GROUP BY ALL""",
    )
    percentiles = {
        row[:2]: row
        for row in maintenance.work_cost_percentiles(spark, data_dir).collect()
    }
    assert len(percentiles) == len(groups)
    for asset_type, maintenance_type, costs in groups:
        assert_quantiles(percentiles[asset_type, maintenance_type], costs)


def test_estimates_distinct_serviced_assets_per_month_and_trailing_year(
    spark, data_dir
):
    _, monthly_rows = run_sql(
        data_dir,
        """SELECT maintenance_type, year(work_date) * 12 + month(work_date), list(asset_id)
        FROM work_orders WHERE asset_id IS NOT NULL AND work_date IS NOT NULL GROUP BY ALL""",
    )
    serviced_assets = defaultdict(
        list,
        {
            (maintenance_type, month): assets
            for maintenance_type, month, assets in monthly_rows
        },
    )
    estimates = maintenance.serviced_assets_estimate(spark, data_dir).collect()
    assert len(estimates) == len(monthly_rows)
    for (
        maintenance_type,
        work_month,
        order_count,
        assets_in_month,
        assets_in_12m,
    ) in estimates:
        month = int(work_month[:4]) * 12 + int(work_month[5:])
        assert order_count == len(serviced_assets[maintenance_type, month])
        assert_approx_count(
            assets_in_month, len(set(serviced_assets[maintenance_type, month]))
        )
        trailing_year_assets = {
            asset
            for lag in range(12)
            for asset in serviced_assets[maintenance_type, month - lag]
        }
        assert_approx_count(assets_in_12m, len(trailing_year_assets))


def test_sketches_remain_accurate_on_large_groups(spark):
    num_rows, id_col = 200_000, F.col("id")
    key_columns = ["work_order_id", "linked_work_order_id", "asset_id"]
    df = spark.range(num_rows).withColumns(
        {
            **dict.fromkeys(key_columns, id_col.cast("string")),
            "maintenance_type": F.lit("Routine Servicing"),
            "work_date": F.make_date(F.lit(2025), id_col % 2 + 1, F.lit(1)),
            "amount_aud": (id_col * 7919 % num_rows).cast("decimal(18,2)"),
        }
    )
    (percentiles,) = spend.work_cost_percentiles(
        df, df, portfolio(spark).assets
    ).collect()
    assert_quantiles(percentiles, range(num_rows))
    february = (
        spend.serviced_assets_estimate(df).filter("work_month = '2025-02'").first()
    )
    assert_approx_count(february.assets_in_month, num_rows / 2)
    assert_approx_count(february.assets_in_12m, num_rows)


def test_projection_multiplies_current_state_counts_by_transition_matrix(
    spark, data_dir
):
    states = condition_states(DEFAULT_POLICY)
    _, current_states = run_sql(
        data_dir,
        f"""SELECT DISTINCT ON (asset_id) asset_type, {state("condition_score")}
        FROM assets JOIN inspections USING (asset_id)
        WHERE inspection_date IS NOT NULL AND condition_score IS NOT NULL
        ORDER BY inspection_date DESC, inspection_id DESC""",
    )
    state_counts = defaultdict(lambda: np.zeros(5))
    transition_matrices = defaultdict(lambda: np.zeros((5, 5)))
    for asset_type, current_state in current_states:
        state_counts[asset_type][states.index(current_state)] += 1
    for asset_type, from_state, to_state, _, probability in run_sql(
        data_dir, CONDITION_TRANSITIONS
    )[1]:
        transition_matrices[asset_type][
            states.index(from_state), states.index(to_state)
        ] = probability

    expected = []
    for asset_type, counts in state_counts.items():
        matrix = transition_matrices[asset_type] + np.diag(
            transition_matrices[asset_type].sum(axis=1) == 0
        )
        for years in range(21):
            projected = counts @ np.linalg.matrix_power(matrix, years)
            expected += [
                (asset_type, years, *pair)
                for pair in zip(states, projected, strict=True)
            ]
    assert_rows_equal(condition_history.condition_projection(spark, data_dir), expected)

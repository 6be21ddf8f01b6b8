"""Tests for report aggregations, using portfolios whose results can be verified by hand."""

from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from kerbstone import DEFAULT_POLICY, DataFolder
from kerbstone.operators import (
    audits,
    base,
    deterioration,
    kpis,
    renewal,
    rollups,
    spend,
)
from kerbstone.operators.condition import latest_condition
from kerbstone.plans.catalog import all_queries
from kerbstone.toolkit.workspace import materialised
from tests.awkward import generate_skewed_asset
from tests.builders import portfolio, write_data_folder
from tests.comparison import sort_rows, plain, collect_sorted_rows

ASSET = {"asset_id": "A", "asset_type": "Bridge", "replacement_value_aud": 1000}


def inspection(inspection_date, score, asset_id="A"):
    return {
        "asset_id": asset_id,
        "inspection_date": inspection_date,
        "condition_score": score,
    }


def make_repair_order(work_order_id, work_date="2025-01-10"):
    fields = {"asset_id": "A", "planned_unplanned": "Unplanned", "status": "Open"}
    return {"work_order_id": work_order_id, "work_date": work_date, **fields}


def line(amount, work_order_id=None, asset_id="A", cost_type="Operational"):
    fields = {"asset_id": asset_id, "cost_type": cost_type, "cost_date": "2025-01-20"}
    return {"amount_aud": amount, "linked_work_order_id": work_order_id, **fields}


def test_tied_inspections_and_multiple_locations_fan_out_asset_rows_and_costs(spark):
    tables = portfolio(
        spark,
        assets=[ASSET],
        locations=[{"asset_id": "A"}] * 2,
        inspections=[
            inspection("2024-05-01", 1),
            inspection("2025-05-01", 2),
            inspection("2025-05-01", 3),
        ],
        cost_lines=[line(10, "W1")],
    )
    columns = ("latest_condition_score", "total_cost_aud")
    assert collect_sorted_rows(base.asset_base(tables), *columns) == [
        (2, 10),
        (2, 10),
        (3, 10),
        (3, 10),
    ]
    assert collect_sorted_rows(base.asset_base(tables, ties="one"), *columns) == [
        (3, 10),
        (3, 10),
    ]
    assert collect_sorted_rows(audits.double_counted_assets(tables)) == [
        ("A", 2, 2, 4, 3000, 30)
    ]
    with pytest.raises(ValueError, match="ties"):
        latest_condition(tables.inspections, ties="some")


def test_only_analyst_table_includes_planned_capital_in_capital_cost(spark):
    lines = [line(100, cost_type="Capital"), line(900, cost_type="Capital Planned")]
    tables = portfolio(spark, assets=[ASSET], cost_lines=lines)
    assert collect_sorted_rows(base.asset_base(tables), "capital_cost_aud") == [(100,)]
    assert collect_sorted_rows(
        base.analyst_asset_table(tables), "capital_cost_aud"
    ) == [(1000,)]


def test_rollups_attribute_misbooked_cost_to_order_asset_or_line_asset(spark):
    tables = portfolio(
        spark, work_orders=[make_repair_order("W1")], cost_lines=[line(70, "W1", "B")]
    )
    orders_df = tables.work_orders
    lines_df = tables.cost_lines
    assert collect_sorted_rows(rollups.reactive_rollup(orders_df, lines_df)) == [
        ("A", 1, 70)
    ]
    assert collect_sorted_rows(rollups.spend_rollup(lines_df, orders_df)) == [
        ("B", 70, 70, 70, 0)
    ]
    differences = collect_sorted_rows(
        audits.reactive_spend_reconciliation(orders_df, lines_df)
    )
    assert differences == [("A", 70, 0, 70), ("B", 0, 70, -70)]


def test_monthly_volume_counts_order_once_per_cost_line(spark):
    orders = [make_repair_order("W1"), make_repair_order("W2")]
    tables = portfolio(spark, work_orders=orders, cost_lines=[line(5, "W1")] * 3)
    trend_df = spend.monthly_spend_trend(tables.work_orders, tables.cost_lines)
    assert collect_sorted_rows(trend_df) == [("2025-01", 4, 15, 15, 100)]
    assert collect_sorted_rows(
        rollups.maintenance_rollup(tables.work_orders), "work_order_count"
    ) == [(2,)]


def test_recent_rollup_date_filter_has_only_lower_bound(spark):
    orders = [
        make_repair_order("W1", "2023-12-31"),
        make_repair_order("W2", "2024-01-01"),
        make_repair_order("W3", "2027-01-01"),
    ]
    lines = [line(1, "W1"), line(10, "W2"), line(100, "W3")]
    tables = portfolio(spark, work_orders=orders, cost_lines=lines)
    recent_df = rollups.recent_reactive_rollup(tables.work_orders, tables.cost_lines)
    assert collect_sorted_rows(recent_df) == [("A", 110)]


def test_cost_line_with_non_empty_work_order_id_counts_as_maintenance(spark):
    lines = [line(1), line(10, ""), line(100, "  "), line(1000, "nowhere")]
    totals_df = rollups.cost_rollup(portfolio(spark, cost_lines=lines).cost_lines)
    assert collect_sorted_rows(
        totals_df, "total_cost_aud", "maintenance_spend_aud"
    ) == [(1111, 1100)]


def test_annual_trend_excludes_orphan_inspections(spark):
    inspections = [inspection("2025-01-01", 1), inspection("2025-06-01", 2.4)]
    orphan_inspection = inspection("2025-06-01", 1, asset_id="a")
    tables = portfolio(
        spark, assets=[ASSET], inspections=[*inspections, orphan_inspection]
    )
    trend_df = deterioration.annual_condition_trend(tables.inspections, tables.assets)
    assert collect_sorted_rows(trend_df) == [("2025", "Bridge", 1.7, 2)]


def test_undefined_share_is_null_in_analyst_kpis_and_zero_on_dashboard(spark):
    tables = portfolio(spark, assets=[{**ASSET, "status": "Retired"}])
    values = [row.value for row in kpis.kpi_summary(base.asset_base(tables)).collect()]
    assert values == ["1", "1000.00", "0.00", "0", "0.00", "0.00", "0.00", "0", "0.00"]
    assert kpis.portfolio_kpis(tables).first().reactive_maintenance_share_pct is None


def test_priority_register_breaks_ties_by_id_and_sorts_unscored_assets_last(spark):
    aged_asset = {**ASSET, "install_date": "2000-01-01", "expected_life_years": 50}
    tables = portfolio(
        spark,
        assets=[{**aged_asset, "asset_id": asset_id} for asset_id in "DCBA"],
        inspections=[inspection("2025-01-01", 2, asset_id) for asset_id in "BCD"],
        cost_lines=[line(1, asset_id="D", cost_type="Capital Planned")],
    )
    register_df = renewal.renewal_priority_register(base.asset_base(tables), length=3)
    assert [row.asset_id for row in register_df.collect()] == ["D", "B", "C"]


def test_condition_effect_treats_same_day_inspection_as_prior_and_skips_null_scores(
    spark,
):
    dated_scores = [
        ("2025-01-10", 2),
        ("2025-01-10", 2.5),
        ("2025-02-01", None),
        ("2031-01-01", 4),
    ]
    tables = portfolio(
        spark,
        inspections=[inspection(*dated_score) for dated_score in dated_scores],
        work_orders=[
            make_repair_order("W1"),
            make_repair_order("W2", "2025-01-09"),
            make_repair_order("W3", None),
        ],
    )
    effect_df = deterioration.work_order_condition_effect(
        tables.work_orders, tables.inspections
    )
    assert collect_sorted_rows(
        effect_df, "work_order_id", "before_score", "after_score", "score_change"
    ) == [
        ("W1", 2.5, 4, 1.5),
        ("W2", None, 2.5, None),
        ("W3", None, None, None),
    ]


def test_duplicate_postings_reference_smallest_cost_id(spark):
    lines = [line(5), line(5, ""), line(5), line(5, " "), line(-5), line(-5)]
    duplicates_df = audits.duplicate_cost_postings(
        portfolio(spark, cost_lines=lines).cost_lines
    )
    rows = collect_sorted_rows(duplicates_df, "cost_id", "original_cost_id")
    assert rows == [("K0001", "K0000"), ("K0002", "K0000")]


def test_summaries_reconcile_with_kpi_totals(spark, awkward_dir):
    base_df = materialised(base.asset_base(DataFolder(spark, awkward_dir).portfolio))
    kpi_values = {
        row.metric: Decimal(row.value) for row in kpis.kpi_summary(base_df).collect()
    }
    expected = (
        kpi_values["Total assets"],
        kpi_values["Planned capital pipeline (AUD)"],
    )
    for summary in (
        kpis.asset_type_summary(base_df).groupBy(),
        kpis.suburb_risk_summary(base_df).groupBy(),
        kpis.portfolio_drilldown(base_df).groupBy("place_level", "by_type"),
    ):
        totals = summary.sum("asset_count", "capital_pipeline_aud").collect()
        assert {tuple(row[-2:]) for row in totals} == {expected}


def test_repairs_are_uneconomic_when_annual_cost_exceeds_annualised_renewal(spark):
    policy = replace(DEFAULT_POLICY, recent_since=date(2022, 3, 25))
    tables = portfolio(
        spark,
        assets=[
            {**ASSET, "asset_id": asset_id, "expected_life_years": 20}
            for asset_id in "AB"
        ],
        work_orders=[
            make_repair_order("W1"),
            make_repair_order("W2") | {"asset_id": "B"},
            make_repair_order("W3", "2027-01-01"),
        ],
        cost_lines=[line(160, "W1"), line(80, "W2"), line(999, "W3")],
    )
    result_df = renewal.uneconomic_repairs(
        tables.assets, tables.work_orders, tables.cost_lines, policy
    )
    assert collect_sorted_rows(result_df) == [("A", "Bridge", 400, 20, 40, 10)]


def test_analyst_table_sorts_worst_condition_first(spark, awkward_dir):
    rows = base.analyst_asset_table(DataFolder(spark, awkward_dir).portfolio).collect()
    sort_keys = [
        (row.condition_score, -row.capital_cost_aud, row.asset_id) for row in rows
    ]
    assert plain(sort_keys) == sort_rows(sort_keys)


PAIRS = 10**10
BY_SUBURB = [("Ashby", PAIRS // 2), ("Brook", PAIRS // 2)]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("crowded"), generate_skewed_asset(100_000)
    )


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        (
            "kpi_summary",
            ["value"],
            [(str(PAIRS),), (f"{100 * PAIRS}.00",), ("3.00",), ("50.00",)],
        ),
        (
            "portfolio_kpis",
            ["total_assets", "poor_critical_assets"],
            [(PAIRS, PAIRS // 2)],
        ),
        ("asset_type_summary", ["asset_count", "avg_condition_score"], [(PAIRS, 3)]),
        ("suburb_risk_summary", ["suburb", "asset_count"], BY_SUBURB),
        ("suburb_flood_risk", ["suburb", "asset_count"], BY_SUBURB),
        ("portfolio_drilldown", ["suburb", "asset_count"], [(None, PAIRS), *BY_SUBURB]),
        (
            "renewal_programs",
            ["poor_critical_assets", "backlog_rank"],
            [(PAIRS // 2, 1)],
        ),
        (
            "renewal_priority_register",
            ["suburb", "priority_score"],
            [("Ashby", 97)] * 25,
        ),
        (
            "suburb_renewal_shortlist",
            ["suburb", "priority_score"],
            [("Ashby", 97), ("Brook", 97)],
        ),
        (
            "renewal_budget_schedule",
            ["priority_score", "renewal_estimate_aud"],
            [(97, 40)],
        ),
    ],
)
def test_summary_counts_ten_billion_row_fan_out_without_materialising_it(
    spark, crowded_dir, name, columns, expected
):
    assert Counter(expected) <= Counter(
        collect_sorted_rows(all_queries()[name](spark, crowded_dir), *columns)
    )

"""Tests for physical plan properties that keep queries fast on large tables."""

import re

import pytest

from kerbstone.plans.catalog import all_queries

REPORT_MODULES = (
    "analyst",
    "business_rules",
    "condition_history",
    "dashboard",
    "data_quality",
    "maintenance",
    "per_asset",
)
REPORTS = [
    name
    for name, query in all_queries().items()
    if query.__module__.endswith(REPORT_MODULES)
]


@pytest.fixture
def plan_of(spark, small_dir, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(name):
        all_queries()[name](spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_report_avoids_python_udfs_cross_joins_and_single_partition_bottlenecks(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)
    assert plan.count("BroadcastExchange") == plan.count("suburbs.parquet")
    for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "HashAggregate(keys=[], functions=[partial_" in exchange_child


def test_priority_register_uses_top_k_and_reuses_asset_partitioning(plan_of):
    plan = plan_of("renewal_priority_register")
    assert "TakeOrderedAndProject" in plan
    shuffle_keys = re.findall(r"Exchange \w+\((\w+)", plan)
    # Locations need one extra shuffle to prune them before the join.
    assert sorted(shuffle_keys) == ["asset_id"] * 6 + [
        "linked_work_order_id",
        "work_order_id",
    ]


def test_shortlist_applies_partial_limit_before_suburb_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit \[suburb.*25, Partial", plan_of("suburb_renewal_shortlist")
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("recent_reactive_rollup")
    assert "EqualTo(planned_unplanned,Unplanned)" in plan
    assert "GreaterThanOrEqual(work_date,2024-01-01)" in plan
    assert (
        "ReadSchema: struct<amount_aud:decimal(18,2),linked_work_order_id:string>"
        in plan
    )


def test_kpi_summary_scans_inspections_once_and_prunes_asset_name(plan_of):
    plan = plan_of("kpi_summary")
    assert plan.count("inspections.parquet") == 1
    assert "asset_name" not in plan


def test_analyst_table_sort_samples_shuffle_output_without_recomputing_joins(plan_of):
    plan = plan_of("analyst_asset_table")
    assert re.search(r"Exchange rangepartitioning.*\n.*Exchange hashpartitioning", plan)


def test_as_of_join_uses_single_window_and_no_join(plan_of):
    plan = plan_of("work_order_condition_effect")
    assert (plan.count("Window ["), plan.count("Join")) == (1, 0)


@pytest.mark.parametrize("name", ["annual_condition_trend", "fiscal_year_spend"])
def test_totals_are_aggregated_per_asset_before_join(plan_of, name):
    _, join_subtree = plan_of(name).split("Join", 1)
    assert re.search(r"HashAggregate\(keys=\[asset_id.*partial_", join_subtree)


def test_cost_lines_with_null_join_key_bypass_join(plan_of):
    join_branch, bypass_branch = plan_of("spend_rollup").split("work_orders.parquet")
    assert "IsNotNull(linked_work_order_id)" in join_branch
    assert "IsNull(linked_work_order_id)" in bypass_branch
    assert "Exchange" not in bypass_branch

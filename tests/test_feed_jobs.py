"""Tests for applying feeds: out-of-order batches, idempotency and recovery after interruption."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from kerbstone import DEFAULT_POLICY, DataFolder
from kerbstone.errors import DuplicateKeyError, UnsafeOutputError
from kerbstone.jobs import feeds
from kerbstone.jobs.store import PortfolioStore, StoredRegister
from kerbstone.operators import merging
from kerbstone.operators.base import asset_base
from kerbstone.operators.history import build_register_history
from kerbstone.plans import feed_loading_sql
from kerbstone.schemas import (
    ASSETS,
    COST_LINES,
    INSPECTIONS,
    LOCATIONS,
    REGISTERS,
    WORK_ORDERS,
)
from kerbstone.toolkit.workspace import materialised
from tests.builders import feed, portfolio, table
from tests.comparison import assert_matches_sql, physical_plan, collect_sorted_rows

KEYLESS_COST_RECORDS_SQL = """
SELECT DISTINCT * FROM cost_feed WHERE coalesce(trim(cost_id, ' '), '') = ''
"""


def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path, stop_at_write
):
    data = DataFolder(spark, awkward_dir)
    first_dir = str(tmp_path / "1")
    rerun_dir = str(tmp_path / "2")
    stop_at_write("cost_lines")
    with pytest.raises(InterruptedError):
        feeds.merge_feeds(data.portfolio, data.feeds, first_dir)
    audit_df = feeds.merge_feeds(data.portfolio, data.feeds, first_dir)
    assert_matches_sql(audit_df, awkward_dir, feed_loading_sql.MERGE_FEEDS)
    quarantined_df = DataFolder(spark, f"{first_dir}/quarantine").feed(COST_LINES)
    assert_matches_sql(quarantined_df, awkward_dir, KEYLESS_COST_RECORDS_SQL)

    merged = DataFolder(spark, first_dir).portfolio
    rerun_audit_df = feeds.merge_feeds(merged, data.feeds, rerun_dir)
    assert collect_sorted_rows(rerun_audit_df, "inserted", "updated") == [(0, 0)] * len(
        REGISTERS
    )
    for register, merged_df in merged.items():
        stored_df = spark.read.parquet(f"{rerun_dir}/{register.name}.parquet")
        assert (stored_df.schema, collect_sorted_rows(stored_df)) == (
            register.schema,
            collect_sorted_rows(merged_df),
        )
    with pytest.raises(UnsafeOutputError):
        feeds.merge_feeds(merged, data.feeds, first_dir)


def test_merge_raises_on_duplicate_register_key(spark, empty_dir, tmp_path):
    tables = portfolio(spark, assets=[{"asset_id": "A"}] * 2)
    with pytest.raises(DuplicateKeyError, match="'A' in 2 rows of assets"):
        feeds.merge_feeds(tables, DataFolder(spark, empty_dir).feeds, str(tmp_path))


def test_apply_handles_out_of_order_replayed_and_interrupted_batches(
    spark, awkward_dir, tmp_path, stop_at_write
):
    data = DataFolder(spark, awkward_dir)
    january_df = data.feed(COST_LINES).filter("month(exported_at) = 1")
    february_df = data.feed(COST_LINES).filter("month(exported_at) = 2")
    cost_register = StoredRegister(spark, str(tmp_path), COST_LINES)
    cost_register.seed(data.cost_lines)
    stop_at_write("cost_lines/0*2-")
    with pytest.raises(InterruptedError):
        cost_register.apply(february_df)

    cost_register = StoredRegister(spark, str(tmp_path), COST_LINES)
    assert collect_sorted_rows(cost_register.read()) == collect_sorted_rows(
        data.cost_lines
    )
    for batch_df in (february_df, january_df, january_df):
        cost_register.apply(batch_df)
    assert_matches_sql(
        cost_register.read_with_source(),
        awkward_dir,
        feed_loading_sql.UPSERT_COST_LINES,
    )
    assert_matches_sql(
        cost_register.quarantine.read(), awkward_dir, KEYLESS_COST_RECORDS_SQL
    )


def test_incremental_update_rebuilds_only_affected_assets(spark, tmp_path):
    def make_repair_order(work_order_id, asset_id):
        return {
            "work_order_id": work_order_id,
            "asset_id": asset_id,
            "planned_unplanned": "Unplanned",
        }

    def make_cost_line(asset_id, work_order_id):
        return {
            "cost_id": "C",
            "asset_id": asset_id,
            "linked_work_order_id": work_order_id,
            "amount_aud": "5",
        }

    def make_inspection(asset_id):
        return {
            "inspection_id": "I",
            "asset_id": asset_id,
            "inspection_date": "2025-01-01",
        }

    reassigned_types = ("site", "finding", "order", "line", "link")
    affected_ids = [
        f"{prefix} {row_type}"
        for row_type in reassigned_types
        for prefix in ("old", "new")
    ]
    unaffected_rows = [{"asset_id": f"other {i}"} for i in range(9000)]
    assets = [*({"asset_id": asset_id} for asset_id in affected_ids), *unaffected_rows]
    orders = [
        make_repair_order("W1", "old order"),
        make_repair_order("W2", "old link"),
        make_repair_order("W3", "new link"),
    ]
    misbooked_line = make_cost_line("other 1", "W1") | {"cost_id": "stays"}
    store = PortfolioStore(spark, str(tmp_path))
    store.seed(
        portfolio(
            spark,
            assets=[asset | {"install_date": "2016-03-24"} for asset in assets],
            locations=[
                {"location_id": "L", "asset_id": "old site", "suburb": "Ashby"},
                *unaffected_rows,
            ],
            inspections=[make_inspection("old finding"), *unaffected_rows],
            work_orders=[*orders, *unaffected_rows],
            cost_lines=[
                make_cost_line("old line", "W2"),
                misbooked_line,
                *unaffected_rows,
            ],
        )
    )
    updates = {
        ASSETS: {"asset_id": "brand new"},
        LOCATIONS: {"location_id": "L", "asset_id": "new site"},
        INSPECTIONS: make_inspection("new finding"),
        WORK_ORDERS: make_repair_order("W1", "new order"),
        COST_LINES: make_cost_line("new line", "W3"),
    }
    store.apply(
        {
            register: feed(spark, register, [record])
            for register, record in updates.items()
        }
    )

    rebuilt_rows = collect_sorted_rows(store.base.upserted_since(1), "asset_id")
    assert [asset_id for (asset_id,) in rebuilt_rows] == sorted(
        [*affected_ids, "brand new"]
    )
    assert collect_sorted_rows(store.base.read()) == collect_sorted_rows(
        asset_base(store.portfolio)
    )

    next_year_store = PortfolioStore(
        spark, str(tmp_path), replace(DEFAULT_POLICY, as_of=date(2027, 3, 24))
    )
    next_year_store.update_base()
    assert collect_sorted_rows(
        next_year_store.base.read().select("age_years").distinct()
    ) == [(None,), (11,)]


def test_refresh_aggregates_order_costs_once_and_writes_base_without_reshuffle(
    spark, tmp_path, written_plans
):
    order = {"work_order_id": "W", "asset_id": "A", "planned_unplanned": "Unplanned"}
    cost_line = {
        "cost_id": "C",
        "asset_id": "A",
        "linked_work_order_id": "W",
        "amount_aud": "5",
    }
    store = PortfolioStore(spark, str(tmp_path))
    store.seed(
        portfolio(
            spark,
            assets=[{"asset_id": "A"}],
            work_orders=[order],
            cost_lines=[cost_line],
        )
    )
    written_plans.clear()
    correction_df = feed(spark, COST_LINES, [cost_line | {"amount_aud": "7"}])
    store.refresh({COST_LINES: correction_df}, str(tmp_path / "reports"))

    assert collect_sorted_rows(store.base.read(), "asset_id", "reactive_cost_aud") == [
        ("A", 7)
    ]
    assert sum("keys=[linked_work_order_id" in plan for plan in written_plans) == 1
    (base_plan,) = [plan for plan in written_plans if "owner_department" in plan]
    assert "Exchange" not in base_plan[: base_plan.index("Join")]


def test_version_comparison_does_not_shuffle_latest_records(spark, configure):
    def materialise_latest(records):
        return materialised(
            merging.get_latest_records(feed(spark, ASSETS, records), ASSETS)
        )

    configure("spark.sql.autoBroadcastJoinThreshold", 5000)
    stored_df = materialise_latest({"asset_id": f"A{i}"} for i in range(20_000))
    versions = {"A1": 0, "A2": 2, "A3": 4, "new": 0}
    incoming_df = materialise_latest(
        {"asset_id": key, "record_id": version} for key, version in versions.items()
    )
    newer_df = merging.filter_newer_than_stored(incoming_df, stored_df, ASSETS)
    assert "Exchange hashpartitioning" not in physical_plan(newer_df)
    assert collect_sorted_rows(newer_df, "asset_id") == [("A3",), ("new",)]


def test_merge_scans_and_joins_register_once(spark, small_dir, as_if_large):
    data = DataFolder(spark, small_dir)
    latest_df = merging.get_latest_records(data.feed(COST_LINES), COST_LINES)
    plan = physical_plan(merging.merge(data.cost_lines, latest_df, COST_LINES))
    assert (plan.count("Join "), plan.count("FileScan")) == (1, 2)


@pytest.mark.parametrize("hot_key_rows", [3, 1000])
def test_history_creates_version_per_change_including_reverts(
    spark, configure, hot_key_rows
):
    configure("spark.kerbstone.hotKeyRows", hot_key_rows)
    timestamps = [
        datetime(2026, 1, 1, hour, minute) for hour in (8, 9, 11) for minute in (0, 30)
    ]
    statuses = [" Active", "Closed", "Closed", "Closed", "Active", ""]
    records = [{"asset_id": "A", "exported_at": timestamps[1], "status": "outranked"}]
    records += [
        {"asset_id": " A", "exported_at": timestamp, "status": status}
        for timestamp, status in zip(timestamps, statuses, strict=True)
    ]
    records += [{"asset_id": "B", "exported_at": timestamps[0]}, {"asset_id": " "}]
    stored_df = table(spark, ASSETS, [{"asset_id": "A", "status": "Active"}])
    history_df = build_register_history(stored_df, feed(spark, ASSETS, records), ASSETS)
    columns = (
        "asset_id",
        "version",
        "valid_from",
        "valid_to",
        "status",
        "changed_columns",
    )
    assert collect_sorted_rows(history_df, *columns) == [
        ("A", 1, None, timestamps[1], "Active", None),
        ("A", 2, timestamps[1], timestamps[4], "Closed", "status"),
        ("A", 3, timestamps[4], timestamps[5], "Active", "status"),
        ("A", 4, timestamps[5], None, "", "status"),
        ("B", 1, timestamps[0], None, None, None),
    ]

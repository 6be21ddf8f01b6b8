"""Test the built-in queries on small edge-case datasets against hand-calculated results."""

from datetime import date

import pytest

from kerbstone.functions.scoring import MONITOR
from kerbstone.plans.catalog import all_queries
from kerbstone.schemas import REGISTERS
from tests.builders import fill_missing_keys, write_data_folder
from tests.comparison import collect_sorted_rows

END_OF_LIFE_FIELDS = {"install_date": "1990-01-01", "expected_life_years": 10}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables and return sorted rows, optionally selecting columns."""

    def run_query(query_name, *columns, **tables):
        register_tables = {
            register.name: fill_missing_keys(register, tables.get(register.name, []))
            for register in REGISTERS
        }
        data_dir = write_data_folder(tmp_path, tables | register_tables)
        return collect_sorted_rows(all_queries()[query_name](spark, data_dir), *columns)

    return run_query


def asset(asset_id, kind="Bridge", value=1000, **more):
    return {
        "asset_id": asset_id,
        "asset_type": kind,
        "replacement_value_aud": value,
        **more,
    }


def site(asset_id, suburb=None, zone=None, **more):
    return {"asset_id": asset_id, "suburb": suburb, "flood_risk_zone": zone, **more}


def make_inspection(asset_id, score, day="2025-06-01", **more):
    return {
        "asset_id": asset_id,
        "condition_score": score,
        "inspection_date": day,
        **more,
    }


def order(order_id, asset_id="A", day="2025-01-10", flag="Unplanned", **more):
    fields = {"asset_id": asset_id, "work_date": day, "planned_unplanned": flag}
    return {"work_order_id": order_id, **fields, **more}


def line(amount, link=None, asset_id="A", **more):
    return {
        "amount_aud": amount,
        "linked_work_order_id": link,
        "asset_id": asset_id,
        **more,
    }


def make_planned_capital_line(amount, asset_id, **more):
    return line(amount, asset_id=asset_id, cost_type="Capital Planned", **more)


def test_work_order_costs_use_order_asset_id_and_default_missing_amounts_to_zero(run):
    assert run(
        "work_order_costs",
        *("work_order_id", "cost_id", "asset_id", "amount_aud"),
        work_orders=[order("W1"), order("W2")],
        cost_lines=[line(-10, "W1", "B"), line(None, "W1"), line(7, "w2")],
    ) == [("W1", "K0000", "A", -10), ("W1", "K0001", "A", 0), ("W2", None, "A", 0)]


def test_asset_type_kpis_fan_out_on_tied_inspections_but_not_locations(run):
    assert run(
        "asset_type_kpis",
        assets=[asset("A"), asset("B")],
        locations=[site("A")] * 2,
        inspections=[
            make_inspection("A", 2.4),
            make_inspection("A", 2.5),
            make_inspection("A", 1, "2020-01-01"),
        ],
        work_orders=[order("W1", "B")],
        cost_lines=[
            line(10, "W1"),
            line(5, "gone"),
            make_planned_capital_line(100, "B"),
        ],
    ) == [("Bridge", 3, 2.45, 1, 30, 20, 100)]


def test_flood_risk_counts_joined_rows_and_excludes_uninspected_assets(run):
    ratings = {2: "High", 2.5: "high", None: "Critical"}
    assert run(
        "suburb_flood_risk",
        assets=[asset("A"), asset("B")],
        locations=[site("A", "Ashby", "High")] * 2 + [site("B", "Brook", "Low")],
        inspections=[
            make_inspection("A", score, risk_rating=rating)
            for score, rating in ratings.items()
        ],
        work_orders=[order("W1")],
        cost_lines=[line(10, "W1", "B")],
    ) == [("Ashby", "High", 6, 2.25, 4, 60)]


def test_structures_are_rated_critical_and_network_assets_high_in_key_centres(run):
    assert run(
        "assign_criticality",
        *("asset_id", "criticality"),
        assets=[asset("A"), asset("B", "Road Segment"), asset("C", "Footpath")],
        locations=[site("B", "Ashby"), site("B", "ashby"), site("C", "Ashby")],
        suburbs=[{"suburb": "Ashby", "key_centre": True}],
    ) == [("A", "Critical"), ("B", "High"), ("B", "Medium"), ("C", "Medium")]


def test_flood_zone_lower_bounds_are_inclusive(run):
    assert run(
        "classify_flood_exposure",
        *("asset_id", "exposure", "flood_risk_zone"),
        assets=[asset("A"), asset("B", "Footpath")],
        locations=[
            site("A", "Ashby"),
            site("A", "Brook"),
            site("A", "Cove"),
            site("B", "Brook"),
        ],
        suburbs=[
            {"suburb": "Ashby", "flood_bias": 0.56},
            {"suburb": "Brook", "flood_bias": 0.26},
        ],
    ) == [
        ("A", None, None),
        ("A", 0.38, "Moderate"),
        ("A", 0.68, "High"),
        ("B", 0.26, "Low"),
    ]


def test_maintenance_demand_increases_below_condition_threshold(run):
    assert run(
        "maintenance_demand",
        *(
            "condition_score",
            "maintenance_factor",
            "reactive_probability",
            "expected_orders",
        ),
        assets=[
            asset("A"),
            asset("B", "Footpath"),
            asset("C", "Boat Ramp"),
            asset("D"),
        ],
        inspections=[
            make_inspection("A", 2.6),
            make_inspection("A", 2.5),
            make_inspection("B", 5),
            make_inspection("C", 1),
        ],
    ) == [
        (1, None, 0.58, None),
        (2.5, 1.945, 0.31, 6),
        (2.6, 1.89, 0.292, 4),
        (5, 0.95, 0.18, 2),
    ]


def test_contractor_is_required_above_sixteen_hours_or_for_structures(run):
    assert run(
        "classify_work_orders",
        assets=[asset("A")],
        work_orders=[
            order("W1", "gone", maintenance_type="Minor Renewal", labor_hours=16),
            order("W2", "gone", maintenance_type="Reactive Repair", labor_hours=16.1),
            order("W3", maintenance_type="Storm Clean-up"),
        ],
    ) == [
        ("W1", "Planned", "No", "Capital", "Operating Budget"),
        ("W2", "Unplanned", "Yes", "Operational", "Reactive Maintenance Reserve"),
        ("W3", None, "Yes", None, None),
    ]


def test_critical_assets_have_higher_renewal_score_threshold(run):
    assert run(
        "renewal_candidates",
        *("asset_id", "condition_score", "likelihood", "renewal_estimate_aud"),
        assets=[
            asset("A", value=100.04),
            asset("B", value=None, criticality="Critical"),
        ],
        inspections=[
            make_inspection("A", 2.2),
            make_inspection("A", 2.3),
            make_inspection("B", 2.6),
            make_inspection("B", 2.7),
        ],
    ) == [("A", 2.2, 1, 40.02), ("B", 2.6, 0.55, None)]


def test_condition_change_is_difference_of_rounded_means(run):
    earlier = [make_inspection("A", score, "2022-12-31") for score in (3, 3, 3, 3.1)]
    later = [make_inspection("A", score) for score in (2, 2, 2.1)]
    assert run(
        "condition_change",
        assets=[asset("A"), asset("B", "Footpath")],
        inspections=[
            *earlier,
            *later,
            make_inspection("A", 5, "2023-01-01"),
            make_inspection("B", 4),
        ],
    ) == [("Bridge", 3.03, 2.03, -1), ("Footpath", None, 4, None)]


def test_no_alert_when_reactive_share_rounds_to_fifty_percent(run):
    unplanned_by_date = {
        "2025-01-01": 500,
        "2025-02-01": 500.05,
        "2025-03-01": 500.04,
        None: 900,
    }
    costs = {
        (day, flag): amount if flag == "Unplanned" else round(1000 - amount, 2)
        for day, amount in unplanned_by_date.items()
        for flag in ("Unplanned", "Planned")
    }
    assert run(
        "reactive_share_alerts",
        work_orders=[order(str(order_key), "A", *order_key) for order_key in costs],
        cost_lines=[
            line(amount, str(order_key)) for order_key, amount in costs.items()
        ],
    ) == [("2025-02", 2, 1000, 50.01)]


def test_tied_asset_types_share_rank_and_skip_next_rank(run):
    assert run(
        "renewal_programs",
        assets=[asset("A"), asset("B", "Footpath"), asset("C", None)],
        inspections=[make_inspection("A", 2), make_inspection("B", 2)],
        cost_lines=[make_planned_capital_line(5, "C")],
    ) == [
        (None, 0, 5, 3, 1, "Service backlog program"),
        ("Bridge", 1, 0, 1, 2, "High-value capital program"),
        ("Footpath", 1, 0, 1, 2, "Service backlog program"),
    ]


def test_map_grid_floors_coordinates_and_deduplicates_assets_per_cell(run):
    points = [
        (-30.001, 141.009, "High"),
        (-30.01, 141, "Low"),
        (-30, 141, "Low"),
        (0, 0, "High"),
    ]
    assert run(
        "condition_map_grid",
        assets=[asset("A")],
        locations=[
            site("A", zone=zone, latitude=lat, longitude=lon)
            for lat, lon, zone in points
        ],
        inspections=[make_inspection("A", 5), make_inspection("A", 2)],
    ) == [(-3001, 14100, 1, 2, 1, 1), (-3000, 14100, 1, 2, 1, 0)]


def test_condition_transitions_compare_year_end_states_of_consecutive_years(run):
    scores = {"2020-01-01": 1, "2020-12-31": 3.5, "2021-01-01": 4.4, "2022-01-01": 3.4}
    assert run(
        "condition_transitions",
        assets=[asset("A")],
        inspections=[
            *(make_inspection("A", score, day) for day, score in scores.items()),
            make_inspection("A", 1),
        ],
    ) == [("Bridge", "Good", "Fair", 1, 0.5), ("Bridge", "Good", "Good", 1, 0.5)]


def test_deterioration_rate_requires_two_distinct_dates_and_ignores_placeholders(run):
    scores = {"2020-01-01": 5, "2024-01-01": 3, "1900-01-01": 1, "2022-01-01": 9.9}
    same_day = [make_inspection("B", 2), make_inspection("B", 3)]
    assert run(
        "deterioration_rates",
        assets=[asset("A"), asset("B")],
        inspections=[
            *(make_inspection("A", score, day) for day, score in scores.items()),
            *same_day,
        ],
    ) == [
        ("A", "Bridge", 2, date(2020, 1, 1), date(2024, 1, 1), 4, pytest.approx(-0.5))
    ]


def test_quarter_end_backlog_uses_latest_inspection_even_with_null_score(run):
    assert run(
        "quarter_end_backlog",
        assets=[asset("A")],
        inspections=[
            make_inspection("A", 2, "2025-06-30"),
            make_inspection("A", None, "2025-10-01"),
        ],
    ) == [
        (date(2025, 6, 30), "Bridge", 1, 2, 1, 1000),
        (date(2025, 9, 30), "Bridge", 1, 2, 1, 1000),
        (date(2025, 12, 31), "Bridge", 1, None, 0, 0),
    ]


def test_inspection_becomes_overdue_the_day_after_cycle_ends(run):
    inspection_dates = {
        "A": "2025-03-24",
        "B": "2025-03-23",
        "C": "2025-09-21",
        "D": "2026-03-25",
    }
    assert run(
        "overdue_inspections",
        *("asset_id", "cycle_days", "days_overdue"),
        assets=map(asset, inspection_dates),
        locations=[site("C", zone="Low"), site("C", zone="High")],
        inspections=[
            make_inspection(asset_id, None, day)
            for asset_id, day in inspection_dates.items()
        ],
    ) == [("B", 365, 1), ("C", 183, 1), ("D", 365, None)]


def test_orphan_references_are_classified_as_missing_padded_or_unknown(run):
    assert run(
        "orphan_references",
        *("table_name", "referenced_id", "problem"),
        assets=[asset("A")],
        locations=map(site, ["A", " A ", "a", None]),
        cost_lines=[line(1, link) for link in (None, "", " ")],
    ) == [
        ("cost_lines", " ", "missing"),
        ("locations", None, "missing"),
        ("locations", " A ", "padded"),
        ("locations", "a", "unknown"),
    ]


def test_blank_and_suspect_values_are_counted_separately(run):
    fault_counts = run(
        "register_value_faults",
        assets=[asset(str(kind), kind) for kind in ("Bridge", "bridge", " ", None)],
        inspections=[make_inspection("A", score) for score in (1, 5, 0, 9.9, None)],
    )
    assert ("assets", "asset_type", 4, 2, 1) in fault_counts
    assert ("inspections", "condition_score", 5, 1, 2) in fault_counts


def test_sustained_reactive_share_uses_rolling_twelve_month_window(run):
    flags_by_date = {
        "2024-01-31": "Unplanned",
        "2024-12-01": "Planned",
        "2025-01-01": "Planned",
    }
    assert run(
        "sustained_reactive_share",
        work_orders=[
            order(day, day=day, flag=flag) for day, flag in flags_by_date.items()
        ],
        cost_lines=map(line, (35, 65, 35), flags_by_date),
    ) == [
        (None, "2024-01", 35, 35, 100, "review"),
        (None, "2024-12", 100, 35, 35, "watch"),
        (None, "2025-01", 100, 0, 0, "ok"),
    ]


def test_preventive_coverage_requires_planned_work_in_prior_year(run):
    planned_orders = [
        order("P1", "A", "2024-12-31", "Planned"),
        order("P2", "B", "2025-01-01", "Planned"),
    ]
    assert run(
        "preventive_coverage",
        assets=map(asset, "ABC"),
        work_orders=[*planned_orders, order("W1", "B"), order("W2", "A", "2024-12-31")],
        cost_lines=[line(0.01, "W1"), line(1, "W1"), line(9, "W2")],
    ) == [
        ("Bridge", False, 2, 66.67, 1, 1.01, 0.51),
        ("Bridge", True, 1, 33.33, 0, 0, 0),
    ]


def test_work_order_cost_equal_to_estimate_is_not_an_overrun(run):
    # Estimate: (10 hours * 110 per hour + 1,450 materials) * 1.55 bridge multiplier = 3,952.50.
    order_fields = {
        "maintenance_type": "Reactive Repair",
        "labor_hours": 10,
        "contractor_used": "No",
    }
    assert run(
        "work_cost_variance",
        assets=[asset("A")],
        work_orders=[
            order(order_id, **order_fields) for order_id in ("W1", "W2", "W3")
        ],
        cost_lines=[
            line(3952.5, "W1"),
            line(5000, "W2"),
            line(-257, "W2"),
            line(None, "W3"),
        ],
    ) == [("Bridge", "Reactive Repair", 2, 7905, 8695.5, 10, 1)]


def test_fiscal_year_ends_on_june_30(run):
    june_lines = [
        line(1, cost_type="Operational"),
        line(-20, cost_type="Capital"),
        line(300),
    ]
    july_line = make_planned_capital_line(4000, "gone", cost_date="2025-07-01")
    assert run(
        "fiscal_year_spend",
        assets=[asset("A", owner_department="Roads")],
        cost_lines=[
            *(cost_line | {"cost_date": "2025-06-30"} for cost_line in june_lines),
            july_line,
        ],
    ) == [
        ("FY2025", "Roads", None, 3, 1, -20, 0, 300, 281),
        ("FY2026", None, None, 1, 0, 0, 4000, 0, 4000),
    ]


def test_renewal_shortlist_keeps_highest_priority_row_per_asset(run):
    assert run(
        "suburb_renewal_shortlist",
        assets=[asset(asset_id, **END_OF_LIFE_FIELDS) for asset_id in "ABCD"],
        locations=[
            *(site(asset_id, "Ashby") for asset_id in "ABCD"),
            site("C", "Ashby", "High"),
        ],
        inspections=[
            *(make_inspection(asset_id, 2) for asset_id in "ABC"),
            make_inspection("C", 5),
            make_inspection("C", None),
        ],
        cost_lines=[make_planned_capital_line(1, "B")],
    ) == [("Ashby", 1, "C", 108, 0), ("Ashby", 2, "B", 97, 1), ("Ashby", 3, "A", 97, 0)]


def test_unscored_assets_are_ranked_by_modelled_condition(run):
    # A bridge loses 1.9 condition points by half its expected life: 5.1 - 1.9 - 0.35 rounds to 2.9.
    asset_fields = {
        "install_date": "2006-03-24",
        "expected_life_years": 40,
        "criticality": "Medium",
    }
    assert run(
        "uninspected_asset_priorities",
        assets=[asset(asset_id, **asset_fields) for asset_id in "ABC"],
        locations=[site("A", zone="Low")],
        inspections=[
            make_inspection("A", None),
            make_inspection("A", 1, None),
            make_inspection("C", 3),
        ],
    ) == [("A", "K0000", 2.9, 63.65, MONITOR), ("B", None, None, None, MONITOR)]


def test_funding_gap_reports_shortfalls_and_planned_capital_without_renewal_need(run):
    assert run(
        "renewal_funding_gap",
        assets=[asset("A", criticality="Critical"), asset("B"), asset("C")],
        inspections=[make_inspection("A", 2.6), make_inspection("C", 2.3)],
        cost_lines=[
            make_planned_capital_line(100, "A"),
            make_planned_capital_line(50, "B"),
            make_planned_capital_line(5, "C"),
            make_planned_capital_line(-5, "C"),
        ],
    ) == [("A", 2.6, 0.55, 220, 100, 120), ("B", None, 0, 0, 50, -50)]


def test_assets_past_end_of_life_are_grouped_into_reporting_year(run):
    life_years_by_asset = {"A": 10, "B": 26, "C": 27, "D": 0}
    assert run(
        "end_of_life_profile",
        assets=[
            asset(asset_id, install_date="2000-12-31", expected_life_years=life_years)
            for asset_id, life_years in life_years_by_asset.items()
        ],
    ) == [
        ("Bridge", None, 1, 1000, None),
        ("Bridge", 2026, 2, 2000, 2000),
        ("Bridge", 2027, 1, 1000, 3000),
    ]


def test_flood_review_counts_distinct_exposed_assets_per_suburb(run):
    assert run(
        "flood_resilience_review",
        assets=[asset("A", "Drainage Line", 300), asset("B"), asset("C")],
        locations=[
            *(site(asset_id, "Ashby", "High") for asset_id in "AAB"),
            site("C", "Ashby"),
        ],
        inspections=[
            make_inspection("A", 2.4),
            make_inspection("B", 2.5, "2026-01-01"),
            make_inspection("C", 1),
        ],
    ) == [("Ashby", 2, 1300, 1, 300, 1, 1)]


def make_allocations(amounts_by_year):
    return [
        {"fiscal_year": fiscal_year, "amount_aud": amount}
        for fiscal_year, amount in amounts_by_year.items()
    ]


def test_backlog_carries_over_but_unspent_budget_does_not(run):
    budgets = {
        "FY2026": 9,
        "fy27 ": 350,
        "2026-27": -50,
        "FY2028": 900,
        "FY2029": 150,
        "tbc": 7,
    }
    asset_due_fy2029 = asset("B", install_date="2018-07-01", expected_life_years=10)
    capital_cost_line = line(4, cost_type="Capital", cost_date="2026-06-30")
    assert run(
        "capital_budget_outlook",
        capital_budgets=make_allocations(budgets),
        assets=[asset("A", **END_OF_LIFE_FIELDS), asset_due_fy2029, asset("C")],
        cost_lines=[
            capital_cost_line,
            make_planned_capital_line(6, "A", cost_date="2026-07-01"),
        ],
    ) == [
        (None, 7, 0, 0, 0, None),
        ("FY2026", 9, 4, 0, 0, None),
        ("FY2027", 300, 0, 6, 400, 100),
        ("FY2028", 900, 0, 0, 0, 0),
        ("FY2029", 150, 0, 0, 400, 250),
    ]


def test_renewal_schedule_skips_years_without_budget(run):
    replacement_values = {"A": 1000, "B": 1000, "C": 5000, "D": 1000, "E": 1000}
    assert run(
        "funded_renewal_schedule",
        *("asset_id", "fiscal_year"),
        capital_budgets=make_allocations({"FY2027": 500, "FY2028": -1, "FY2029": 800}),
        assets=[
            asset(asset_id, value=value, **END_OF_LIFE_FIELDS)
            for asset_id, value in replacement_values.items()
        ],
        inspections=[make_inspection(asset_id, 2) for asset_id in replacement_values],
    ) == [("A", "FY2027"), ("B", "FY2029"), ("C", None), ("D", "FY2029"), ("E", None)]

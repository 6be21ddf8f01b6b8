"""Test the publish and import jobs for CSV registers, and their CLI commands."""

import csv
from decimal import Decimal

import pytest

from kerbstone import DataFolder, cli
from kerbstone.errors import DuplicateKeyError, MissingColumnError
from kerbstone.jobs import dashboard, exchange
from kerbstone.operators.base import asset_base
from kerbstone.schemas import COST_LINES, REGISTERS
from tests.awkward import generate_edge_case_tables
from tests.builders import write_data_folder
from tests.comparison import collect_sorted_rows, run_sql, sql_statements


@pytest.fixture
def tables():
    """Return the edge-case registers with empty strings as nulls so they round-trip through CSV."""
    return {
        register.name: [
            {name: None if value == "" else value for name, value in row.items()}
            for row in generate_edge_case_tables()[register.name]
        ]
        for register in REGISTERS
    }


def write_inputs(input_dir, tables, without=None):
    """Write one CSV per register, named by its alias, with reversed columns and an extra column."""
    input_dir.mkdir(exist_ok=True)
    for register in REGISTERS:
        header = [
            "remarks",
            *(name for name in reversed(register.columns) if name != without),
        ]
        with (input_dir / f"{register.alias}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, header, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(tables.get(register.name, []))
    return str(input_dir)


def read_report(report_dir, pattern="*.csv"):
    headers, records = set(), []
    for path in sorted(report_dir.glob(pattern)):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        headers.add(tuple(header))
        records += rows
    return headers, records


def test_publish_retry_after_interruption_writes_all_reports(
    spark, tmp_path, tables, monkeypatch
):
    input_dir = write_inputs(tmp_path / "in", tables)
    output_dir = tmp_path / "new" / "reports"
    original_write_csv = dashboard.write_csv_file

    def write_partial_and_fail(df, report_dir, name):
        original_write_csv(spark.range(3), report_dir, name)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(dashboard, "write_csv_file", write_partial_and_fail)
        dashboard.publish_dashboard(spark, input_dir, str(output_dir))
    manifest = dashboard.publish_dashboard(spark, input_dir, str(output_dir)).collect()

    assert {f"{row.report}.csv" for row in manifest} == {
        path.name for path in output_dir.iterdir()
    }
    assert len(manifest) == 6
    parquet_dir = write_data_folder(tmp_path / "parquet", tables)
    for report, row_count, control_total in manifest:
        columns, rows = run_sql(parquet_dir, sql_statements()[report])
        expected_records = [
            ["" if value is None else str(value) for value in row] for row in rows
        ]
        assert read_report(output_dir, f"{report}.csv") == (
            {tuple(columns)},
            expected_records,
        )
        control_index = columns.index(dashboard.CONTROL_COLUMNS[report])
        assert row_count == len(rows)
        assert control_total == sum(Decimal(row[control_index] or 0) for row in rows)


def test_work_order_costs_are_aggregated_once_for_all_reports(
    spark, awkward_dir, tmp_path, written_plans
):
    dashboard.export_reports(DataFolder(spark, awkward_dir).portfolio, str(tmp_path))
    assert sum("keys=[linked_work_order_id" in plan for plan in written_plans) == 1


@pytest.mark.parametrize(
    "job", [dashboard.publish_dashboard, exchange.import_sql_tables]
)
def test_job_fails_on_invalid_input_before_writing(spark, tmp_path, tables, job):
    output_dir = tmp_path / "out"
    with pytest.raises(MissingColumnError, match="labor_hours"):
        job(
            spark,
            write_inputs(tmp_path / "in", tables, without="labor_hours"),
            str(output_dir),
        )
    tables["cost_lines"].append({"cost_id": "C7"})
    with pytest.raises(DuplicateKeyError, match="'C7' in 2 rows of cost_lines"):
        job(spark, write_inputs(tmp_path / "in", tables), str(output_dir))
    assert not list(output_dir.glob("*"))


def test_import_overwrites_existing_tables_and_is_queryable(spark, tmp_path, tables):
    old_input_dir = write_inputs(tmp_path / "few", {"cost_lines": [{"cost_id": "old"}]})
    for table_dir in ("elsewhere", "tables"):
        exchange.import_sql_tables(spark, old_input_dir, str(tmp_path / table_dir))
    input_dir = write_inputs(tmp_path / "in", tables)
    profile = exchange.import_sql_tables(spark, input_dir, str(tmp_path / "tables"))

    cost_lines = tables["cost_lines"]
    for name in ("kerbstone.cost_lines", "cost_lines", "cost"):
        assert spark.table(name).schema == COST_LINES.schema
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == len(cost_lines)
    assert collect_sorted_rows(profile) == sorted(
        (
            register.name,
            column,
            position,
            len(rows),
            sum(row[column] is not None for row in rows),
        )
        for register in REGISTERS
        for rows in [tables[register.name]]
        for position, column in enumerate(register.columns, start=1)
    )


def test_cli_lists_runs_and_saves_queries(spark, awkward_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "renewal_priority_register" in capsys.readouterr().out

    options = ["--as-of", "2036-03-24", "--save", str(tmp_path)]
    assert cli.main(["run", "asset_lifecycle", awkward_dir, *options]) == 0
    _, records = read_report(tmp_path / "asset_lifecycle")
    assert {
        age for _, install_date, _, age, _ in records if install_date == "2006-03-24"
    } == {"30.0"}

    assert (
        cli.main(
            ["sql", awkward_dir, "SELECT count(DISTINCT asset_id) FROM asset_base"]
        )
        == 0
    )
    assert " 80|" in capsys.readouterr().out


def test_cli_reports_invalid_input_in_one_line(spark, tmp_path, capsys):
    input_dir = write_inputs(tmp_path / "in", {}, without="ward")
    assert cli.main(["publish", input_dir, str(tmp_path / "out")]) == 1
    assert capsys.readouterr().err.endswith(
        "locations.csv lacks locations column ward\n"
    )
    assert cli.main(["run", "cost_rollup", input_dir]) == 1
    assert capsys.readouterr().err.endswith("cost_lines.parquet\n")


def test_cleaned_registers_load_as_data_folder(spark, tmp_path):
    raw_tables = {
        "assets": [{"asset_id": " A "}, {"asset_id": " "}],
        "locations": [{"location_id": "L", "asset_id": "A", "flood_risk_zone": "HIGH"}],
    }
    assert (
        cli.main(
            ["clean", write_inputs(tmp_path / "in", raw_tables), str(tmp_path / "data")]
        )
        == 0
    )
    base_df = asset_base(DataFolder(spark, str(tmp_path / "data")).portfolio)
    assert collect_sorted_rows(base_df, "asset_id", "flood_risk_zone") == [
        ("A", "High")
    ]

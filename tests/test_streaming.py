"""Tests that streaming jobs match batch results regardless of micro-batch splits or restarts."""

import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from kerbstone import DataFolder
from kerbstone.errors import UnsafeOutputError
from kerbstone.plans.catalog import all_queries
from kerbstone.schemas import COST_LINES, INSPECTIONS, WORK_ORDERS
from kerbstone.sources.buckets import Buckets
from kerbstone.streaming.cost_ingest import CostIngest
from kerbstone.streaming.latest_condition import LatestCondition
from kerbstone.streaming.order_cost_match import OrderCostMatch
from kerbstone.streaming.repeat_failures import RepeatFailures
from kerbstone.toolkit.workspace import materialised
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    SCHEMAS,
    append_parquet_file,
    feed,
    make_dataframe,
    table,
    write_data_folder,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows, sql_statements

# Job name -> (streaming source tables, output table where a write failure is injected).
JOBS = {
    "stream_cost_ingest": (["cost_feed"], "quarantine"),
    "stream_latest_condition": (["inspections"], "condition"),
    "stream_monthly_reactive_share": (["cost_lines"], "months"),
    "stream_order_cost_match": (["work_orders", "cost_lines"], "waiting"),
    "stream_repeat_failures": (["work_orders"], "episodes"),
}


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_out_of_order_input_failure_and_replay(
    spark, tmp_path, stop_at_write, name
):
    streamed_tables, failing_table = JOBS[name]
    tables = generate_edge_case_tables(seed=1)
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    for table_name, rows in tables.items():
        random.Random(table_name).shuffle(rows)
        if table_name not in streamed_tables:
            append_parquet_file(data_dir, table_name, rows)

    def write_batch(batch_index):
        for table_name in streamed_tables:
            append_parquet_file(
                data_dir, table_name, tables[table_name][batch_index::3]
            )

    def run_job():
        return all_queries()[name](spark, str(data_dir), output_dir=str(job_dir))

    write_batch(0)
    run_job()
    write_batch(1)
    stop_at_write(f"job/{failing_table}/")
    with pytest.raises(StreamingQueryException, match="stopped while writing"):
        run_job()
    write_batch(2)
    run_job()
    # Simulate a crash after the table updates but before Spark commits the batch to the checkpoint.
    for commit_file in ("2", ".2.crc"):
        (job_dir / "progress" / "commits" / commit_file).unlink()
    assert_matches_sql(run_job(), str(data_dir), sql_statements()[name])


@pytest.mark.parametrize("name", JOBS)
def test_supports_date_partitioned_input(spark, tmp_path, name):
    date_columns = {"inspections": "inspection_date", "work_orders": "work_date"}
    date_columns |= {"cost_lines": "cost_date", "cost_feed": "exported_at"}
    tables = generate_edge_case_tables()
    date_prefixes = ("2024-01", "2024-03", "2026", "None")
    for table_name, column in date_columns.items():
        rows = [
            row
            for row in tables[table_name]
            if str(row[column]).startswith(date_prefixes)
        ]
        path = str(tmp_path / "by date" / f"{table_name}.parquet")
        make_dataframe(spark, SCHEMAS[table_name], rows).coalesce(1).write.parquet(
            path, partitionBy=column
        )
        tables[table_name] = rows
    result_df = all_queries()[name](spark, str(tmp_path / "by date"))
    assert not result_df.isEmpty()
    assert_matches_sql(
        result_df, write_data_folder(tmp_path / "flat", tables), sql_statements()[name]
    )


def test_cost_line_is_buffered_until_work_order_arrives(spark, tmp_path):
    job = OrderCostMatch(spark, str(tmp_path))

    def apply_batch(tag, orders=(), lines=()):
        orders = [
            {"work_order_id": order_id, "work_date": "2025-01-01"}
            for order_id in orders
        ]
        columns = ("cost_id", "linked_work_order_id", "cost_date")
        lines = [dict(zip(columns, line, strict=True)) for line in lines]
        input_dfs = table(spark, WORK_ORDERS, orders), table(spark, COST_LINES, lines)
        job.apply(job.interleave(*input_dfs), tag)
        stored_tables = (job.waiting, job.unlinked, job.matches)
        return [
            sorted(row.cost_id for row in stored_table.read().collect())
            for stored_table in stored_tables
        ]

    early_lines = [("day 90", "W1", "2025-04-01"), ("day 91", "W1", "2025-04-02")]
    early_lines += [("stray", "W2", "2025-01-01"), ("blank", " ", "2025-01-01")]
    assert apply_batch("lines", lines=early_lines) == [
        ["day 90", "day 91", "stray"],
        ["blank"],
        [],
    ]
    assert apply_batch("order", orders=["W1"]) == [["stray"], ["blank"], ["day 90"]]
    assert apply_batch("odd", orders=[" "])[-1] == ["blank", "day 90"]
    assert apply_batch("more", lines=[("second", "W2", "2025-01-02")])[0] == [
        "second",
        "stray",
    ]
    pending_ids, _, matched_ids = apply_batch(
        "last", orders=["W2"], lines=[("third", "W2", "2025-01-03")]
    )
    assert (pending_ids, matched_ids) == (
        [],
        ["blank", "day 90", "second", "stray", "third"],
    )


def test_work_order_reads_only_matching_bucket_of_pending_lines(
    spark, tmp_path, monkeypatch
):
    job = OrderCostMatch(spark, str(tmp_path))
    line_count = 30_000
    empty_orders_df = table(spark, WORK_ORDERS, [])
    empty_lines_df = table(spark, COST_LINES, [])
    lines_df = spark.range(line_count).selectExpr(
        "sha2(string(id), 256) AS cost_id",
        "string(id div 2) AS linked_work_order_id",
        "DATE '2025-01-02' AS cost_date",
    )
    lines_df = materialised(
        lines_df.unionByName(empty_lines_df, allowMissingColumns=True)
    )
    job.apply(job.interleave(empty_orders_df, lines_df), "lines")

    bucket_reads = []
    original_holding = Buckets.holding
    monkeypatch.setattr(
        Buckets,
        "holding",
        lambda *args: bucket_reads.append(original_holding(*args)) or bucket_reads[-1],
    )
    order_df = table(
        spark, WORK_ORDERS, [{"work_order_id": "7", "work_date": "2025-01-01"}]
    )
    job.apply(job.interleave(order_df, empty_lines_df), "order")
    (lines_read,) = [df.count() for df in bucket_reads if "cost_id" in df.columns]
    assert lines_read < 0.6 * line_count
    assert (job.matches.read().count(), job.waiting.read().count()) == (
        2,
        line_count - 2,
    )


def test_late_work_order_merges_two_episodes(spark, tmp_path):
    def create_orders_df(*work_dates):
        repair = {"asset_id": "A", "planned_unplanned": "Unplanned", "labor_hours": 1.5}
        return table(
            spark, WORK_ORDERS, [{**repair, "work_date": day} for day in work_dates]
        )

    job = RepeatFailures(spark, str(tmp_path))
    job.apply(
        create_orders_df("2025-01-01", "2025-01-01", "2025-03-02", "2025-04-02"),
        "first",
    )
    assert collect_sorted_rows(job.result()) == [
        ("A", date(2025, 1, 1), date(2025, 1, 1), 2, 3)
    ]
    job.apply(create_orders_df("2025-01-31"), "late")
    assert collect_sorted_rows(job.result()) == [
        ("A", date(2025, 1, 1), date(2025, 3, 2), 4, 6)
    ]


def test_running_job_orders_late_inspections_by_event_time(spark, tmp_path):
    def write_inspections(*inspections):
        columns = ("inspection_id", "asset_id", "inspection_date", "condition_score")
        rows = [
            dict(zip(columns, (day, "A", day, score), strict=True))
            for day, score in inspections
        ]
        append_parquet_file(tmp_path, "inspections", rows)

    job = LatestCondition(spark, str(tmp_path / "job"))
    columns = ("condition_score", "previous_score", "inspection_count", "turned_poor")
    write_inspections(("2023-01-01", 2.5), ("2025-01-01", 2.4))
    query = job.start(
        DataFolder(spark, str(tmp_path)).register_stream(INSPECTIONS), "1 second"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.result(), *columns) == [(2.4, 2.5, 2, True)]
        write_inspections(("2024-01-01", 2.0), ("1900-01-01", 5))
        query.processAllAvailable()
        assert collect_sorted_rows(job.result(), *columns) == [(2.4, 2.0, 4, False)]
    finally:
        query.stop()


def test_quarantined_record_keeps_raw_values_and_rejection_reason(spark, tmp_path):
    job = CostIngest(spark, str(tmp_path))
    record = {"cost_id": " C1 ", "cost_date": "2026-01-05", "amount_aud": "12 est"}
    job.apply(
        feed(spark, COST_LINES, [record, {**record, "amount_aud": "12"}]), "first"
    )
    job.apply(feed(spark, COST_LINES, []), "second")
    quarantined = collect_sorted_rows(
        job.quarantine.read(), "outcome", "raw.cost_id", "raw.amount_aud"
    )
    assert quarantined == [("bad_amount", " C1 ", "12 est")]
    assert collect_sorted_rows(job.accepted.read(), "cost_id", "amount_aud") == [
        ("C1", 12)
    ]


def test_empty_input_returns_empty_result(spark, tmp_path):
    (tmp_path / "work_orders.parquet").mkdir()
    assert all_queries()["stream_repeat_failures"](spark, str(tmp_path)).count() == 0


def test_start_rejects_existing_output_without_checkpoint(spark, awkward_dir, tmp_path):
    data = DataFolder(spark, awkward_dir)
    job = RepeatFailures(spark, str(tmp_path))
    job.apply(data.work_orders, "batch0")
    with pytest.raises(UnsafeOutputError):
        job.start(data.register_stream(WORK_ORDERS))

"""Tests that stored table updates are atomic, non-destructive and incremental when small."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kerbstone.errors import MissingInputError
from kerbstone.sources.stored_table import AppendTable, UpsertTable
from kerbstone.toolkit.workspace import materialised
from tests.comparison import physical_plan, collect_sorted_rows


def rows(spark, first_id, last_id, label):
    columns = {"label": F.lit(label), "padding": F.sha1(F.col("id").cast("string"))}
    return spark.range(first_id, last_id + 1, numPartitions=1).withColumns(columns)


def count_by_label(df):
    return dict(df.groupBy("label").count().collect())


def list_file_kinds(table_dir):
    return [re.split("[-_.]", path.name)[1] for path in sorted(table_dir.glob("0*"))]


def test_small_upserts_write_deltas_and_large_upserts_write_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id")
    table.replace(rows(spark, 1, 5000, "old"))
    table.upsert(rows(spark, 4999, 5002, "first"))
    table.upsert(rows(spark, 5002, 5003, "second"))

    assert list_file_kinds(tmp_path) == ["snapshot", "delta", "delta"]
    reopened = UpsertTable(spark, str(tmp_path), "id")
    assert count_by_label(reopened.read()) == {"old": 4998, "first": 3, "second": 2}
    assert reopened.superseded_folders() == []

    reopened.upsert(rows(spark, 1, 1000, "third"), tag="large")
    assert (list_file_kinds(tmp_path)[3:], reopened.tag) == (["snapshot"], "large")
    assert count_by_label(reopened.read()) == {
        "old": 3998,
        "first": 3,
        "second": 2,
        "third": 1000,
    }
    assert count_by_label(reopened.read(version=2)) == {"old": 4998, "first": 4}
    assert count_by_label(reopened.upserted_since(2)) == {"second": 2}
    superseded = [Path(folder).name for folder in reopened.superseded_folders()]
    assert superseded == [path.name for path in sorted(tmp_path.glob("0*"))[:-1]]


def test_upsert_replaces_all_rows_with_matching_key(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "label")
    table.upsert(rows(spark, 1, 3, "a").union(rows(spark, 4, 4, "b")))
    table.upsert(rows(spark, 8, 9, "a"))
    assert collect_sorted_rows(table.read(), "id", "label") == [
        (4, "b"),
        (8, "a"),
        (9, "a"),
    ]


def test_empty_table_can_be_reopened(spark, tmp_path):
    UpsertTable(spark, str(tmp_path), "id").replace(rows(spark, 1, 0, "none"))
    table = UpsertTable(spark, str(tmp_path), "id")
    assert (table.read().columns, table.read().count()) == (
        ["id", "label", "padding"],
        0,
    )
    table.upsert(rows(spark, 1, 2, "new"))
    assert count_by_label(table.read()) == {"new": 2}


def test_interrupted_upsert_is_not_visible_and_can_be_retried(
    spark, tmp_path, stop_at_write
):
    UpsertTable(spark, str(tmp_path), "id").replace(rows(spark, 1, 3, "old"))
    stop_at_write("0*2-snapshot")
    with pytest.raises(InterruptedError):
        UpsertTable(spark, str(tmp_path), "id").upsert(rows(spark, 3, 4, "new"))

    table = UpsertTable(spark, str(tmp_path), "id")
    assert count_by_label(table.read()) == {"old": 3}
    table.upsert(rows(spark, 3, 4, "new"))
    assert count_by_label(table.read()) == {"old": 2, "new": 2}


def test_append_with_same_tag_is_idempotent(spark, tmp_path):
    with pytest.raises(MissingInputError):
        AppendTable(spark, str(tmp_path)).read()
    for tag in ("one", "two", "two"):
        AppendTable(spark, str(tmp_path)).append(rows(spark, 1, 2, tag), tag)
    assert count_by_label(AppendTable(spark, str(tmp_path)).read()) == {
        "one": 2,
        "two": 2,
    }


def test_appends_are_compacted_after_max_deltas(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("kerbstone.sources.stored_table._MAX_DELTAS", 3)
    for row_id in [*range(6), 5, 6]:
        AppendTable(spark, str(tmp_path)).append(
            rows(spark, row_id, row_id, "x"), f"tag{row_id}"
        )
    table = AppendTable(spark, str(tmp_path))
    assert collect_sorted_rows(table.read(), "id") == [(row_id,) for row_id in range(7)]
    assert len(table.superseded_folders()) == 6


@pytest.fixture
def large_table(spark, tmp_path, as_if_large):
    table = UpsertTable(
        spark, str(tmp_path / "a folder"), "id", removed=F.col("label") == "gone"
    )
    table.replace(materialised(rows(spark, 1, 80_000, "old")))
    table.upsert(rows(spark, 1, 2, "new").union(rows(spark, 3, 3, "gone")))
    return table


def test_snapshot_is_never_shuffled(spark, large_table, monkeypatch):
    plans, original_commit = [], large_table._commit

    def capture_plan_and_commit(df, *args):
        plans.append(physical_plan(df))
        original_commit(df, *args)

    plans += map(
        physical_plan, [large_table.read(), large_table.matching(spark.range(100))]
    )
    monkeypatch.setattr(large_table, "_commit", capture_plan_and_commit)
    large_table.upsert(rows(spark, 60_001, 90_000, "large"))
    for plan in plans:
        plan_above_scan = plan[: plan.index("Bucketed: true")]
        assert "Join" in plan_above_scan and not re.search(
            r"\bExchange", plan_above_scan
        )
    assert count_by_label(large_table.read()) == {
        "old": 59_997,
        "new": 2,
        "large": 30_000,
    }
    assert not [
        entry for entry in spark.catalog.listTables() if "buckets" in entry.name
    ]


def test_join_with_aggregate_does_not_shuffle_stored_table(
    spark, tmp_path, configure, as_if_large, monkeypatch
):
    monkeypatch.setattr("kerbstone.sources.buckets._SMALLEST_BUCKET_BYTES", 1)
    configure("spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism + 1)
    table = UpsertTable(spark, str(tmp_path), "id")
    table.replace(rows(spark, 1, 100, "old"))
    counts_df = materialised(rows(spark, 1, 50, "new")).groupBy("id").count()
    joined_df = table.read().join(counts_df, "id")
    assert (physical_plan(joined_df).count("Exchange"), joined_df.count()) == (1, 50)


def test_unbucketed_snapshot_is_bucketed_on_first_upsert(spark, tmp_path, as_if_large):
    UpsertTable(spark, str(tmp_path), "id").replace(
        rows(spark, 1, 80_000, "old"), bucketed=False
    )
    table = UpsertTable(spark, str(tmp_path), "id")
    table.upsert(rows(spark, 1, 2, "first"))
    table.upsert(rows(spark, 2, 3, "second"))
    assert list_file_kinds(tmp_path) == ["snapshot", "snapshot", "delta"]
    assert "Bucketed: true" in physical_plan(table.read())
    assert count_by_label(table.read()) == {"old": 79_997, "first": 1, "second": 2}


def test_small_key_lookup_uses_bucket_pruning(spark, large_table):
    matched_df = large_table.matching(spark.range(2, 5))
    assert collect_sorted_rows(matched_df, "id", "label") == [(2, "new"), (4, "old")]

    target_buckets = {
        row[0] for row in spark.range(2, 5).selectExpr("pmod(hash(id), 8)").collect()
    }
    for file in Path(large_table.path).glob("*snapshot*/*.parquet"):
        if int(re.search(r"_(\d+)\.", file.name)[1]) not in target_buckets:
            # Deliberately corrupt the other buckets so the lookup fails if it reads them.
            file.write_bytes(bytes(file.stat().st_size))
    assert large_table.matching(spark.range(2, 5)).count() == 2

"""Tests that salting hot keys balances partitions without changing results."""

import pytest
from pyspark.sql import functions as F

from kerbstone import DataFolder
from kerbstone.operators.base import asset_base
from kerbstone.operators.condition import latest_condition
from kerbstone.operators.rules import rate_inspection_risk
from kerbstone.schemas import INSPECTIONS
from kerbstone.toolkit import skew
from kerbstone.toolkit.workspace import materialised
from tests.awkward import generate_skewed_asset
from tests.builders import portfolio, table, write_data_folder
from tests.comparison import max_partition_fraction, physical_plan, collect_sorted_rows

ROW_COUNT = 60_000


def create_skewed_df(spark, num_rows, hot_key, id_column="row_id"):
    """Create a DataFrame with ``hot_key`` in a third of the rows and two rows per other key."""
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(
        F.floor(F.col("id") / 3).cast("string")
    )
    return spark.range(num_rows).select(key.alias("key"), F.col("id").alias(id_column))


@pytest.fixture
def unaided(configure):
    """Use 16 shuffle partitions, with AQE and auto-broadcast off so Spark cannot mask skew."""
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 16)
    configure(skew.HOT_KEY_ROWS_SETTING, 1000)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "hot_keys", [("7", "7"), ("7", "8"), (None, "none"), ("none", None)]
)
def test_salted_join_matches_unsalted_join(spark, as_if_large, how, hot_keys):
    left_df = create_skewed_df(spark, 90, hot_keys[0])
    right_df = create_skewed_df(spark, 45, hot_keys[1], "other_id")
    left_hot_keys = skew.find_hot_keys(left_df, ["key"], "row_id")
    assert len(left_hot_keys.slices) == 1
    right_df = right_df.filter(F.col("key").isNotNull())
    right_hot_keys = skew.find_hot_keys(right_df, ["key"], "other_id")
    joined_df = skew.salted_join(
        left_df, right_df, ["key"], how, left_hot_keys, right_hot_keys
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["7", None])
def test_parent_child_joins_balance_hot_key_across_partitions(spark, unaided, hot_key):
    child_df = create_skewed_df(spark, ROW_COUNT, hot_key)
    parent_df = spark.range(ROW_COUNT).select(
        F.col("id").cast("string").alias("key"), "id"
    )
    assert max_partition_fraction(child_df.join(parent_df, "key", "left")) > 0.33
    assert (
        max_partition_fraction(skew.join_parent(child_df, parent_df, "key", "row_id"))
        < 0.1
    )
    assert (
        max_partition_fraction(skew.join_children(parent_df, child_df, "key", "row_id"))
        < 0.1
    )


def test_latest_condition_keeps_tied_inspections_and_balances_partitions(
    spark, unaided
):
    inspections_df = (
        create_skewed_df(spark, ROW_COUNT, "7")
        .selectExpr("key AS asset_id", "CAST(row_id AS STRING) AS inspection_id")
        .withColumn("inspection_date", F.lit("2025-01-01").cast("date"))
        .unionByName(table(spark, INSPECTIONS, []), allowMissingColumns=True)
    )
    latest_df = latest_condition(inspections_df)
    assert latest_df.count() == ROW_COUNT
    assert max_partition_fraction(latest_df) < 0.1


def test_hot_key_detection_is_skipped_only_for_small_inputs(spark, configure, tmp_path):
    path = str(tmp_path / "a folder")
    create_skewed_df(spark, ROW_COUNT, "7").write.parquet(path)
    df = spark.read.parquet(path)
    configure(skew.HOT_KEY_ROWS_SETTING, 1000)
    assert skew.find_hot_keys(df, ["key"], "row_id")
    configure(skew.HOT_KEY_ROWS_SETTING, 15_000)
    assert not skew.find_hot_keys(df, ["key"], "row_id")


def test_lookup_table_is_broadcast_only_when_files_are_small(spark, unaided):
    def create_lookup_df(num_rows):
        key = F.col("id").cast("string")
        return materialised(
            spark.range(num_rows).select(key.alias("key"), F.sha1(key).alias("value"))
        )

    df = create_skewed_df(spark, ROW_COUNT, "7")
    broadcast_join_df, shuffle_join_df = (
        skew.join_lookup(df, create_lookup_df(num_rows), "key", "row_id")
        for num_rows in (10, ROW_COUNT)
    )
    assert broadcast_join_df.rdd.getNumPartitions() == df.rdd.getNumPartitions()
    assert shuffle_join_df.rdd.getNumPartitions() == 16
    assert max_partition_fraction(shuffle_join_df) < 0.1


def test_many_hot_keys_are_all_salted(spark, configure):
    configure(skew.HOT_KEY_ROWS_SETTING, 20)
    df = spark.range(ROW_COUNT).select((F.col("id") % 1500).alias("key"), "id")
    hot_keys = skew.find_hot_keys(df, ["key"], "id")
    salt_counts_df = df.groupBy("key").agg(
        F.count_distinct(hot_keys.row_slice).alias("slices")
    )
    assert len(hot_keys.slices) == salt_counts_df.filter("slices > 4").count() == 1500


def test_hot_key_detection_scans_table_once_per_key(
    spark, small_dir, configure, monkeypatch
):
    scans, original_frequent = [], skew._frequent
    monkeypatch.setattr(
        skew, "_frequent", lambda *args: scans.append(args) or original_frequent(*args)
    )
    configure(skew.HOT_KEY_ROWS_SETTING, 17)
    for key in ["asset_id", "linked_work_order_id"] * 3:
        assert skew.find_hot_keys(
            DataFolder(spark, small_dir).cost_lines, [key], "cost_id"
        )
    assert len(scans) == 2


def test_many_to_many_join_of_sites_and_tied_inspections_is_balanced(
    spark, configure, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    tables = DataFolder(
        spark, write_data_folder(tmp_path, generate_skewed_asset(2000))
    ).portfolio
    rated_df = rate_inspection_risk(tables.inspections, tables.assets, tables.locations)
    for joined_df in (asset_base(tables), rated_df):
        assert joined_df.count() == 2000**2
        assert max_partition_fraction(joined_df) < 0.2


def test_asset_base_is_not_salted_for_unmatched_hot_key(spark, as_if_large):
    sites = [
        {"asset_id": "A", "suburb": "Ashby"},
        *[{"asset_id": "", "suburb": "Blank"}] * 9,
    ]
    base_df = asset_base(portfolio(spark, assets=[{"asset_id": "A"}], locations=sites))
    assert "_right_slice" not in physical_plan(base_df)
    assert collect_sorted_rows(base_df, "asset_id", "suburb") == [("A", "Ashby")]

    base_df = asset_base(portfolio(spark, assets=[{"asset_id": ""}], locations=sites))
    assert "_right_slice" in physical_plan(base_df)
    assert collect_sorted_rows(base_df, "asset_id", "suburb") == [("", "Blank")] * 9

"""Tests for Spark session tuning and parallel actions."""

from unittest.mock import Mock

import pytest

from kerbstone.plans.dashboard import kpi_summary
from kerbstone.session import HASH_JOIN_SETTING, run_in_parallel, tune_session


@pytest.mark.parametrize(
    ("memory", "own_choice", "is_set"),
    [("16g", None, True), ("4g", None, False), ("16g", "0", False)],
)
def test_hash_join_tuning_requires_enough_memory_and_respects_user_config(
    spark, memory, own_choice, is_set
):
    spark_conf = spark._jsc.getConf().set("spark.executor.cores", "4")
    mock_session = Mock()
    mock_session.sparkContext.master = "yarn"
    mock_session.conf.get.return_value = own_choice
    mock_session._jsc.getConf.return_value = spark_conf.set(
        "spark.executor.memory", memory
    )

    changed_keys = [
        call.args[0] for call in tune_session(mock_session).conf.set.call_args_list
    ]
    assert changed_keys == ([HASH_JOIN_SETTING] if is_set else [])


def test_run_in_parallel_preserves_order_and_waits_for_all_actions_before_raising(
    spark,
):
    completed_counts = []

    def run_count(divisor):
        completed_counts.append(spark.range(12 // divisor).count())
        return divisor

    assert run_in_parallel(spark, run_count, [3, 1, 2]) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, run_count, [0, 12])
    assert sorted(completed_counts) == [1, 4, 6, 12]


def test_query_does_not_modify_session_config(spark, small_dir, monkeypatch):
    monkeypatch.setattr("kerbstone.session._HASH_JOIN_HEAP_MB", 0)
    session = spark.newSession()
    original_conf = session.conf.getAll
    kpi_summary(session, small_dir).collect()
    assert session.conf.getAll == original_conf

"""Compare every query expressible in SQL with its reference statement, run in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from kerbstone.plans.catalog import all_queries
from tests.comparison import assert_matches_sql, plain, run_sql, sql_statements
from tests.conftest import LARGE_DATA_CONFIG

SQL_STATEMENTS = sql_statements()
ORDERED_REPORTS = {
    "annual_condition_trend",
    "asset_type_kpis",
    "asset_type_summary",
    "flood_resilience_review",
    "kpi_summary",
    "monthly_maintenance_trend",
    "monthly_spend_trend",
    "reactive_share_alerts",
    "renewal_priority_register",
    "suburb_flood_risk",
    "suburb_risk_summary",
}


def compare(spark: SparkSession, name: str, data_dir: str) -> None:
    result_df = all_queries()[name](spark, data_dir)
    if name in ORDERED_REPORTS:
        columns, rows = run_sql(data_dir, SQL_STATEMENTS[name])
        assert (result_df.columns, plain(result_df.collect())) == (columns, plain(rows))
    else:
        assert_matches_sql(result_df, data_dir, SQL_STATEMENTS[name])


@pytest.fixture(scope="module")
def comparisons(
    request, spark, medium_dir, awkward_dir
) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons concurrently, since each mostly waits on query planning."""
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_CONFIG.items():
        large_data_session.conf.set(key, value)
    scenarios = {
        "typical": (spark, medium_dir),
        "awkward_and_skewed": (large_data_session, awkward_dir),
    }
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, scenario): pool.submit(
                compare, scenarios[scenario][0], name, scenarios[scenario][1]
            )
            for name, scenario in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["typical", "awkward_and_skewed"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()

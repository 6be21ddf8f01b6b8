"""Helpers for comparing a DataFrame with its expected rows."""

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.plans.catalog import all_queries

UNROUNDED_COLUMNS = {"mean_score", "score_per_year", "probability", "expected_assets"}


def sql_statements() -> dict[str, str]:
    """Return the SQL statement of every query that has one, keyed by query name."""
    statements = {}
    for name, query in all_queries().items():
        module = f"{query.__module__}_sql"
        if find_spec(module) and hasattr(import_module(module), name.upper()):
            statements[name] = getattr(import_module(module), name.upper())
    return statements


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on a data folder's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def plain(rows: Iterable[Sequence]) -> list[tuple]:
    """Convert rows to tuples and decimals to floats."""
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Normalise rows with :func:`plain` and sort them with nulls first."""
    return sorted(
        plain(rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) of a small DataFrame and apply :func:`sort_rows`."""
    return sort_rows(df.select(*columns or df.columns).collect())


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert row equality, ignoring order. Only columns documented as unrounded get a tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    columns = actual.columns
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for column, value, expected_value in zip(
            columns, row, expected_row, strict=True
        ):
            if value != expected_value:
                assert (
                    column in UNROUNDED_COLUMNS
                ), f"{column}: {row} instead of {expected_row}"
                assert math.isclose(
                    value, expected_value, abs_tol=1e-10, rel_tol=1e-12
                ), (row, expected_row)


def assert_matches_sql(actual: DataFrame, data_dir: str, statement: str) -> None:
    columns, rows = run_sql(data_dir, statement)
    assert actual.columns == columns, f"{actual.columns} instead of {columns}"
    assert_rows_equal(actual, rows)


def max_partition_fraction(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()

"""Shared Spark session and test data fixtures."""

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from kerbstone import build_session
from kerbstone.toolkit.skew import HOT_KEY_ROWS_SETTING
from tests.awkward import generate_edge_case_tables
from tests.builders import write_data_folder
from tests.comparison import physical_plan

# Force large-table plans on small data: disable auto-broadcast and lower the hot key threshold.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "3",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """A data folder with 200 assets."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """A data folder with 2,000 assets."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data folder full of nulls, ties, extreme values and hot keys."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data folder whose tables have no rows."""
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def set_config(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_config
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    for name, value in LARGE_DATA_CONFIG.items():
        configure(name, value)


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every table and text file that a test writes."""
    plans = []

    def with_plan_capture(write: Callable[..., None]) -> Callable[..., None]:
        def capture_and_write(
            writer: DataFrameWriter, *args: str, **kwargs: str
        ) -> None:
            plans.append(physical_plan(writer._df))
            write(writer, *args, **kwargs)

        return capture_and_write

    for method in ("parquet", "saveAsTable", "text"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    return plans


@pytest.fixture
def stop_at_write(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Fail the next Parquet write to a matching path, leaving files but no ``_SUCCESS`` marker."""
    patterns = []

    def inject_failure(write: Callable[..., None]) -> Callable[..., None]:
        def write_or_fail(writer: DataFrameWriter, *args: str, **kwargs: str) -> None:
            write(writer, *args, **kwargs)
            path = kwargs.get("path", args[0]).removeprefix("file:")
            if patterns and re.search(patterns[0], path):
                patterns.pop(0)
                Path(path, "_SUCCESS").unlink()
                raise InterruptedError(f"stopped while writing {path}")

        return write_or_fail

    for method in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method, inject_failure(getattr(DataFrameWriter, method))
        )
    return patterns.append

"""Read and write input tables stored as ``<name>.parquet``, each a file or a folder of files."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbstone import schemas
from kerbstone.errors import MissingInputError
from kerbstone.portfolio import Portfolio
from kerbstone.schemas import Register
from kerbstone.session import run_in_parallel
from kerbstone.toolkit.files import (
    join_path,
    exists,
    is_folder,
    escape_glob,
    replacing,
    check_safe_to_overwrite,
)
from kerbstone.toolkit.workspace import compact_writer

_BATCH_BYTES = 256 * 2**30


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def write_table(
    rows: DataFrame, folder: str, name: str, check: Callable[[], None] = lambda: None
) -> DataFrame:
    """Write ``<name>.parquet`` and return a DataFrame backed by the written files.

    An existing table is replaced only after the write completes and ``check`` runs without raising.
    """
    check_safe_to_overwrite(table_path(folder, name), rows)
    with replacing(rows.sparkSession, folder, f"{name}.parquet") as staging_path:
        rows.write.parquet(staging_path)
        check()
    return _read_with_same_schema(rows, table_path(folder, name))


def write_portfolio(
    portfolio: Portfolio,
    folder: str,
    check: Callable[[Portfolio], None],
    compact: bool = False,
) -> Portfolio:
    """Write the five registers to a data folder and return a portfolio backed by the written files.

    Existing tables are replaced only after all five are staged and validated by ``check``.
    Use ``compact`` only for folders that are read exclusively by this library.
    """
    spark = portfolio.assets.sparkSession
    with ExitStack() as stack:
        staging_paths = {
            register: stack.enter_context(
                replacing(spark, folder, f"{register.name}.parquet")
            )
            for register in schemas.REGISTERS
        }

        def stage_register(register: Register) -> tuple[str, DataFrame]:
            df = portfolio[register]
            check_safe_to_overwrite(table_path(folder, register.name), df)
            (compact_writer(df) if compact else df.write).parquet(
                staging_paths[register]
            )
            return register.name, _read_with_same_schema(df, staging_paths[register])

        check(Portfolio(**dict(run_in_parallel(spark, stage_register, staging_paths))))
    return Portfolio.load(
        lambda register: _read_with_same_schema(
            portfolio[register], table_path(folder, register.name)
        )
    )


def _read_with_same_schema(rows: DataFrame, path: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


class DataFolder:
    """Reads tables on demand using their declared schemas, with no schema inference."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @property
    def portfolio(self) -> Portfolio:
        return Portfolio.load(self.register)

    @property
    def assets(self) -> DataFrame:
        return self.register(schemas.ASSETS)

    @property
    def locations(self) -> DataFrame:
        return self.register(schemas.LOCATIONS)

    @property
    def inspections(self) -> DataFrame:
        return self.register(schemas.INSPECTIONS)

    @property
    def work_orders(self) -> DataFrame:
        return self.register(schemas.WORK_ORDERS)

    @property
    def cost_lines(self) -> DataFrame:
        return self.register(schemas.COST_LINES)

    @property
    def suburbs(self) -> DataFrame:
        return self._read("suburbs", schemas.SUBURBS_SCHEMA)

    @property
    def inspection_files(self) -> DataFrame:
        return self._read("inspection_files", schemas.UPLOADS_SCHEMA)

    @property
    def capital_budgets(self) -> DataFrame:
        return self._read("capital_budgets", schemas.BUDGETS_SCHEMA)

    @property
    def feeds(self) -> dict[Register, DataFrame]:
        return {register: self.feed(register) for register in schemas.REGISTERS}

    def register(self, register: Register) -> DataFrame:
        return self._read(register.name, register.schema)

    def feed(self, register: Register) -> DataFrame:
        return self._read(register.feed_name, register.feed_schema)

    def register_stream(
        self, register: Register, batch_bytes: int = _BATCH_BYTES
    ) -> DataFrame:
        """Stream the register's files in micro-batches of about ``batch_bytes``."""
        return self._stream(register.name, register.schema, batch_bytes)

    def feed_stream(
        self, register: Register, batch_bytes: int = _BATCH_BYTES
    ) -> DataFrame:
        """Stream the feed's files in micro-batches of about ``batch_bytes``."""
        return self._stream(register.feed_name, register.feed_schema, batch_bytes)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        path = table_path(self.path, name)
        if not exists(self.spark, path):
            raise MissingInputError(f"There is no table at {path}")
        return self.spark.read.schema(schema).parquet(escape_glob(path))

    def _stream(self, name: str, schema: StructType, batch_bytes: int) -> DataFrame:
        # Streaming a single file requires a glob, but partition discovery requires a non-glob path.
        pattern = escape_glob(table_path(self.path, name))
        if not is_folder(self.spark, table_path(self.path, name)):
            pattern = join_path(escape_glob(self.path), f"{{{name}.parquet}}")
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.parquet(pattern)

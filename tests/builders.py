"""Builders for small test tables. Each row is a dict, and omitted columns default to null."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)

from kerbstone import Portfolio
from kerbstone.schemas import (
    BUDGETS_SCHEMA,
    REGISTERS,
    SUBURBS_SCHEMA,
    UPLOADS_SCHEMA,
    Register,
)

Rows = Iterable[Mapping[str, object]]

SCHEMAS = {
    **{register.name: register.schema for register in REGISTERS},
    **{register.feed_name: register.feed_schema for register in REGISTERS},
    "suburbs": SUBURBS_SCHEMA,
    "inspection_files": UPLOADS_SCHEMA,
    "capital_budgets": BUDGETS_SCHEMA,
}


def _coerce_value(value: object, data_type: DataType) -> object:
    """Coerce a value so tests can write dates as strings and decimals as strings or numbers."""
    if value is None:
        return None
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(data_type, DateType):
        return date.fromisoformat(str(value))
    if isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(str(value))
    return value


def make_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    typed_rows = [
        {name: _coerce_value(row[name], schema[name].dataType) for name in row}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_dataframe(spark: SparkSession, schema: StructType, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def fill_missing_keys(register: Register, rows: Rows) -> list[dict]:
    """Assign an index-based primary key to each row that omits one."""
    return [{register.key: f"K{index:04d}", **row} for index, row in enumerate(rows)]


def table(spark: SparkSession, register: Register, rows: Rows) -> DataFrame:
    return make_dataframe(spark, register.schema, fill_missing_keys(register, rows))


def feed(spark: SparkSession, register: Register, records: Rows) -> DataFrame:
    """Build a raw feed, defaulting to sequential record IDs and a single export timestamp."""
    rows = [
        {"record_id": index, "exported_at": "2026-01-15", **record}
        for index, record in enumerate(records)
    ]
    return make_dataframe(spark, register.feed_schema, rows)


def portfolio(spark: SparkSession, **registers: Rows) -> Portfolio:
    """Build a portfolio, leaving unspecified registers empty."""
    return Portfolio.load(
        lambda register: table(spark, register, registers.get(register.name, []))
    )


def append_parquet_file(folder: Path, table_name: str, rows: Rows) -> None:
    """Append a Parquet file to a table in a data folder."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], rows),
        table_dir / f"delivery-{file_index}.parquet",
    )


def write_data_folder(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write a complete data folder, leaving unspecified tables empty."""
    for table_name in SCHEMAS:
        append_parquet_file(folder, table_name, tables.get(table_name, []))
    return str(folder)

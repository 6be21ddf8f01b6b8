"""Import and export registers between CSV files and SQL tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.operators.audits import require_unique_keys
from kerbstone.operators.cleaning import clean, cleaning_row_counts
from kerbstone.portfolio import Portfolio
from kerbstone.schemas import REGISTERS, Register
from kerbstone.session import run_in_parallel
from kerbstone.sources.csv_files import read_csv_portfolio, write_csv
from kerbstone.sources.data_folder import table_path, write_portfolio
from kerbstone.toolkit.files import qualify_path
from kerbstone.toolkit.frames import union_all
from kerbstone.toolkit.workspace import intermediates

DEFAULT_DATABASE = "kerbstone"


def export_registers(portfolio: Portfolio, output_dir: str) -> dict[Register, str]:
    """Write each register as CSV using its declared schema, and return the output directories."""

    def export_register(register: Register) -> tuple[Register, str]:
        typed_cols = [
            F.col(field.name).cast(field.dataType) for field in register.schema
        ]
        return register, write_csv(
            portfolio[register].select(typed_cols), output_dir, register.name
        )

    return dict(
        run_in_parallel(portfolio.assets.sparkSession, export_register, REGISTERS)
    )


def clean_registers(portfolio: Portfolio, data_dir: str) -> DataFrame:
    """Write cleaned copies of the registers to ``data_dir`` and return their row counts.

    Nothing is overwritten if there are duplicate keys, including keys that collide after trimming.
    """
    cleaned = Portfolio.load(lambda register: clean(portfolio[register], register))
    stored = write_portfolio(cleaned, data_dir, check=require_unique_keys)
    return cleaning_row_counts(dict(stored.items()))


def import_sql_tables(
    spark: SparkSession,
    input_dir: str,
    table_dir: str,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Load the five CSV registers into typed tables in ``table_dir``, overwriting any prior import.

    The tables can be queried as ``<database>.<register>``, or by unqualified name in this session.
    A missing column or duplicate primary key fails the import before anything is overwritten.
    Returns the result of :func:`profile_columns` for the stored tables.
    """
    with intermediates(spark):
        source = read_csv_portfolio(spark, input_dir)
        stored = write_portfolio(source, table_dir, check=require_unique_keys)
    sql_args = {"name": database, "location": qualify_path(spark, table_dir)}
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location", sql_args
    )
    for register in REGISTERS:
        path = table_path(table_dir, register.name)
        _register_catalog_table(spark, f"{database}.{register.name}", path, register)
    create_views(stored)
    return profile_columns(stored)


def _register_catalog_table(
    spark: SparkSession, table: str, path: str, register: Register
) -> None:
    """Create an external table or update its location. Avoids ``DROP``, which could delete data."""
    location = qualify_path(spark, path)
    if spark.catalog.tableExists(table):
        sql_args = {"name": table, "location": location}
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :location", sql_args)
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, location, "parquet", register.schema)


def create_views(portfolio: Portfolio) -> None:
    """Create temporary views for each register under both its name and its alias."""
    for register, df in portfolio.items():
        for name in {register.name, register.alias}:
            df.createOrReplaceTempView(name)


def profile_columns(portfolio: Portfolio) -> DataFrame:
    """Return the position, table row count and non-null count for each column of each register."""

    def profile_table(register: Register, df: DataFrame) -> DataFrame:
        non_null_counts = F.array([F.count(name) for name in register.columns])
        counts = df.agg(
            F.count("*").alias("row_count"), non_null_counts.alias("filled")
        )
        return counts.select("row_count", F.posexplode("filled")).select(
            F.lit(register.name).alias("table_name"),
            F.lit(register.columns)[F.col("pos")].alias("column_name"),
            (F.col("pos") + 1).alias("column_position"),
            "row_count",
            F.col("col").alias("filled_count"),
        )

    return union_all(profile_table(register, df) for register, df in portfolio.items())

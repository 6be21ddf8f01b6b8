"""Command-line interface."""

import inspect
import re
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbstone.errors import KerbstoneError
from kerbstone.jobs import dashboard, exchange
from kerbstone.jobs.store import PortfolioStore
from kerbstone.plans.catalog import all_queries
from kerbstone.policy import DEFAULT_POLICY, Policy, load_policy
from kerbstone.session import build_session
from kerbstone.sources.csv_files import read_csv_portfolio, write_csv
from kerbstone.sources.data_folder import DataFolder, write_table

_WRITERS = {"csv": write_csv, "parquet": write_table}
_MAX_DISPLAY_ROWS = 50
_MAX_DISPLAY_WIDTH = 60


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return 0
    try:
        result = options.action(build_session(options.master), options)
        if options.save:
            _WRITERS[options.format](result, options.save, options.query)
        else:
            result.show(_MAX_DISPLAY_ROWS, _MAX_DISPLAY_WIDTH)
    except KerbstoneError as error:
        print(f"kerbstone: {error}", file=sys.stderr)
        return 1
    return 0


def _resolve_policy(options: Namespace) -> Policy:
    policy = load_policy(options.policy) if options.policy else DEFAULT_POLICY
    return replace(policy, as_of=options.as_of or policy.as_of)


def _run_query_with_decimals(
    spark: SparkSession, query: str, options: Namespace
) -> DataFrame:
    """Run a query, preserving decimal types to avoid scientific notation in the output."""
    query_fn = inspect.unwrap(all_queries()[query])
    kwargs = {"policy": _resolve_policy(options), "output_dir": options.output_dir}
    supported_params = kwargs.keys() & inspect.signature(query_fn).parameters
    return query_fn(
        spark, options.data_dir, **{name: kwargs[name] for name in supported_params}
    )


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of Parquet tables."""
    return _run_query_with_decimals(spark, options.query, options)


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run Spark SQL in which the registers and the ready-made queries are tables."""
    exchange.create_views(DataFolder(spark, options.data_dir).portfolio)
    for query in all_queries().keys() & re.findall(r"\w+", options.statement):
        _run_query_with_decimals(spark, query, options).createOrReplaceTempView(query)
    return spark.sql(options.statement)


def _publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Turn five CSV registers into the six dashboard reports."""
    return dashboard.publish_dashboard(
        spark, options.csv_dir, options.report_dir, _resolve_policy(options)
    )


def _import(spark: SparkSession, options: Namespace) -> DataFrame:
    """Turn five CSV registers into a folder of Parquet tables."""
    return exchange.import_sql_tables(spark, options.csv_dir, options.data_dir)


def _clean(spark: SparkSession, options: Namespace) -> DataFrame:
    """Like import, but trim and standardise the values on the way."""
    return exchange.clean_registers(
        read_csv_portfolio(spark, options.csv_dir), options.data_dir
    )


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply the feeds to a store, which is created on first use, and republish the dashboard."""
    data = DataFolder(spark, options.data_dir)
    store = PortfolioStore(spark, options.store_dir, _resolve_policy(options))
    if not store.is_seeded:
        store.seed(data.portfolio)
    return store.refresh(data.feeds, options.report_dir)


def _parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master, if not started by spark-submit")
    common.add_argument(
        "--policy", metavar="FILE", help="TOML file of changes to the policy"
    )
    common.add_argument(
        "--as-of", type=date.fromisoformat, metavar="DAY", help="reporting day"
    )
    common.add_argument(
        "--save", metavar="DIR", help="write the result here instead of showing it"
    )
    common.add_argument(
        "--format", choices=_WRITERS, default="csv", help="format for --save"
    )

    parser = ArgumentParser(
        prog="kerbstone", description="Infrastructure portfolio analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, action, arguments in [
        ("run", _run, ["data_dir"]),
        ("sql", _sql, ["data_dir", "statement"]),
        ("publish", _publish, ["csv_dir", "report_dir"]),
        ("import", _import, ["csv_dir", "data_dir"]),
        ("clean", _clean, ["csv_dir", "data_dir"]),
        ("refresh", _refresh, ["data_dir", "store_dir", "report_dir"]),
    ]:
        command = subparsers.add_parser(name, parents=[common], help=action.__doc__)
        command.set_defaults(action=action, query=name, output_dir=None)
        if action is _run:
            command.add_argument("query", choices=all_queries(), metavar="query")
            command.add_argument(
                "--output-dir", metavar="DIR", help="for a query that stores data"
            )
        for argument in arguments:
            command.add_argument(argument)
    return parser

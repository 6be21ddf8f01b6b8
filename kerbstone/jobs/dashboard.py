"""Build and publish the dashboard's six CSV reports."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from kerbstone.functions.exact import MONEY_TOTAL, total
from kerbstone.operators import deterioration, kpis, renewal, spend
from kerbstone.operators.audits import require_unique_keys
from kerbstone.operators.base import (
    build_aggregated_asset_base,
    build_asset_costs,
    select_register_candidates,
)
from kerbstone.operators.rollups import with_order_totals
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.portfolio import Portfolio
from kerbstone.schemas import TEXT
from kerbstone.session import run_in_parallel
from kerbstone.sources.csv_files import (
    read_csv_portfolio,
    read_written_csv,
    write_csv_file,
)
from kerbstone.sources.data_folder import write_portfolio
from kerbstone.toolkit.frames import union_all
from kerbstone.toolkit.workspace import intermediates, materialised, scratch_folder

# Column summed for each report's control total, which consumers use to verify completeness.
CONTROL_COLUMNS = {
    "kpi_summary": "value",
    "asset_type_summary": "maintenance_spend_aud",
    "suburb_risk_summary": "reactive_cost_aud",
    "monthly_maintenance_trend": "total_cost_aud",
    "annual_condition_trend": "poor_critical_assets",
    "renewal_priority_register": "priority_score",
}

# Required in the input but unused by the reports, so pruned to avoid parsing and storing them.
_UNREPORTED_COLUMNS = (
    "status",
    "latitude",
    "longitude",
    "inspector",
    "maintenance_type",
    "priority",
    "labor_hours",
    "contractor_used",
    "defect_category",
    "cost_date",
    "funding_source",
    "fiscal_year",
)


def publish_dashboard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Read the five CSV registers from ``input_dir`` and write the six reports to ``output_dir``.

    A missing column or duplicate primary key fails the job before any report is written. The CSV
    files are parsed once into staging tables. Returns the manifest from :func:`build_manifest`.
    """
    with scratch_folder(spark, "dashboard") as staging_dir:
        with intermediates(spark):
            source = read_csv_portfolio(spark, input_dir)
            pruned = Portfolio.load(
                lambda register: source[register].drop(*_UNREPORTED_COLUMNS)
            )
            portfolio = write_portfolio(
                pruned, staging_dir, check=require_unique_keys, compact=True
            )
        return build_manifest(export_reports(portfolio, output_dir, policy))


def export_reports(
    portfolio: Portfolio, output_dir: str, policy: Policy = DEFAULT_POLICY
) -> dict[str, DataFrame]:
    """Build a portfolio's reports and write them with :func:`write_reports`.

    Spend per work order and per asset is aggregated once and reused across reports.
    """
    with intermediates(portfolio.assets.sparkSession):
        portfolio = with_costed_orders(portfolio)
        asset_costs = materialised(build_asset_costs(portfolio, policy), compact=True)
        aggregates = build_aggregated_asset_base(portfolio, policy, asset_costs).drop(
            "asset_name"
        )
        summary_base = materialised(aggregates, compact=True)
        candidates = select_register_candidates(portfolio, policy, asset_costs)
        return write_reports(
            build_dashboard_reports(portfolio, summary_base, candidates, policy),
            output_dir,
        )


def with_costed_orders(portfolio: Portfolio) -> Portfolio:
    """Return the portfolio with work order costs materialised for the asset base and reports."""
    orders = with_order_totals(portfolio.work_orders, portfolio.cost_lines).select(
        "asset_id", "work_date", "planned_unplanned", "line_count", "actual_cost_aud"
    )
    return replace(portfolio, work_orders=materialised(orders, compact=True))


def build_dashboard_reports(
    portfolio: Portfolio,
    summary_base: DataFrame,
    candidates: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> dict[str, DataFrame]:
    """Build the six sorted reports, keyed by name.

    The asset base can be passed as both ``summary_base`` and ``candidates``.
    """
    return {
        "kpi_summary": kpis.kpi_summary(summary_base, policy),
        "asset_type_summary": kpis.asset_type_summary(summary_base, policy),
        "suburb_risk_summary": kpis.suburb_risk_summary(summary_base, policy),
        "monthly_maintenance_trend": spend.monthly_maintenance_trend(
            portfolio.work_orders, portfolio.cost_lines
        ),
        "annual_condition_trend": deterioration.annual_condition_trend(
            portfolio.inspections, portfolio.assets, policy
        ),
        "renewal_priority_register": renewal.renewal_priority_register(
            candidates, policy
        ),
    }


def write_reports(
    reports: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write or overwrite each report as ``<name>.csv``, then read it back with its schema."""
    spark = next(iter(reports.values())).sparkSession

    def publish_report(name: str) -> tuple[str, DataFrame]:
        path = write_csv_file(reports[name], output_dir, name)
        typed_cols = [
            F.col(field.name).cast(field.dataType) for field in reports[name].schema
        ]
        return name, read_written_csv(spark, path, reports[name].columns).select(
            typed_cols
        )

    return dict(run_in_parallel(spark, publish_report, reports))


def build_manifest(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per written ``report`` with its ``row_count`` and ``control_total``."""
    return union_all(
        df.select(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            total(F.col(CONTROL_COLUMNS[name]).cast(MONEY_TOTAL)).alias(
                "control_total"
            ),
        )
        for name, df in reports.items()
    )


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot written reports to one row per cell, with its position and text or numeric value."""

    def build_cell(position: int, field: StructField) -> Column:
        value = F.col(field.name)
        is_text = F.lit(field.dataType == TEXT)
        return F.struct(
            F.lit(position).alias("column_position"),
            F.lit(field.name).alias("column_name"),
            F.when(is_text, value.cast("string")).alias("text_value"),
            F.when(~is_text, value.try_cast("double")).alias("number_value"),
        )

    def unpivot_report(name: str, df: DataFrame) -> DataFrame:
        cells = [
            build_cell(position, field)
            for position, field in enumerate(df.schema, start=1)
        ]
        # Each report is a single file read by a single task, so the IDs are consecutive from 0.
        numbered = df.withColumn("row_position", F.monotonically_increasing_id() + 1)
        file_name = F.lit(f"{name}.csv").alias("file_name")
        return numbered.select(file_name, "row_position", F.inline(F.array(cells)))

    return union_all(unpivot_report(name, df) for name, df in reports.items())

"""Portfolio KPIs, overall and by asset type and location.

Dashboard reports accept the output of either ``asset_base`` or ``build_aggregated_asset_base`` and
give the same result. They attribute reactive spend to the asset on the work order, while analyst
KPIs attribute it to the asset on the cost line. ``audits.reactive_spend_reconciliation`` explains
the differences.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.exact import percentage, rounded_mean, rounded_ratio, total
from kerbstone.functions.labels import in_high_flood_zone
from kerbstone.functions.scoring import is_poor
from kerbstone.operators.base import asset_lifecycle, join_sites, join_inspection_counts
from kerbstone.operators.rollups import reactive_rollup, spend_rollup
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.portfolio import Portfolio

_SCORE_COLUMN = "latest_condition_score"
_AGED_THRESHOLD_PCT = 80
_DASHBOARD_MONEY_COLUMNS = (
    "maintenance_spend_aud",
    "reactive_cost_aud",
    "capital_pipeline_aud",
)

# Dashboard label and note for each KPI, in display order.
_KPI_LABELS = {
    "total_assets": ("Total assets", "Current active portfolio"),
    "total_replacement_value_aud": (
        "Total replacement value (AUD)",
        "Portfolio replacement value",
    ),
    "average_condition_score": (
        "Average latest condition score",
        "5 = excellent, 1 = critical",
    ),
    "poor_critical_assets": (
        "Poor or critical assets",
        "Assets requiring intervention",
    ),
    "poor_critical_share_pct": (
        "Poor or critical share (%)",
        "Risk exposure in current portfolio",
    ),
    "total_maintenance_spend_aud": (
        "Total maintenance spend (AUD)",
        "Completed work order spend",
    ),
    "reactive_maintenance_share_pct": (
        "Reactive maintenance share (%)",
        "Share of maintenance spend that is unplanned",
    ),
    "assets_past_80pct_life": (
        "Assets past 80% of expected life",
        "Age-based renewal pressure",
    ),
    "planned_capital_pipeline_aud": (
        "Planned capital pipeline (AUD)",
        "Forward renewal estimate",
    ),
}


def condition_aggregates(score_col: str, policy: Policy) -> list[Column]:
    """Return aggregate expressions for row count, mean score and poor-score count."""
    return [
        F.count("*").alias("asset_count"),
        rounded_mean(score_col).alias("avg_condition_score"),
        F.count_if(is_poor(score_col, policy)).alias("poor_critical_assets"),
    ]


def _ensure_row_weights(base: DataFrame, policy: Policy) -> DataFrame:
    """Add a ``repeats`` weight of 1 and per-row score totals unless ``base`` is pre-aggregated."""
    if "repeats" in base.columns:
        return base
    return base.withColumns(
        {
            "repeats": F.lit(1),
            "score_count": F.col(_SCORE_COLUMN).isNotNull().cast("int"),
            "score_sum": F.col(_SCORE_COLUMN),
            "poor_count": is_poor(_SCORE_COLUMN, policy).cast("int"),
        }
    )


@cache
def _mean_score() -> Column:
    return rounded_ratio(F.sum("score_sum"), F.sum("score_count"))


def _weighted_condition_aggregates() -> list[Column]:
    return [
        total("repeats").alias("asset_count"),
        _mean_score().alias("avg_condition_score"),
        total("poor_count").alias("poor_critical_assets"),
    ]


def _weight_by_repeats(column: str) -> Column:
    return F.col(column) * F.col("repeats")


def _weighted_sums(*columns: str) -> list[Column]:
    return [total(_weight_by_repeats(name)).alias(name) for name in columns]


@cache
def _kpi_aggregates(reactive: str) -> tuple[Column, ...]:
    asset_count = total("repeats")
    poor_count = total("poor_count")
    aged_count = total("repeats", F.col("life_consumed_pct") >= _AGED_THRESHOLD_PCT)
    maintenance_spend = total(_weight_by_repeats("maintenance_spend_aud"))
    return (
        asset_count.alias("total_assets"),
        F.sum(_weight_by_repeats("replacement_value_aud")).alias(
            "total_replacement_value_aud"
        ),
        _mean_score().alias("average_condition_score"),
        poor_count.alias("poor_critical_assets"),
        percentage(poor_count, asset_count).alias("poor_critical_share_pct"),
        aged_count.alias("assets_past_80pct_life"),
        maintenance_spend.alias("total_maintenance_spend_aud"),
        percentage(total(_weight_by_repeats(reactive)), maintenance_spend).alias(
            "reactive_maintenance_share_pct"
        ),
        total(_weight_by_repeats("capital_pipeline_aud")).alias(
            "planned_capital_pipeline_aud"
        ),
    )


def kpi_summary(base: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute the nine KPIs in one pass and unpivot them to string rows. Nulls become ``0.00``."""
    kpi_structs = [
        F.struct(
            F.lit(label).alias("metric"),
            F.coalesce(F.col(metric).cast("string"), F.lit("0.00")).alias("value"),
            F.lit(note).alias("note"),
        )
        for metric, (label, note) in _KPI_LABELS.items()
    ]
    kpis = _ensure_row_weights(base, policy).agg(*_kpi_aggregates("reactive_cost_aud"))
    return kpis.select(F.inline(F.array(kpi_structs)))


def asset_type_summary(base: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Summarise condition, backlog and spend by asset type, largest capital pipeline first."""
    return (
        _ensure_row_weights(base, policy)
        .groupBy("asset_type")
        .agg(
            *_weighted_condition_aggregates(),
            *_weighted_sums(*_DASHBOARD_MONEY_COLUMNS),
        )
        .orderBy(
            F.desc("capital_pipeline_aud"), F.desc("reactive_cost_aud"), "asset_type"
        )
    )


def suburb_risk_summary(base: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Summarise condition, flood exposure and spend by suburb, largest backlog first."""
    return (
        _ensure_row_weights(base, policy)
        .groupBy("suburb")
        .agg(
            *_weighted_condition_aggregates(),
            total("repeats", in_high_flood_zone()).alias("high_flood_risk_assets"),
            *_weighted_sums(*_DASHBOARD_MONEY_COLUMNS),
        )
        .orderBy(F.desc("poor_critical_assets"), F.desc("reactive_cost_aud"), "suburb")
    )


def portfolio_drilldown(base: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Roll up dashboard metrics at portfolio, ward and suburb level, overall and by asset type.

    ``place_level`` and ``by_type`` distinguish subtotals from null dimension values. The input is
    pre-aggregated at the finest grain, so only those rows are expanded for the six grouping sets.
    """
    dimensions = ["ward", "suburb", "asset_type"]
    money_columns = ["reactive_cost_aud", "capital_pipeline_aud"]
    additive_columns = ["repeats", "score_sum", "score_count", "poor_count"]
    sums = [F.sum(name).alias(name) for name in additive_columns] + _weighted_sums(
        "replacement_value_aud", *money_columns
    )
    preaggregated = _ensure_row_weights(base, policy).groupBy(*dimensions).agg(*sums)
    asset_count, *condition_metrics = _weighted_condition_aggregates()
    location_levels = [[], ["ward"], ["ward", "suburb"]]
    place_level = (
        F.when(F.grouping("ward") == 1, "portfolio")
        .when(F.grouping("suburb") == 1, "ward")
        .otherwise("suburb")
    )
    grouping_sets = [
        *location_levels,
        *([*level, "asset_type"] for level in location_levels),
    ]
    rollup = preaggregated.groupingSets(grouping_sets, *dimensions).agg(
        place_level.alias("place_level"),
        (F.grouping("asset_type") == 0).alias("by_type"),
        asset_count,
        total("replacement_value_aud").alias("replacement_value_aud"),
        *condition_metrics,
        *[total(name).alias(name) for name in money_columns],
    )
    leading_columns = ["place_level", "by_type"]
    return rollup.select(
        *leading_columns,
        *[name for name in rollup.columns if name not in leading_columns],
    )


def _assets_with_spend(portfolio: Portfolio) -> DataFrame:
    spend = spend_rollup(portfolio.cost_lines, portfolio.work_orders)
    return portfolio.assets.join(spend, "asset_id", "left")


def portfolio_kpis(portfolio: Portfolio, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the nine KPIs as a single row of numeric columns."""
    assets = asset_lifecycle(_assets_with_spend(portfolio), policy)
    weighted_assets = join_sites(
        join_inspection_counts(assets, portfolio.inspections, policy),
        portfolio.locations,
    )
    return weighted_assets.agg(*_kpi_aggregates("reactive_spend_aud"))


def asset_type_kpis(portfolio: Portfolio, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Aggregate condition and spend by asset type. Sites are not joined, so cause no fan-out."""
    return (
        join_inspection_counts(
            _assets_with_spend(portfolio), portfolio.inspections, policy
        )
        .groupBy("asset_type")
        .agg(
            *_weighted_condition_aggregates(),
            *_weighted_sums(
                "maintenance_spend_aud", "reactive_spend_aud", "capital_pipeline_aud"
            ),
        )
        .orderBy(
            F.desc("capital_pipeline_aud"), F.desc("reactive_spend_aud"), "asset_type"
        )
    )


def suburb_flood_risk(portfolio: Portfolio) -> DataFrame:
    """Aggregate condition, risk and reactive spend by suburb and flood zone.

    Only assets with both a site and an inspection are included.
    """
    reactive_spend = reactive_rollup(portfolio.work_orders, portfolio.cost_lines)
    assets = portfolio.assets.join(reactive_spend, "asset_id", "left")
    inspected_assets = join_inspection_counts(
        assets, portfolio.inspections, how="inner"
    )
    group_columns = ["suburb", "flood_risk_zone"]
    return (
        join_sites(inspected_assets, portfolio.locations, "inner")
        .groupBy(*group_columns)
        .agg(
            total("repeats").alias("asset_count"),
            _mean_score().alias("avg_condition_score"),
            total("high_risk_count").alias("high_risk_assets"),
            total(_weight_by_repeats("reactive_cost_aud")).alias("reactive_spend_aud"),
        )
        .orderBy(
            F.desc("high_risk_assets"), F.desc("reactive_spend_aud"), *group_columns
        )
    )

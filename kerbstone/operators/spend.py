"""Maintenance spend and work volume over time, by asset class and against standard costs."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbstone.functions.exact import (
    money_sum,
    zero_if_null,
    percentage,
    rounded_ratio,
    total,
)
from kerbstone.functions.labels import (
    CAPITAL,
    OPERATIONAL,
    PLANNED_CAPITAL,
    has_cost_type,
    is_planned_work,
    is_reactive_work,
    is_true,
)
from kerbstone.functions.periods import (
    is_in_year,
    fiscal_year_label,
    fiscal_year_number,
    month_label,
    month_number,
)
from kerbstone.operators.rollups import (
    order_line_count,
    with_asset_columns,
    with_order_totals,
)
from kerbstone.operators.rules import estimate_work_costs
from kerbstone.policy import DEFAULT_POLICY, Policy

_QUANTILES = {"p50_aud": 0.5, "p90_aud": 0.9, "p99_aud": 0.99}
_QUANTILE_ACCURACY = 5_000
_SKETCH_BITS = 14


def _trailing_year_window(partition_col: str) -> WindowSpec:
    """Return a window over monthly aggregates: the current and 11 preceding calendar months."""
    return Window.partitionBy(partition_col).orderBy("month").rangeBetween(-11, 0)


def monthly_spend_trend(work_orders: DataFrame, cost_lines: DataFrame) -> DataFrame:
    """Aggregate volume, spend and reactive share by work month (null for undated orders)."""
    spend = total("actual_cost_aud")
    reactive_spend = total("actual_cost_aud", is_reactive_work())
    return (
        with_order_totals(work_orders, cost_lines)
        .groupBy(month_number("work_date").alias("work_month"))
        .agg(
            order_line_count().alias("work_orders"),
            spend.alias("total_spend_aud"),
            reactive_spend.alias("reactive_spend_aud"),
            percentage(reactive_spend, spend).alias("reactive_share_pct"),
        )
        .withColumn("work_month", month_label("work_month"))
        .orderBy("work_month")
    )


def monthly_maintenance_trend(
    work_orders: DataFrame, cost_lines: DataFrame
) -> DataFrame:
    """Return :func:`monthly_spend_trend` in the dashboard's schema."""
    return monthly_spend_trend(work_orders, cost_lines).select(
        "work_month",
        F.col("work_orders").alias("total_work_orders"),
        F.col("total_spend_aud").alias("total_cost_aud"),
        "reactive_share_pct",
    )


def reactive_share_alerts(
    monthly_trend: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the months whose reactive share exceeds the policy's peak threshold."""
    is_peak = F.col("reactive_share_pct") > policy.reactive_peak_pct
    return monthly_trend.filter(F.col("work_month").isNotNull() & is_peak).orderBy(
        "work_month"
    )


def sustained_reactive_share(
    work_orders: DataFrame,
    cost_lines: DataFrame,
    assets: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the trailing 12-month reactive share and review level per asset class."""
    dated_orders = work_orders.filter(F.col("work_date").isNotNull())
    monthly_spend = (
        with_order_totals(
            with_asset_columns(dated_orders, assets, "asset_type"), cost_lines
        )
        .groupBy("asset_type", month_number("work_date").alias("month"))
        .agg(
            total("actual_cost_aud").alias("spend"),
            total("actual_cost_aud", is_reactive_work()).alias("reactive"),
        )
    )
    reactive_share = F.col("reactive_share_pct")
    review_level = (
        F.when(reactive_share > policy.reactive_review_pct, "review")
        .when(reactive_share > policy.reactive_watch_pct, "watch")
        .when(reactive_share.isNotNull(), "ok")
    )
    return (
        monthly_spend.select(
            "asset_type",
            month_label("month").alias("work_month"),
            F.sum("spend")
            .over(_trailing_year_window("asset_type"))
            .alias("spend_12m_aud"),
            F.sum("reactive")
            .over(_trailing_year_window("asset_type"))
            .alias("reactive_12m_aud"),
        )
        .withColumn(
            "reactive_share_pct", percentage("reactive_12m_aud", "spend_12m_aud")
        )
        .withColumn("review_level", review_level)
    )


def preventive_coverage(
    assets: DataFrame, work_orders: DataFrame, cost_lines: DataFrame, outcome_year: int
) -> DataFrame:
    """Compare a year's reactive work for assets with and without planned work in the prior year."""
    is_prior_planned = is_planned_work() & is_in_year("work_date", outcome_year - 1)
    is_outcome_reactive = is_reactive_work() & is_in_year("work_date", outcome_year)
    asset_totals = (
        with_order_totals(
            work_orders.filter(is_prior_planned | is_outcome_reactive), cost_lines
        )
        .groupBy("asset_id")
        .agg(
            F.bool_or(is_planned_work()).alias("covered"),
            F.count_if(is_reactive_work()).alias("orders"),
            total("actual_cost_aud", is_reactive_work()).alias("cost"),
        )
    )
    coverage_totals = (
        assets.join(asset_totals, "asset_id", "left")
        .groupBy("asset_type", is_true(F.col("covered")).alias("covered"))
        .agg(
            F.count("*").alias("asset_count"),
            total("orders").alias("reactive_orders"),
            total("cost").alias("reactive_cost_aud"),
        )
    )
    type_asset_count = F.sum("asset_count").over(Window.partitionBy("asset_type"))
    return coverage_totals.select(
        "asset_type",
        "covered",
        "asset_count",
        percentage("asset_count", type_asset_count).alias("share_of_type_pct"),
        "reactive_orders",
        "reactive_cost_aud",
        rounded_ratio("reactive_cost_aud", "asset_count").alias(
            "reactive_cost_per_asset_aud"
        ),
    )


def work_cost_variance(
    work_orders: DataFrame,
    cost_lines: DataFrame,
    assets: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare actual and standard cost by asset class and maintenance type.

    Orders missing either cost are excluded.
    """
    estimate = F.col("estimated_cost_aud")
    actual = F.col("actual_cost_aud")
    return (
        with_order_totals(estimate_work_costs(work_orders, assets, policy), cost_lines)
        .filter(estimate.isNotNull() & actual.isNotNull())
        .groupBy("asset_type", "maintenance_type")
        .agg(
            F.count("*").alias("work_orders"),
            F.sum(estimate).alias("estimated_aud"),
            F.sum(actual).alias("actual_aud"),
            percentage(F.sum(actual) - F.sum(estimate), F.sum(estimate)).alias(
                "variance_pct"
            ),
            F.count_if(actual > estimate).alias("overrun_orders"),
        )
    )


def work_cost_percentiles(
    work_orders: DataFrame, cost_lines: DataFrame, assets: DataFrame
) -> DataFrame:
    """Compute approximate p50, p90 and p99 order cost by asset class and maintenance type.

    Mergeable sketches avoid sorting each group. Each percentile is an actual order cost, with a
    rank error of at most about 0.02% of the group size.
    """
    cost = F.col("actual_cost_aud")
    quantiles = F.percentile_approx(
        cost.cast("double"), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_order_totals(
            with_asset_columns(work_orders, assets, "asset_type"), cost_lines
        )
        .filter(cost.isNotNull())
        .groupBy("asset_type", "maintenance_type")
        .agg(F.count("*").alias("work_orders"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def serviced_assets_estimate(work_orders: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct asset counts per maintenance type.

    Builds one HyperLogLog sketch per month, with a standard error under 1%, and merges them over
    the trailing window. Asset ids are hashed first because sketches ignore empty strings.
    """
    monthly_sketches = (
        work_orders.filter(
            F.col("asset_id").isNotNull() & F.col("work_date").isNotNull()
        )
        .groupBy("maintenance_type", month_number("work_date").alias("month"))
        .agg(
            F.count("*").alias("work_orders"),
            F.hll_sketch_agg(F.xxhash64("asset_id"), _SKETCH_BITS).alias("sketch"),
        )
    )
    year_sketch = F.hll_union_agg("sketch").over(
        _trailing_year_window("maintenance_type")
    )
    return monthly_sketches.select(
        "maintenance_type",
        month_label("month").alias("work_month"),
        "work_orders",
        F.hll_sketch_estimate("sketch").alias("assets_in_month"),
        F.hll_sketch_estimate(year_sketch).alias("assets_in_12m"),
    )


def fiscal_year_spend(cost_lines: DataFrame, assets: DataFrame) -> DataFrame:
    """Aggregate spend for each cost type by fiscal year, department and funding source."""
    departments = assets.select("asset_id", "owner_department")
    cost_type_totals = {
        "operational_aud": zero_if_null(
            money_sum("amount_aud", has_cost_type(OPERATIONAL))
        ),
        "capital_aud": zero_if_null(money_sum("amount_aud", has_cost_type(CAPITAL))),
        "planned_capital_aud": zero_if_null(
            money_sum("amount_aud", has_cost_type(PLANNED_CAPITAL))
        ),
    }
    total_spend = zero_if_null(money_sum("amount_aud"))
    fiscal_year = fiscal_year_number("cost_date").alias("fiscal_year")
    measures = {
        "line_count": F.count("*"),
        **cost_type_totals,
        "other_aud": total_spend - sum(cost_type_totals.values()),
        "total_aud": total_spend,
    }
    return (
        cost_lines.groupBy("asset_id", fiscal_year, "funding_source")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .join(departments, "asset_id", "left")
        .groupBy("fiscal_year", "owner_department", "funding_source")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumn("fiscal_year", fiscal_year_label("fiscal_year"))
    )

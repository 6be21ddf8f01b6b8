"""Work volume and cost aggregations per work order and per asset.

Reactive spend can be attributed in two ways, because a cost line and its work order may reference
different assets. :func:`reactive_rollup` uses the work order's asset and :func:`spend_rollup` uses
the cost line's.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.exact import money_sum, zero_if_null, total
from kerbstone.functions.labels import (
    CAPITAL,
    OPERATIONAL,
    PLANNED_CAPITAL,
    has_cost_type,
    has_work_order_id,
    is_reactive_work,
)
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.toolkit.skew import join_children, join_parent


def aggregate_order_totals(cost_lines: DataFrame) -> DataFrame:
    """Compute ``line_count`` and ``actual_cost_aud`` per linked work order.

    The cost is null if all of the order's amounts are null.
    """
    return (
        cost_lines.filter(F.col("linked_work_order_id").isNotNull())
        .groupBy(F.col("linked_work_order_id").alias("work_order_id"))
        .agg(
            F.count("*").alias("line_count"),
            F.sum("amount_aud").alias("actual_cost_aud"),
        )
    )


def with_order_totals(work_orders: DataFrame, cost_lines: DataFrame) -> DataFrame:
    """Left join work orders to their totals from :func:`aggregate_order_totals`.

    Pre-aggregating keeps the join one-to-one. If the total columns already exist, the input is
    returned unchanged so that several reports can share one join.
    """
    if {"line_count", "actual_cost_aud"} <= set(work_orders.columns):
        return work_orders
    return work_orders.join(aggregate_order_totals(cost_lines), "work_order_id", "left")


def with_asset_columns(
    work_orders: DataFrame, assets: DataFrame, *columns: str
) -> DataFrame:
    """Add the given asset columns to each work order; they are null if no asset matches."""
    asset_attributes = assets.select("asset_id", *columns)
    return join_parent(
        work_orders, asset_attributes, "asset_id", row_id="work_order_id"
    )


def join_reactive_orders(
    cost_lines: DataFrame, work_orders: DataFrame, how: str
) -> DataFrame:
    """Join cost lines to reactive orders, adding a ``reactive`` flag and ``order_asset_id``."""
    reactive_orders = work_orders.filter(is_reactive_work()).select(
        F.col("work_order_id").alias("linked_work_order_id"),
        F.col("asset_id").alias("order_asset_id"),
        F.lit(True).alias("reactive"),
    )
    return join_parent(
        cost_lines, reactive_orders, "linked_work_order_id", row_id="cost_id", how=how
    )


def order_line_count() -> Column:
    """Count each order once per cost line, and at least once (the dashboard's volume metric)."""
    return F.sum(F.coalesce("line_count", F.lit(1)))


def work_order_costs(work_orders: DataFrame, cost_lines: DataFrame) -> DataFrame:
    """Return one row per work order and linked cost line.

    An order with no cost lines has a single row with an amount of 0.
    """
    lines = cost_lines.drop("asset_id").withColumnRenamed(
        "linked_work_order_id", "work_order_id"
    )
    return join_children(work_orders, lines, "work_order_id", row_id="cost_id").select(
        "work_order_id",
        "cost_id",
        "asset_id",
        "work_date",
        "maintenance_type",
        "planned_unplanned",
        "cost_date",
        "cost_type",
        zero_if_null("amount_aud").alias("amount_aud"),
    )


def cost_rollup(cost_lines: DataFrame) -> DataFrame:
    """Aggregate lifetime cost per ledger asset id: total, linked to work, and by cost type."""
    return cost_lines.groupBy("asset_id").agg(*_cost_aggregates())


def spend_rollup(cost_lines: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Aggregate total, maintenance, reactive and planned spend by the cost line's asset.

    Lines with a null join key bypass the join, since they match no order and would cause skew.
    """
    has_link = F.col("linked_work_order_id").isNotNull()
    linked_lines = join_reactive_orders(
        cost_lines.filter(has_link), work_orders, "left"
    )
    all_lines = linked_lines.unionByName(
        cost_lines.filter(~has_link), allowMissingColumns=True
    )
    return all_lines.groupBy("asset_id").agg(*_spend_aggregates())


# Cached because building these expressions takes hundreds of JVM calls and most reports use them.
@cache
def _cost_aggregates() -> tuple[Column, ...]:
    return (
        money_sum("amount_aud").alias("total_cost_aud"),
        money_sum("amount_aud", has_work_order_id()).alias("maintenance_spend_aud"),
        money_sum("amount_aud", has_cost_type(OPERATIONAL)).alias(
            "operational_cost_aud"
        ),
        money_sum("amount_aud", has_cost_type(CAPITAL)).alias("capital_cost_aud"),
        money_sum("amount_aud", has_cost_type(PLANNED_CAPITAL)).alias(
            "capital_pipeline_aud"
        ),
    )


@cache
def _spend_aggregates() -> tuple[Column, ...]:
    return (
        money_sum("amount_aud").alias("total_spend_aud"),
        money_sum("amount_aud", has_work_order_id()).alias("maintenance_spend_aud"),
        money_sum("amount_aud", F.col("reactive")).alias("reactive_spend_aud"),
        money_sum("amount_aud", has_cost_type(PLANNED_CAPITAL)).alias(
            "capital_pipeline_aud"
        ),
    )


def maintenance_rollup(work_orders: DataFrame) -> DataFrame:
    """Return total and reactive work order counts and the latest work date per asset id."""
    return work_orders.groupBy("asset_id").agg(
        F.count("*").alias("work_order_count"),
        F.count_if(is_reactive_work()).alias("reactive_work_order_count"),
        F.max("work_date").alias("last_work_date"),
    )


def aggregate_reactive_history(
    work_orders: DataFrame, cost_lines: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate lifetime and recent reactive work by the work order's asset in a single pass."""
    return (
        with_order_totals(work_orders.filter(is_reactive_work()), cost_lines)
        .groupBy("asset_id")
        .agg(
            order_line_count().alias("reactive_work_orders"),
            total("actual_cost_aud").alias("reactive_cost_aud"),
            total("actual_cost_aud", _is_recent(policy)).alias("reactive_cost_24m_aud"),
        )
    )


def reactive_rollup(work_orders: DataFrame, cost_lines: DataFrame) -> DataFrame:
    """Return reactive work volume and cost for each asset id with reactive orders."""
    return aggregate_reactive_history(work_orders, cost_lines).drop(
        "reactive_cost_24m_aud"
    )


def recent_reactive_rollup(
    work_orders: DataFrame, cost_lines: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return recent reactive cost for each asset id with recent reactive orders."""
    history = aggregate_reactive_history(
        work_orders.filter(_is_recent(policy)), cost_lines, policy
    )
    return history.select("asset_id", "reactive_cost_24m_aud")


def _is_recent(policy: Policy) -> Column:
    return F.col("work_date") >= policy.recent_since

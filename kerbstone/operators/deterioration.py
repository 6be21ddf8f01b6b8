"""Condition trends, deterioration rates and projections.

Inspections are deduplicated to one per asset and period before any window function runs, so window
size is bounded by the number of periods regardless of inspection frequency.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions.exact import rounded_ratio, total, unrounded_mean
from kerbstone.functions.periods import DAYS_PER_YEAR, is_in_year, year_label
from kerbstone.functions.scoring import condition_state, condition_states, is_poor
from kerbstone.operators.condition import (
    INSPECTION_ORDER,
    filter_dated_inspections,
    filter_valid_inspections,
)
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.toolkit.frames import last_per_key, window_by
from kerbstone.toolkit.skew import find_hot_keys

_SCORE_COLUMN = "condition_score"


def _scored(inspections: DataFrame) -> DataFrame:
    return filter_dated_inspections(inspections).filter(
        F.col(_SCORE_COLUMN).isNotNull()
    )


def _get_period_end_scores(inspections: DataFrame, period: Column) -> DataFrame:
    """Return the last score per asset and ``period``, with ``next_period`` and ``next_score``."""
    period_end_scores = last_per_key(
        inspections.withColumn("period", period),
        ["asset_id", "period"],
        INSPECTION_ORDER,
        [_SCORE_COLUMN],
    )
    window = window_by("asset_id").orderBy("period")
    return period_end_scores.repartition("asset_id").withColumns(
        {
            "next_period": F.lead("period").over(window),
            "next_score": F.lead(_SCORE_COLUMN).over(window),
        }
    )


def annual_condition_trend(
    inspections: DataFrame, assets: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the mean score and poor-score count by year and asset type over all inspections."""
    year = F.year("inspection_date").alias("inspection_year")
    per_asset = inspections.groupBy("asset_id", year).agg(
        F.sum(_SCORE_COLUMN).alias("score_sum"),
        F.count(_SCORE_COLUMN).alias("score_count"),
        F.count_if(is_poor(_SCORE_COLUMN, policy)).alias("poor_count"),
    )
    return (
        per_asset.join(assets, "asset_id")
        .groupBy("inspection_year", "asset_type")
        .agg(
            rounded_ratio(F.sum("score_sum"), F.sum("score_count")).alias(
                "avg_condition_score"
            ),
            F.sum("poor_count").alias("poor_critical_assets"),
        )
        .withColumn("inspection_year", year_label("inspection_year"))
        .orderBy("inspection_year", "asset_type")
    )


def condition_change(
    inspections: DataFrame, assets: DataFrame, from_year: int, to_year: int
) -> DataFrame:
    """Compare each asset type's rounded mean score between two years; a decline is negative."""

    def mean_score_for_year(year: int) -> Column:
        matches_year = F.col("inspection_year") == f"{year:04d}"
        return F.max(F.when(matches_year, F.col("avg_condition_score")))

    day = F.col("inspection_date")
    both_years = inspections.filter(
        is_in_year(day, from_year) | is_in_year(day, to_year)
    )
    return (
        annual_condition_trend(both_years, assets)
        .groupBy("asset_type")
        .agg(
            mean_score_for_year(from_year).alias("from_score"),
            mean_score_for_year(to_year).alias("to_score"),
        )
        .withColumn("score_change", F.col("to_score") - F.col("from_score"))
    )


def quarter_end_backlog(
    inspections: DataFrame,
    assets: DataFrame,
    from_year: int,
    to_year: int,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return quarter-end snapshots of condition and backlog by asset type for the given years.

    Each score is forward-filled until the asset's next inspection. Assets are pre-aggregated by
    validity interval, so only the aggregated rows are exploded into quarters.
    """
    day = F.col("inspection_date")
    has_poor_score = is_poor(_SCORE_COLUMN, policy)
    quarter = F.greatest((F.year(day) - from_year) * 4 + F.quarter(day), F.lit(1))
    last_quarter = F.coalesce(
        F.col("next_period") - 1, F.lit((to_year - from_year + 1) * 4)
    )
    intervals = (
        _get_period_end_scores(
            filter_dated_inspections(inspections).filter(day <= date(to_year, 12, 31)),
            quarter,
        )
        .join(assets, "asset_id")
        .groupBy("asset_type", "period", last_quarter.alias("until"))
        .agg(
            F.count("*").alias("assets"),
            F.sum(_SCORE_COLUMN).alias("score_sum"),
            F.count(_SCORE_COLUMN).alias("score_count"),
            F.count_if(has_poor_score).alias("poor"),
            total("replacement_value_aud", has_poor_score).alias("poor_value"),
        )
    )
    quarter_end = F.date_sub(
        F.add_months(F.lit(date(from_year, 1, 1)), F.col("quarter") * 3), 1
    )
    return (
        intervals.withColumn("quarter", F.explode(F.sequence("period", "until")))
        .groupBy(quarter_end.alias("quarter_end"), "asset_type")
        .agg(
            F.sum("assets").alias("inspected_assets"),
            rounded_ratio(F.sum("score_sum"), F.sum("score_count")).alias(
                "avg_condition_score"
            ),
            F.sum("poor").alias("poor_critical_assets"),
            F.sum("poor_value").alias("poor_value_aud"),
        )
    )


def deterioration_rates(
    inspections: DataFrame, assets: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the least-squares score change per year for assets inspected on at least two days."""
    slope_per_day = F.regr_slope(
        _SCORE_COLUMN, F.datediff("inspection_date", F.lit(policy.as_of))
    )
    trends = (
        filter_valid_inspections(inspections, policy)
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("inspection_count"),
            F.min("inspection_date").alias("first_date"),
            F.max("inspection_date").alias("last_date"),
            unrounded_mean(_SCORE_COLUMN).alias("mean_score"),
            (slope_per_day * DAYS_PER_YEAR).alias("score_per_year"),
        )
        .filter(F.col("first_date") < F.col("last_date"))
    )
    return assets.select("asset_id", "asset_type").join(trends, "asset_id")


def _count_yearly_transitions(
    inspections: DataFrame, assets: DataFrame, policy: Policy
) -> DataFrame:
    """Count asset-years by asset type, year-end state and next-year state (null if unobserved)."""
    has_next_year = F.col("next_period") == F.col("period") + 1
    return (
        _get_period_end_scores(_scored(inspections), F.year("inspection_date"))
        .join(assets, "asset_id")
        .groupBy(
            "asset_type",
            condition_state(_SCORE_COLUMN, policy).alias("from_state"),
            F.when(has_next_year, condition_state("next_score", policy)).alias(
                "to_state"
            ),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_if(F.col("next_period").isNull()).alias("last_seen"),
        )
    )


def condition_transitions(
    inspections: DataFrame, assets: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute year-to-year state transition counts and probabilities by asset type."""
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("asset_type", "from_state")
    )
    return (
        _count_yearly_transitions(inspections, assets, policy)
        .filter(F.col("to_state").isNotNull())
        .drop("last_seen")
        .withColumn("probability", F.col("transitions") / outgoing_total)
    )


def condition_projection(
    inspections: DataFrame,
    assets: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    years: int = 20,
) -> DataFrame:
    """Project yearly asset counts by asset type and state from historical transitions.

    Each asset type is aggregated to one row holding its initial distribution and transition matrix,
    and the Markov chain is iterated within that row. States with no observed outgoing transitions
    are treated as absorbing.
    """
    states = condition_states(policy)
    transition_counts = F.array(
        [total("transitions", F.col("to_state") == state) for state in states]
    )
    identity_row = F.array(
        [(F.col("from_state") == state).cast("double") for state in states]
    )
    outgoing_total = F.col("departures")
    probabilities = F.when(
        outgoing_total > 0,
        F.transform("arrivals", lambda count: count / outgoing_total),
    )
    state_index = F.array_position(F.lit(states), F.col("from_state")).cast("int") - 1
    chains = (
        _count_yearly_transitions(inspections, assets, policy)
        .groupBy("asset_type", "from_state")
        .agg(
            F.sum("last_seen").alias("starting"),
            total("transitions", F.col("to_state").isNotNull()).alias("departures"),
            transition_counts.alias("arrivals"),
        )
        .withColumns(
            {"position": state_index, "chances": probabilities.otherwise(identity_row)}
        )
        .groupBy("asset_type")
        .agg(
            F.array(
                [total("starting", F.col("from_state") == state) for state in states]
            )
            .cast("array<double>")
            .alias("start"),
            F.array_sort(F.collect_list(F.struct("position", "chances"))).alias(
                "matrix"
            ),
        )
    )
    distributions = F.aggregate(
        F.array_repeat(F.lit(0), years),
        F.array("start"),
        lambda acc, _: F.array_append(
            acc, _apply_transition_matrix(F.element_at(acc, -1), len(states))
        ),
    )
    counts_by_state = F.map_from_arrays(F.lit(states), "mix")
    return chains.select(
        "asset_type", F.posexplode(distributions).alias("years_ahead", "mix")
    ).select(
        "asset_type",
        "years_ahead",
        F.explode(counts_by_state).alias("condition_state", "expected_assets"),
    )


def _apply_transition_matrix(distribution: Column, state_count: int) -> Column:
    """Multiply the ``distribution`` row vector by the ``matrix`` column."""

    def add_weighted_row(acc: Column, matrix_row: Column) -> Column:
        asset_count = distribution[matrix_row["position"]]
        return F.zip_with(
            acc,
            matrix_row["chances"],
            lambda subtotal, prob: subtotal + asset_count * prob,
        )

    return F.aggregate(
        "matrix", F.array_repeat(F.lit(0.0), state_count), add_weighted_row
    )


def work_order_condition_effect(
    work_orders: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Return the last score on or before each work order's date and the first score after it.

    This as-of join uses a union and a window instead of pairing orders with inspections. Orders and
    end-of-day scores are sorted by date per asset, and each order takes the nearest preceding and
    following score. For hot assets, orders are salted and scores are replicated to every bucket.
    """
    hot_keys = find_hot_keys(work_orders, ["asset_id"], "work_order_id")
    order_columns = ["work_order_id", "asset_id", "work_date", "maintenance_type"]
    orders = work_orders.select(*order_columns, hot_keys.row_slice.alias("slice"))
    daily_scores = last_per_key(
        _scored(inspections),
        ["asset_id", "inspection_date"],
        ["inspection_id"],
        [_SCORE_COLUMN],
    ).select(
        "asset_id",
        F.col("inspection_date").alias("work_date"),
        F.struct("inspection_date", _SCORE_COLUMN).alias("finding"),
        hot_keys.every_slice.alias("slice"),
    )

    window = window_by("asset_id", "slice").orderBy("work_date", F.isnull("finding"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    has_date = F.col("work_date").isNotNull()
    before = F.last("finding", ignorenulls=True).over(preceding_window)
    after = F.when(has_date, F.expr("lead(finding) IGNORE NULLS").over(window))
    return (
        orders.unionByName(daily_scores, allowMissingColumns=True)
        .repartition("asset_id", "slice")
        .withColumns({"before": before, "after": after})
        .filter(F.col("finding").isNull())
        .select(
            *order_columns,
            F.col("before.inspection_date").alias("before_date"),
            F.col("before.condition_score").alias("before_score"),
            F.col("after.inspection_date").alias("after_date"),
            F.col("after.condition_score").alias("after_score"),
        )
        .withColumn("score_change", F.col("after_score") - F.col("before_score"))
    )

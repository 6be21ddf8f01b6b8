"""Derive each asset's current condition from its inspections.

The *latest* inspections are all those on the asset's most recent inspection date; the dashboard
keeps these ties. The *current* inspection is the latest inspection with the highest ID, used by
analyses that need one row per asset.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.labels import in_high_flood_zone, lookup
from kerbstone.functions.scoring import is_valid_score, is_poor
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.toolkit.frames import last_per_key, window_by
from kerbstone.toolkit.skew import HotKeys, find_hot_keys

INSPECTION_ORDER = ("inspection_date", "inspection_id")
FINDING_COLUMNS = ("condition_score", "condition_state", "defect_count", "risk_rating")


def filter_dated_inspections(inspections: DataFrame) -> DataFrame:
    """Return inspections with a non-null asset ID and inspection date."""
    return inspections.filter(
        F.col("asset_id").isNotNull() & F.col("inspection_date").isNotNull()
    )


def filter_valid_inspections(inspections: DataFrame, policy: Policy) -> DataFrame:
    """Filter out inspections with a placeholder score, a placeholder date or a future date."""
    in_period = F.col("inspection_date").between(policy.plausible_since, policy.as_of)
    return inspections.filter(in_period & is_valid_score("condition_score"))


def latest_condition(inspections: DataFrame, ties: str = "all") -> DataFrame:
    """Return the inspections on each asset's most recent inspection date.

    With ``ties="one"``, keep only the highest ``inspection_id`` on that date.
    """
    return get_latest_with_hot_keys(inspections, ties)[0]


def get_latest_with_hot_keys(
    inspections: DataFrame, ties: str = "all", partners: int = 1
) -> tuple[DataFrame, HotKeys | None]:
    """Return :func:`latest_condition` and the hot keys with enough ties to need a salted join.

    Inspections are shuffled once by asset, and downstream joins reuse that partitioning. Hot assets
    are prefiltered to their latest date and salted if still too large for one task. ``partners`` is
    the join fan-out: the number of rows each inspection may match.
    """
    columns = ["inspection_id", "asset_id", "inspection_date", *FINDING_COLUMNS]
    dated = filter_dated_inspections(inspections)
    if ties == "one":
        return (
            last_per_key(dated, ["asset_id"], INSPECTION_ORDER, FINDING_COLUMNS).select(
                *columns
            ),
            None,
        )
    if ties != "all":
        raise ValueError(f"ties must be 'all' or 'one', not {ties!r}")

    hot_keys = find_hot_keys(dated, ["asset_id"], "inspection_id", partners)
    if hot_keys:
        dated, hot_keys = _prefilter_hot_assets(dated, hot_keys)
    partition_columns = ["asset_id", "_slice"] if hot_keys else ["asset_id"]
    recency_window = window_by(*partition_columns).orderBy(F.desc("inspection_date"))
    ranked = (
        dated.withColumn("_slice", hot_keys.row_slice)
        .repartition(*partition_columns)
        .withColumn("_recency", F.rank().over(recency_window))
    )
    return ranked.filter(F.col("_recency") == 1).select(*columns), hot_keys


def _prefilter_hot_assets(
    inspections: DataFrame, hot_keys: HotKeys
) -> tuple[DataFrame, HotKeys]:
    """Filter hot assets to their latest date before the shuffle, so rows tie across salt buckets."""
    day = F.unix_date("inspection_date")
    latest_days = (
        inspections.filter(hot_keys.is_hot)
        .groupBy(hot_keys.key_hash.alias("key"), day.alias("day"))
        .count()
        .groupBy("key")
        .agg(F.max("day").alias("day"), F.max_by("count", "day").alias("ties"))
        .take(len(hot_keys.slices))
    )
    is_latest_day = day == lookup(
        hot_keys.key_hash, {row.key: row.day for row in latest_days}
    )
    remaining_hot_keys = hot_keys.sized(
        inspections.sparkSession, {row.key: row.ties for row in latest_days}
    )
    return inspections.filter(~hot_keys.is_hot | is_latest_day), remaining_hot_keys


def aggregate_latest_inspections(
    inspections: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate the latest inspections per asset into counts, a score sum and the minimum score."""
    score = F.col("condition_score")
    return (
        latest_condition(inspections)
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("repeats"),
            F.count(score).alias("score_count"),
            F.sum(score).alias("score_sum"),
            F.count_if(is_poor(score, policy)).alias("poor_count"),
            F.count_if(F.col("risk_rating").isin("High", "Critical")).alias(
                "high_risk_count"
            ),
            F.min(score).alias("latest_condition_score"),
        )
    )


def get_worst_latest_inspections(inspections: DataFrame, limit: int) -> DataFrame:
    """Return each asset's first ``limit`` latest inspections by score, state and risk rating."""
    sort_order = map(
        F.asc_nulls_last, ("condition_score", "condition_state", "risk_rating")
    )
    row_number = F.row_number().over(window_by("asset_id").orderBy(*sort_order))
    ranked = latest_condition(inspections).withColumn("_place", row_number)
    return ranked.filter(F.col("_place") <= limit).drop("_place")


def get_current_scores(inspections: DataFrame) -> DataFrame:
    """Return ``current_score`` per inspected asset; null if its current inspection has no score."""
    current = last_per_key(
        filter_dated_inspections(inspections),
        ["asset_id"],
        INSPECTION_ORDER,
        ["condition_score"],
    )
    return current.select("asset_id", F.col("condition_score").alias("current_score"))


def overdue_inspections(
    assets: DataFrame,
    locations: DataFrame,
    inspections: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return assets that are overdue for inspection or have an unknown due date.

    The inspection cycle starts at the last inspection, falling back to the install date. It is
    shorter for assets with any site in a high flood zone.
    """
    flood_exposure = locations.groupBy("asset_id").agg(
        F.bool_or(in_high_flood_zone()).alias("exposed")
    )
    last_inspections = (
        inspections.filter(F.col("inspection_date") <= policy.as_of)
        .groupBy("asset_id")
        .agg(F.max("inspection_date").alias("last_inspection_date"))
    )
    cycle_days = F.when(F.col("exposed"), policy.flood_inspection_cycle_days).otherwise(
        policy.inspection_cycle_days
    )
    due_date = F.date_add(
        F.coalesce("last_inspection_date", "install_date"), cycle_days
    )
    return (
        assets.join(flood_exposure, "asset_id", "left")
        .join(last_inspections, "asset_id", "left")
        .filter(due_date.isNull() | (due_date < policy.as_of))
        .select(
            "asset_id",
            "asset_type",
            "criticality",
            cycle_days.alias("cycle_days"),
            "last_inspection_date",
            due_date.alias("due_date"),
            F.datediff(F.lit(policy.as_of), due_date).alias("days_overdue"),
        )
    )

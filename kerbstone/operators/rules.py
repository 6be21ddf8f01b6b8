"""DataFrame transformations that apply business rules to the source tables.

Source labels are entered manually and often conflict with the rules. When a rule derives a label
that already exists in the source, the original value is preserved in a ``recorded_...`` column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions import scoring
from kerbstone.functions.exact import clamp, rounded_ratio
from kerbstone.functions.labels import CAPITAL, OPERATIONAL, band, differs, lookup
from kerbstone.functions.periods import fiscal_year_label, fiscal_year_number
from kerbstone.operators.base import join_latest_inspections, join_sites
from kerbstone.operators.rollups import with_asset_columns
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.toolkit.skew import (
    profile_key_skew,
    find_hot_keys,
    join_lookup,
    salted_join,
)


def _relabel(
    df: DataFrame, label_col: str, recorded_col: str, derived_label: Column
) -> DataFrame:
    return (
        df.withColumnRenamed(label_col, recorded_col)
        .withColumn(label_col, derived_label)
        .withColumn("differs", differs(label_col, recorded_col))
    )


def _has_type(asset_types: tuple[str, ...]) -> Column:
    return F.col("asset_type").isin(*asset_types)


def _join_sites_and_suburbs(
    assets: DataFrame, locations: DataFrame, suburbs: DataFrame
) -> DataFrame:
    suburb_lookup = suburbs.select("suburb", "flood_bias", "key_centre")
    return join_sites(
        assets, join_lookup(locations, suburb_lookup, "suburb", row_id="location_id")
    )


def label_fiscal_years(cost_lines: DataFrame) -> DataFrame:
    """Derive each cost line's July-to-June fiscal year from ``cost_date``."""
    label = fiscal_year_label(fiscal_year_number("cost_date"))
    return _relabel(cost_lines, "fiscal_year", "recorded_fiscal_year", label)


def classify_condition(
    inspections: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Map each inspection's score to a condition state."""
    state = scoring.condition_state("condition_score", policy)
    return _relabel(inspections, "condition_state", "recorded_state", state)


def rate_inspection_risk(
    inspections: DataFrame,
    assets: DataFrame,
    locations: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Derive a risk rating per inspection and asset site from score, criticality and flood zone."""
    location_hot_keys, max_sites = profile_key_skew(
        locations, "asset_id", "location_id"
    )
    inspection_hot_keys = find_hot_keys(
        inspections, ["asset_id"], "inspection_id", partners=max_sites
    )
    criticality = assets.select("asset_id", "criticality")
    enriched = salted_join(
        inspections, criticality, ["asset_id"], "left", left_hot=inspection_hot_keys
    )
    inspection_sites = salted_join(
        enriched,
        locations,
        ["asset_id"],
        "left",
        inspection_hot_keys,
        location_hot_keys,
    )
    rating = scoring.risk_rating("condition_score", policy)
    return _relabel(inspection_sites, "risk_rating", "recorded_rating", rating)


def assign_criticality(
    assets: DataFrame,
    locations: DataFrame,
    suburbs: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Derive criticality per asset and site.

    Structures are Critical, network assets in key centres are High, and all others are Medium.
    """
    criticality = (
        F.when(_has_type(policy.structure_types), "Critical")
        .when(_has_type(policy.network_types) & F.col("key_centre"), "High")
        .otherwise("Medium")
    )
    asset_sites = _join_sites_and_suburbs(assets, locations, suburbs)
    return _relabel(asset_sites, "criticality", "recorded_criticality", criticality)


def classify_flood_exposure(
    assets: DataFrame,
    locations: DataFrame,
    suburbs: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Derive ``exposure`` and flood zone per asset and site; null if the suburb is not assessed."""
    rules = policy.flood
    waterway_exposure = F.when(
        _has_type(rules.waterway_types), rules.waterway_exposure
    ).otherwise(0)
    asset_sites = _join_sites_and_suburbs(assets, locations, suburbs)
    site_exposures = asset_sites.withColumn(
        "exposure", F.col("flood_bias") + waterway_exposure
    )
    zone = band("exposure", rules.zone_floors, "Low")
    return _relabel(site_exposures, "flood_risk_zone", "recorded_zone", zone)


def model_condition(
    assets: DataFrame, locations: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute a ``modelled_score`` per asset and site without using inspection data."""
    score = scoring.modelled_score(policy)
    return join_sites(assets, locations).withColumn("modelled_score", score)


def maintenance_demand(
    assets: DataFrame, inspections: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the three-year order count and reactive probability for each latest inspection."""
    rules = policy.demand
    score = F.col("condition_score")
    wear = F.when(score >= rules.wear_below_score, 0).otherwise(
        rules.wear_below_score - score
    )
    factor = lookup("asset_type", rules.type_rate) + wear * rules.wear_per_point
    points_below_pivot = rules.reactive_pivot_score - score
    probability = (
        rules.reactive_at_pivot + points_below_pivot * rules.reactive_per_point
    )
    is_sound = score >= rules.sound_from_score
    baseline_orders = F.when(is_sound, rules.orders_when_sound).otherwise(
        rules.orders_when_worn
    )
    order_count = rounded_ratio(
        baseline_orders * factor, F.lit(rules.typical_factor), places=0
    )
    return join_latest_inspections(assets, inspections, "inner").select(
        "asset_id",
        "inspection_id",
        "condition_score",
        factor.alias("maintenance_factor"),
        clamp(probability, rules.reactive_floor, rules.reactive_ceiling).alias(
            "reactive_probability"
        ),
        F.when(order_count < 1, 1)
        .otherwise(order_count)
        .cast("long")
        .alias("expected_orders"),
    )


def classify_work_orders(
    work_orders: DataFrame, assets: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Derive each work order's planned flag, contractor flag, cost type and funding source."""
    rules = policy.work
    work_type = F.col("maintenance_type")
    is_planned = work_type.isin(*rules.planned_types)
    is_unplanned = work_type.isin(*rules.unplanned_types)
    is_long_job = F.col("labor_hours") > rules.contractor_above_hours
    return with_asset_columns(work_orders, assets, "asset_type").select(
        "work_order_id",
        F.when(is_planned, "Planned")
        .when(is_unplanned, "Unplanned")
        .alias("planned_unplanned"),
        F.when(_has_type(policy.structure_types) | is_long_job, "Yes")
        .otherwise("No")
        .alias("contractor_used"),
        F.when(work_type.isin(*rules.capital_types), CAPITAL)
        .when(is_planned | is_unplanned, OPERATIONAL)
        .alias("cost_type"),
        F.when(is_planned, "Operating Budget")
        .when(is_unplanned, "Reactive Maintenance Reserve")
        .alias("funding_source"),
    )


def estimate_work_costs(
    work_orders: DataFrame, assets: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add each order's ``asset_type`` and its ``estimated_cost_aud`` at standard rates."""
    orders = with_asset_columns(work_orders, assets, "asset_type")
    return orders.withColumn("estimated_cost_aud", scoring.standard_cost(policy))

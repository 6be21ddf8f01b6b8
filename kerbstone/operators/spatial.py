"""Spatial analysis: map grids, flood exposure by suburb and proximity clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.exact import zero_if_null, total
from kerbstone.functions.labels import in_high_flood_zone
from kerbstone.functions.scoring import is_poor
from kerbstone.operators.condition import get_current_scores, overdue_inspections
from kerbstone.operators.kpis import condition_aggregates
from kerbstone.operators.proximity import assign_grid_cells, find_connected_cell_pairs
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.portfolio import Portfolio
from kerbstone.toolkit.components import connected_components
from kerbstone.toolkit.skew import join_children, join_parent
from kerbstone.toolkit.workspace import materialised


def filter_valid_sites(locations: DataFrame) -> DataFrame:
    """Return sites with valid coordinates, excluding the (0, 0) placeholder."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_bounds = latitude.between(-90, 90) & longitude.between(-180, 180)
    return locations.filter(in_bounds & ((latitude != 0) | (longitude != 0)))


def condition_map_grid(
    assets: DataFrame,
    locations: DataFrame,
    inspections: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    cells_per_degree: int = 100,
) -> DataFrame:
    """Aggregate current condition and flood exposure over the distinct assets in each grid cell."""
    scores = assets.select("asset_id").join(
        get_current_scores(inspections), "asset_id", "left"
    )
    cell_columns = {
        "cell_row": F.floor(F.col("latitude") * cells_per_degree).cast("int"),
        "cell_col": F.floor(F.col("longitude") * cells_per_degree).cast("int"),
    }
    return (
        join_parent(
            filter_valid_sites(locations),
            scores,
            "asset_id",
            row_id="location_id",
            how="inner",
        )
        .withColumns(cell_columns)
        .groupBy("asset_id", "current_score", *cell_columns)
        .agg(F.bool_or(in_high_flood_zone()).alias("exposed"))
        .groupBy(*cell_columns)
        .agg(
            *condition_aggregates("current_score", policy),
            F.count_if("exposed").alias("high_flood_risk_assets"),
        )
    )


def flood_resilience_review(
    portfolio: Portfolio, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarise assets with a site in a high flood zone, grouped by that site's suburb.

    Suburbs are sorted by the replacement value of their poor-condition assets, descending, to show
    where to review drainage, bring renewals forward and inspect more often.
    """
    assets = portfolio.assets
    locations = portfolio.locations
    inspections = portfolio.inspections
    overdue = overdue_inspections(assets, locations, inspections, policy)
    enriched_assets = assets.join(
        get_current_scores(inspections), "asset_id", "left"
    ).join(overdue.select("asset_id", F.lit(True).alias("overdue")), "asset_id", "left")
    is_poor_asset = is_poor("current_score", policy)
    is_drain = F.col("asset_type") == "Drainage Line"
    exposed_sites = locations.filter(in_high_flood_zone())
    value = F.col("replacement_value_aud")
    return (
        join_parent(
            exposed_sites,
            enriched_assets,
            "asset_id",
            row_id="location_id",
            how="inner",
        )
        .select("asset_id", "suburb", "asset_type", value, "current_score", "overdue")
        .distinct()
        .groupBy("suburb")
        .agg(
            F.count("*").alias("exposed_assets"),
            total(value).alias("exposed_value_aud"),
            F.count_if(is_poor_asset).alias("poor_assets"),
            total(value, is_poor_asset).alias("poor_value_aud"),
            F.count_if(is_poor_asset & is_drain).alias("poor_drainage_lines"),
            F.count_if("overdue").alias("overdue_assets"),
        )
        .orderBy(F.desc("poor_value_aud"), "suburb")
    )


def renewal_work_packages(
    assets: DataFrame,
    locations: DataFrame,
    inspections: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    max_distance_m: float = 50,
) -> DataFrame:
    """Cluster poor-condition assets into work packages using connected components.

    Two assets are connected if they have sites at most ``max_distance_m`` apart. ``package_id`` is
    the smallest asset id in the package. An asset with no neighbour or no valid site forms a
    single-asset package.
    """
    poor_scores = get_current_scores(inspections).filter(
        is_poor("current_score", policy)
    )
    poor_assets = assets.join(poor_scores, "asset_id")
    sites = materialised(
        join_children(
            poor_assets,
            assign_grid_cells(filter_valid_sites(locations), max_distance_m),
            "asset_id",
            row_id="location_id",
        ).select(
            "asset_id", "replacement_value_aud", "location_id", "x", "y", "z", "cell"
        )
    )
    asset_nodes = sites.groupBy("asset_id", "replacement_value_aud").agg(
        F.min("cell").alias("node"), F.max("cell").alias("last_cell")
    )
    points = sites.filter(F.col("cell").isNotNull())
    multi_cell_assets = asset_nodes.filter(F.col("node") != F.col("last_cell")).select(
        "asset_id", "node"
    )
    same_asset_edges = join_parent(
        points, multi_cell_assets, "asset_id", row_id="location_id", how="inner"
    ).select(F.col("node").alias("source"), F.col("cell").alias("target"))
    components = connected_components(
        find_connected_cell_pairs(points).unionByName(same_asset_edges.distinct())
    )

    asset_components = materialised(
        join_parent(asset_nodes, components, "node", row_id="asset_id").select(
            "asset_id",
            "replacement_value_aud",
            F.coalesce("component", "node").alias("component"),
        )
    )
    packages = asset_components.groupBy("component").agg(
        F.min("asset_id").alias("first_asset"),
        F.count("*").alias("assets"),
        total("replacement_value_aud").alias("value"),
    )
    return join_parent(
        asset_components, packages, "component", row_id="asset_id"
    ).select(
        "asset_id",
        F.coalesce("first_asset", "asset_id").alias("package_id"),
        F.coalesce("assets", F.lit(1)).alias("package_assets"),
        F.coalesce("value", zero_if_null("replacement_value_aud")).alias(
            "package_value_aud"
        ),
    )

"""Denormalised asset tables used by most reports.

Each asset has one row per combination of site and latest inspection, and every row carries its full
monetary amounts. ``audits.double_counted_assets`` reports how much this fan-out inflates the
totals, and ``ties="one"`` removes the duplicates caused by tied inspections.

Large tables are aggregated per asset and joined one-to-one before any one-to-many joins.
Summaries and rankings avoid the full fan-out: see :func:`build_aggregated_asset_base` and
:func:`select_register_candidates`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions.exact import zero_if_null
from kerbstone.functions.scoring import flood_points, lifecycle
from kerbstone.operators.condition import (
    FINDING_COLUMNS,
    aggregate_latest_inspections,
    get_latest_with_hot_keys,
    get_worst_latest_inspections,
)
from kerbstone.operators.rollups import (
    cost_rollup,
    maintenance_rollup,
    aggregate_reactive_history,
)
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.portfolio import Portfolio
from kerbstone.toolkit.skew import (
    profile_key_skew,
    join_children,
    salted_join,
    drop_orphan_hot_keys,
)

DEFAULT_REGISTER_LIMIT = 25

_SITE_COLUMNS = ("suburb", "ward", "precinct", "flood_risk_zone")
_COST_COLUMNS = ("total_cost_aud", "maintenance_spend_aud", "operational_cost_aud")
_CAPITAL_COLUMNS = ("capital_cost_aud", "capital_pipeline_aud")
_REACTIVE_COLUMNS = (
    "reactive_work_orders",
    "reactive_cost_aud",
    "reactive_cost_24m_aud",
)
# These distinguish an asset's fan-out rows so that a sort can distribute them across tasks.
_FANOUT_ID_COLUMNS = ("location_id", "inspection_id")


def join_sites(assets: DataFrame, locations: DataFrame, how: str = "left") -> DataFrame:
    """Join assets to their locations, producing one row per asset and site."""
    return join_children(assets, locations, "asset_id", "location_id", how)


def join_latest_inspections(
    assets: DataFrame, inspections: DataFrame, how: str = "left"
) -> DataFrame:
    """Join assets to their latest inspections, keeping all ties."""
    latest_inspections, hot_keys = get_latest_with_hot_keys(inspections)
    return salted_join(
        assets, latest_inspections, ["asset_id"], how, right_hot=hot_keys
    )


def join_inspection_counts(
    assets: DataFrame,
    inspections: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    how: str = "left",
) -> DataFrame:
    """Join latest-inspection counts, keeping one row per asset. ``repeats`` is at least 1."""
    joined = assets.join(
        aggregate_latest_inspections(inspections, policy), "asset_id", how
    )
    return joined.withColumn("repeats", F.coalesce("repeats", F.lit(1)))


def join_latest_inspections_and_sites(
    assets: DataFrame, portfolio: Portfolio, ties: str = "all"
) -> DataFrame:
    """Return one row per combination of asset, latest inspection and site."""
    site_hot_keys, max_sites = profile_key_skew(
        portfolio.locations, "asset_id", "location_id"
    )
    sites, site_hot_keys = drop_orphan_hot_keys(
        portfolio.locations, site_hot_keys, portfolio.assets
    )
    latest_inspections, inspection_hot_keys = get_latest_with_hot_keys(
        portfolio.inspections, ties, partners=max_sites
    )
    joined = salted_join(
        assets, latest_inspections, ["asset_id"], "left", right_hot=inspection_hot_keys
    )
    return salted_join(
        joined, sites, ["asset_id"], "left", inspection_hot_keys, site_hot_keys
    )


def asset_lifecycle(assets: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``age_years`` and ``life_consumed_pct`` as of the reporting date."""
    return assets.withColumns(lifecycle(policy))


def build_asset_costs(
    portfolio: Portfolio, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per asset with the dashboard's age and spend metrics."""
    reactive_history = aggregate_reactive_history(
        portfolio.work_orders, portfolio.cost_lines, policy
    )
    return (
        asset_lifecycle(portfolio.assets, policy)
        .join(cost_rollup(portfolio.cost_lines), "asset_id", "left")
        .join(reactive_history, "asset_id", "left")
        .withColumns(
            {
                name: zero_if_null(name)
                for name in (*_COST_COLUMNS, *_CAPITAL_COLUMNS, *_REACTIVE_COLUMNS)
            }
        )
    )


def asset_base(
    portfolio: Portfolio, policy: Policy = DEFAULT_POLICY, ties: str = "all"
) -> DataFrame:
    """Build the dashboard's base table of assets with their site, condition, age and spend."""
    return _select_base_columns(
        join_latest_inspections_and_sites(
            build_asset_costs(portfolio, policy), portfolio, ties
        )
    )


def build_aggregated_asset_base(
    portfolio: Portfolio,
    policy: Policy = DEFAULT_POLICY,
    asset_costs: DataFrame | None = None,
) -> DataFrame:
    """Build :func:`asset_base` with tied inspections aggregated to one row per asset and site.

    Summaries match those of the full base table. Rankings by an asset's highest priority also
    match, because ``latest_condition_score`` holds the worst tied score. Pass ``asset_costs`` to
    reuse a precomputed :func:`build_asset_costs` result.
    """
    asset_costs = (
        build_asset_costs(portfolio, policy) if asset_costs is None else asset_costs
    )
    return join_sites(
        join_inspection_counts(asset_costs, portfolio.inspections, policy),
        portfolio.locations,
    )


def select_register_candidates(
    portfolio: Portfolio,
    policy: Policy = DEFAULT_POLICY,
    asset_costs: DataFrame | None = None,
    limit: int = DEFAULT_REGISTER_LIMIT,
) -> DataFrame:
    """Build :func:`asset_base`, pruning sites and ties that cannot rank in the top ``limit`` rows."""
    asset_costs = (
        build_asset_costs(portfolio, policy) if asset_costs is None else asset_costs
    )
    # Sites with equal flood points tie; the register breaks ties by suburb and flood zone.
    window = Window.partitionBy("asset_id", flood_points(policy))
    sort_order = map(F.asc_nulls_last, ("suburb", "flood_risk_zone"))
    site_rank = F.row_number().over(window.orderBy(*sort_order))
    sites = portfolio.locations.withColumn("_place", site_rank).filter(
        F.col("_place") <= limit
    )
    latest_inspections = get_worst_latest_inspections(portfolio.inspections, limit)
    return _select_base_columns(
        asset_costs.join(latest_inspections, "asset_id", "left").join(
            sites, "asset_id", "left"
        )
    )


def _select_base_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "asset_id",
        "asset_name",
        "asset_type",
        "install_date",
        "expected_life_years",
        "replacement_value_aud",
        "criticality",
        "owner_department",
        *_SITE_COLUMNS,
        *[
            F.col(name).alias(f"latest_{name}")
            for name in ("inspection_date", *FINDING_COLUMNS)
        ],
        "age_years",
        "life_consumed_pct",
        *_COST_COLUMNS,
        *_CAPITAL_COLUMNS,
        *_REACTIVE_COLUMNS,
    )


def analyst_asset_table(
    portfolio: Portfolio, policy: Policy = DEFAULT_POLICY, ties: str = "all"
) -> DataFrame:
    """Build the analyst table, worst condition first, with work history instead of reactive cost.

    Unlike in :func:`asset_base`, ``capital_cost_aud`` includes planned capital.
    """
    assets = (
        asset_lifecycle(portfolio.assets, policy)
        .join(cost_rollup(portfolio.cost_lines), "asset_id", "left")
        .join(maintenance_rollup(portfolio.work_orders), "asset_id", "left")
    )
    table = join_latest_inspections_and_sites(assets, portfolio, ties=ties).select(
        "asset_id",
        "asset_name",
        "asset_type",
        "install_date",
        "expected_life_years",
        "age_years",
        "life_consumed_pct",
        "replacement_value_aud",
        "criticality",
        *_SITE_COLUMNS,
        F.col("inspection_date").alias("latest_inspection_date"),
        *FINDING_COLUMNS,
        *[
            zero_if_null(name).alias(name)
            for name in ("work_order_count", "reactive_work_order_count")
        ],
        "last_work_date",
        *[zero_if_null(name).alias(name) for name in _COST_COLUMNS],
        (zero_if_null("capital_cost_aud") + zero_if_null("capital_pipeline_aud")).alias(
            "capital_cost_aud"
        ),
        *_FANOUT_ID_COLUMNS,
    )
    sort_order = [
        "condition_score",
        F.desc("capital_cost_aud"),
        "asset_id",
        *_FANOUT_ID_COLUMNS,
    ]
    # A sort reads its input twice, once to sample range bounds. Shuffle first so the joins run once.
    return (
        table.repartition("asset_id", *_FANOUT_ID_COLUMNS)
        .orderBy(sort_order)
        .drop(*_FANOUT_ID_COLUMNS)
    )

"""Estimate each inspector's scoring bias, controlling for asset and inspection date.

The model is ``score = asset level + inspector bias + asset type slope * date``. Given the biases,
the levels and slopes have closed-form solutions. Substituting them leaves one equation per
inspector, ``(D - W'W) b = r``, where ``D`` is diagonal and ``W`` is sparse, with one row per asset
and per asset type. This is solved by the conjugate gradient method. The number of inspectors grows
with the portfolio, so all vectors stay in DataFrames and only a few sums per iteration are
collected to the driver.

``W`` is about as large as the inspections table. It is written once, bucketed by matrix row, and
each iteration joins the much smaller vector to it.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from kerbstone.functions.parsing import ascii_upper
from kerbstone.operators.condition import filter_valid_inspections
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.sources.buckets import Buckets
from kerbstone.toolkit.files import join_path
from kerbstone.toolkit.skew import join_parent
from kerbstone.toolkit.workspace import (
    compact_writer,
    intermediates,
    materialised,
    scratch_folder,
)

# Equivalent to adding this many zero-bias inspections for each inspector.
_RIDGE_PENALTY = 10
_MAX_BROADCAST_INSPECTORS = 1_000_000


def fit_inspector_bias(
    inspections: DataFrame,
    assets: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Return ``inspection_count``, ``mean_score`` and ``bias`` for each ``inspector``.

    A positive bias indicates lenient scoring. Names are trimmed and compared ignoring ASCII case.
    Each bias is within ``tolerance`` of the joint least squares fit.
    """
    spark = inspections.sparkSession
    with intermediates(spark) as keep, scratch_folder(
        spark, "inspectors"
    ) as scratch_dir:
        pair_stats = materialised(
            _aggregate_by_asset_and_inspector(
                filter_valid_inspections(inspections, policy), assets, policy
            )
        )
        loadings = _materialise_loadings(pair_stats, join_path(scratch_dir, "loadings"))
        group_adjustments = _join_group_levels(
            loadings, loadings, F.col("response")
        ).agg(
            F.sum(F.col("amount") * F.col("level")).alias("explained"),
            F.sum(F.col("amount") ** 2 / F.col("group_size")).alias("absorbed"),
        )
        diagonal = F.col("inspection_count") + _RIDGE_PENALTY
        equations = (
            pair_stats.groupBy("inspector")
            .agg(
                F.sum("count").alias("inspection_count"),
                F.sum("scores").alias("scores"),
            )
            .join(group_adjustments, "inspector")
            .select(
                "inspector",
                "inspection_count",
                (F.col("scores").cast("double") / F.col("inspection_count")).alias(
                    "mean_score"
                ),
                diagonal.alias("diagonal"),
                (diagonal - F.col("absorbed")).alias("scale"),
                (F.col("scores") - F.col("explained")).alias("residual"),
            )
        )
        # All eigenvalues are at least the ridge penalty, so this keeps the error within tolerance.
        solution = _solve_conjugate_gradient(
            materialised(equations), loadings, tolerance * _RIDGE_PENALTY
        )
        return keep(
            solution.select("inspector", "inspection_count", "mean_score", "bias")
        )


def _aggregate_by_asset_and_inspector(
    inspections: DataFrame, assets: DataFrame, policy: Policy
) -> DataFrame:
    """Aggregate by asset and inspector, centring dates on the asset's mean inspection date."""
    score = F.col("condition_score")
    day_offset = F.datediff("inspection_date", F.lit(policy.as_of)).cast("double")
    pair_stats = materialised(
        inspections.groupBy(
            "asset_id", ascii_upper(F.trim("inspector")).alias("inspector")
        )
        .agg(
            F.count("*").alias("count"),
            F.sum(score).alias("scores"),
            F.sum(day_offset).alias("days"),
            (F.var_pop(day_offset) * F.count("*")).alias("spread"),
            F.sum(day_offset * score).alias("trend"),
        )
        .filter(F.col("inspector") != "")
    )
    asset_stats = (
        pair_stats.groupBy("asset_id")
        .agg(
            F.sum("count").alias("visits"),
            (F.sum("days") / F.sum("count")).alias("middle"),
        )
        .join(assets.select("asset_id", "asset_type"), "asset_id")
    )
    centred_days = F.col("days") - F.col("count") * F.col("middle")
    return join_parent(
        pair_stats, asset_stats, "asset_id", row_id="inspector", how="inner"
    ).withColumns(
        {
            "days": centred_days,
            "spread": F.col("spread") + centred_days**2 / F.col("count"),
            "trend": F.col("trend") - F.col("scores") * F.col("middle"),
        }
    )


def _materialise_loadings(pair_stats: DataFrame, path: str) -> DataFrame:
    """Aggregate by inspector and ``group_id``, write the sums bucketed by group and read them back.

    A group is an asset or an asset type. Each entry of ``W`` is ``amount`` divided by the square
    root of its group's total ``size``.
    """
    keys = ["group_id", "inspector"]
    measures = ["amount", "size", "response"]

    def select_measures(group_column: str, *columns: str) -> DataFrame:
        # concat_ws omits the colon only for null, so the null group cannot collide with a string.
        group_id = F.concat_ws(":", group_column, F.lit(group_column))
        values = [F.col(name).cast("double") for name in columns]
        return pair_stats.select(group_id, "inspector", *values).toDF(*keys, *measures)

    def sum_measures(df: DataFrame) -> DataFrame:
        return df.groupBy(keys).agg(*[F.sum(name).alias(name) for name in measures])

    spark = pair_stats.sparkSession
    buckets = Buckets.fitting(pair_stats, "group_id")
    type_loadings = sum_measures(
        select_measures("asset_type", "days", "spread", "trend")
    )
    loadings = sum_measures(
        buckets.aligned(
            select_measures("asset_id", "count", "count", "scores").union(type_loadings)
        )
    )
    buckets.write(spark, compact_writer(loadings), path)
    return buckets.read(spark, path, loadings.schema)


def _join_group_levels(
    loadings: DataFrame, terms: DataFrame, term: Column
) -> GroupedData:
    """Join each group's fitted ``level`` to the loadings and group the result by inspector.

    ``level`` is the group's sum of ``term`` divided by its total size. Each task shuffles one row
    per inspector in its partition, so the partition count is capped at the number of cores.
    """
    levels = (
        terms.groupBy("group_id")
        .agg(F.sum("size").alias("group_size"), F.sum(term).alias("total"))
        .filter(F.col("group_size") > 0)
        .withColumn("level", F.col("total") / F.col("group_size"))
    )
    joined = join_parent(
        loadings, levels.hint("merge"), "group_id", "inspector", how="inner"
    )
    num_cores = loadings.sparkSession.sparkContext.defaultParallelism
    return joined.coalesce(num_cores).groupBy("inspector")


def _solve_conjugate_gradient(
    equations: DataFrame, loadings: DataFrame, residual_tolerance: float
) -> DataFrame:
    """Add ``bias``, solved by conjugate gradient with ``scale`` as the diagonal preconditioner."""
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")

    def build_norm_coefficients(divisor: Column | int) -> Column:
        """Return the coefficients of the squared residual norm as a quadratic in the step size."""
        terms = residual**2, -2 * residual * matvec, matvec**2
        return F.array([F.sum(term / divisor) for term in terms])

    state = equations.withColumns(
        {"bias": F.lit(0.0), "direction": residual / F.col("scale")}
    )
    can_broadcast = equations.count() <= _MAX_BROADCAST_INSPECTORS
    while True:
        state = materialised(
            _with_matrix_vector_product(state, loadings, can_broadcast)
        )
        curvature, coeffs, scaled_coeffs = state.agg(
            F.sum(direction * matvec),
            build_norm_coefficients(1),
            build_norm_coefficients(F.col("scale")),
        ).first()
        if not curvature:
            return state
        step = scaled_coeffs[0] / curvature
        norm_sq, scaled_norm_sq = (
            a + b * step + c * step**2 for a, b, c in (coeffs, scaled_coeffs)
        )
        state = state.withColumns(
            {
                "bias": F.col("bias") + step * direction,
                "residual": residual - step * matvec,
            }
        ).withColumn(
            "direction",
            residual / F.col("scale") + scaled_norm_sq / scaled_coeffs[0] * direction,
        )
        if norm_sq <= residual_tolerance**2:
            return state


def _with_matrix_vector_product(
    state: DataFrame, loadings: DataFrame, broadcast: bool
) -> DataFrame:
    """Set ``image`` to the product of ``(D - W'W)`` and ``direction``."""
    directions = state.select("inspector", "direction")
    if broadcast:
        terms = loadings.join(F.broadcast(directions), "inspector")
    else:
        terms = join_parent(
            loadings, directions, "inspector", row_id="group_id", how="inner"
        )
    gram_product = _join_group_levels(
        loadings, terms, F.col("amount") * F.col("direction")
    ).agg(F.sum(F.col("amount") * F.col("level")).alias("value"))
    matvec = F.col("diagonal") * F.col("direction") - F.col("value")
    return (
        state.join(gram_product, "inspector").withColumn("image", matvec).drop("value")
    )

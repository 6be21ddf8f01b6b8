"""Grid-based geospatial proximity search that avoids pairwise point comparisons.

Points are converted to 3D Cartesian coordinates, so the poles and the antimeridian need no special
handling. They are bucketed into cubic *cells* small enough that any two points in a cell are within
the search radius. Two cells are *connected* if a point in one is within the radius of a point in
the other.

Cells are compared by bounding box and by one representative point each. A pair is pruned if its
boxes are too far apart, and accepted if its representatives are within the radius. Only unresolved
pairs are subdivided and compared again, and single-point boxes always resolve. The result is exact,
and duplicate coordinates add no comparisons.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.toolkit.frames import union_all
from kerbstone.toolkit.workspace import materialised

EARTH_RADIUS_M = 6_371_000

_AXES = ("x", "y", "z")
# Distances are in cell widths. The search radius is slightly above the cell diagonal, sqrt(3).
_RADIUS_IN_CELLS = 1.7321
_BLOCK_CELLS = 8
_SUBDIVISION_FACTOR = 4
_AXIS_BITS = 21
_TILE_BITS = 7


def assign_grid_cells(sites: DataFrame, reach_m: float) -> DataFrame:
    """Add ``x``, ``y``, ``z`` and ``cell`` to rows that have a ``latitude`` and a ``longitude``."""
    sphere_radius = (
        _RADIUS_IN_CELLS / (2 * math.sin(reach_m / (2 * EARTH_RADIUS_M)))
        if reach_m > 0
        else math.inf
    )
    if sphere_radius >= 2 ** (_AXIS_BITS - 1):
        raise ValueError(f"The reach must be at least 11 metres, not {reach_m}")
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return sites.withColumns(
        {
            "x": F.cos(latitude) * F.cos(longitude) * sphere_radius,
            "y": F.cos(latitude) * F.sin(longitude) * sphere_radius,
            "z": F.sin(latitude) * sphere_radius,
        }
    ).withColumn("cell", _cell_id())


def _cell_id() -> Column:
    """Pack the three cell indices into one long, high bits first to preserve spatial locality."""
    indices = [F.floor(axis) + 2 ** (_AXIS_BITS - 1) for axis in _AXES]
    packed = F.lit(0)
    for index in indices:
        packed = packed * 2 ** (_AXIS_BITS - _TILE_BITS) + F.shiftright(
            index, _TILE_BITS
        )
    for index in indices:
        packed = packed * 2**_TILE_BITS + index % 2**_TILE_BITS
    return packed


def find_connected_cell_pairs(points: DataFrame) -> DataFrame:
    """Return cell pairs (``source < target``) that have a point pair within the search radius."""
    pair_columns = ["source", "target"]
    connected_by_level = []
    pairs = _find_candidate_pairs(_build_bounding_boxes(points, level=0))
    while True:
        compared = materialised(_prune_pairs_by_distance(pairs))
        connected = compared.filter(F.col("touches")).select(*pair_columns)
        connected_by_level.append(connected)
        unresolved = compared.filter(~F.col("touches")).join(
            connected, pair_columns, "anti"
        )
        if unresolved.isEmpty():
            return union_all(connected_by_level).distinct()
        pairs = _subdivide_pairs(unresolved, points, level=len(connected_by_level))


def _box_id(level: int) -> Column:
    return F.struct(
        [
            F.floor(F.col(axis) * _SUBDIVISION_FACTOR**level).alias(axis)
            for axis in _AXES
        ]
    )


def _build_bounding_boxes(points: DataFrame, level: int) -> DataFrame:
    """Return the cell, bounds and representative point of each non-empty cube at ``level``."""
    point_hash = F.xxhash64(*_AXES)
    aggregates = [
        aggregate
        for axis in _AXES
        for aggregate in (
            F.min(axis).alias(f"{axis}_low"),
            F.max(axis).alias(f"{axis}_high"),
            F.min_by(axis, point_hash).alias(axis),
        )
    ]
    return points.groupBy("cell", _box_id(level).alias("id")).agg(*aggregates)


def _box_struct(side: str, boxes: DataFrame) -> Column:
    """Pack the box columns into a struct named ``side``, so one row can hold a pair of boxes."""
    return F.struct(*boxes.columns).alias(side)


def _find_candidate_pairs(cells: DataFrame) -> DataFrame:
    """Join each cell to the cells of every block in range. The small block size bounds fan-out."""
    block_columns = [f"{axis}_block" for axis in _AXES]
    block_indices = [
        F.floor(F.col(axis) / _BLOCK_CELLS).alias(f"{axis}_block") for axis in _AXES
    ]
    replicated = cells
    for axis, block_column in zip(_AXES, block_columns, strict=True):
        first = F.floor((F.col(f"{axis}_low") - _RADIUS_IN_CELLS) / _BLOCK_CELLS)
        last = F.floor((F.col(f"{axis}_high") + _RADIUS_IN_CELLS) / _BLOCK_CELLS)
        replicated = replicated.withColumn(
            block_column, F.explode(F.sequence(first, last))
        )
    return (
        cells.select(_box_struct("a", cells), *block_indices)
        .join(replicated.select(_box_struct("b", cells), *block_columns), block_columns)
        .filter(F.col("a.cell") < F.col("b.cell"))
    )


def _subdivide_pairs(unresolved: DataFrame, points: DataFrame, level: int) -> DataFrame:
    """Expand each unresolved pair into all pairs of its child boxes at ``level``."""
    cells = unresolved.select(F.explode(F.array("source", "target")).alias("cell"))
    child_boxes = _build_bounding_boxes(points, level).join(cells, "cell", "semi")
    for side in ("a", "b"):
        parent_id = _box_id(level - 1).alias(f"{side}_id")
        unresolved = unresolved.join(
            child_boxes.select(parent_id, _box_struct(side, child_boxes)), f"{side}_id"
        )
    return unresolved


def _prune_pairs_by_distance(pairs: DataFrame) -> DataFrame:
    """Drop box pairs beyond the radius and flag those whose representative points are within it."""
    a, b = F.col("a"), F.col("b")

    def is_within_radius(offsets: list[Column]) -> Column:
        return sum(offset * offset for offset in offsets) <= _RADIUS_IN_CELLS**2

    def axis_gap(axis: str) -> Column:
        low, high = f"{axis}_low", f"{axis}_high"
        return F.greatest(a[low] - b[high], b[low] - a[high], F.lit(0))

    return pairs.filter(is_within_radius([axis_gap(axis) for axis in _AXES])).select(
        a["cell"].alias("source"),
        b["cell"].alias("target"),
        a["id"].alias("a_id"),
        b["id"].alias("b_id"),
        is_within_radius([a[axis] - b[axis] for axis in _AXES]).alias("touches"),
    )

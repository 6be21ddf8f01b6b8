"""Tests for spatial clustering and connected components against a brute-force reference."""

import math
import random
import subprocess
import sys
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from kerbstone.operators import proximity
from kerbstone.operators.spatial import renewal_work_packages
from kerbstone.plans import renewal_planning
from kerbstone.plans.dashboard_sql import USABLE_SITES
from kerbstone.plans.per_asset_sql import CURRENT_SCORES
from kerbstone.schemas import build_schema
from kerbstone.toolkit import components
from tests.builders import make_dataframe, portfolio
from tests.comparison import assert_rows_equal, run_sql


def find_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        smaller, larger = sorted(
            [component_by_node[left], component_by_node[right]], key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {frozenset(members) for members in component_by_node.values()}


def haversine_metres(point_a, point_b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*point_a, *point_b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    haversine = min(1.0, math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


def compute_expected_packages(asset_values, sites):
    """Compute expected rows from poor-condition asset values and (asset_id, lat, lon) sites."""
    edges = [
        (a[0], b[0])
        for a, b in combinations(sites, 2)
        if haversine_metres(a[1:], b[1:]) <= 50
    ]
    return [
        (
            asset_id,
            min(members),
            len(members),
            sum(asset_values[member] or 0 for member in members),
        )
        for members in find_connected_components(asset_values, edges)
        for asset_id in members
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_work_packages_match_brute_force_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    poor_assets_sql = f"assets JOIN (FROM ({CURRENT_SCORES}) WHERE current_score < 2.5) USING (asset_id)"
    _, asset_values = run_sql(
        data_dir, f"SELECT asset_id, replacement_value_aud FROM {poor_assets_sql}"
    )
    _, sites = run_sql(
        data_dir,
        f"SELECT asset_id, latitude, longitude FROM {poor_assets_sql} JOIN ({USABLE_SITES}) USING (asset_id)",
    )
    actual_df = renewal_planning.renewal_work_packages(spark, data_dir)
    assert_rows_equal(actual_df, compute_expected_packages(dict(asset_values), sites))


def test_work_packages_near_poles_antimeridian_and_distance_threshold(
    spark, as_if_large
):
    rng = random.Random(0)

    def jitter(centre, max_offset):
        return round(centre + rng.uniform(-max_offset, max_offset), 6)

    points = [(jitter(-30, 0.004), jitter(141, 0.004)) for _ in range(300)]
    points += [(sign * jitter(89.998, 0.002), jitter(0, 180)) for sign in (1, -1) * 100]
    points += [
        (jitter(10, 0.003), sign * jitter(179.999, 0.001)) for sign in (1, -1) * 40
    ]
    points += [(round(20 + step * 0.000449, 6), 30) for step in range(150)]
    points += [(round(21 + step * 0.000450, 6), 30) for step in range(5)] + [
        (45, 45)
    ] * 40
    for base_latitude in range(12):
        for latitude in (base_latitude, base_latitude + 0.00050):
            points += [
                (jitter(latitude, 0.00003), jitter(60, 0.00003)) for _ in range(12)
            ]
    sites = [(f"A{rng.randrange(20_000)}", *point) for point in points]
    asset_values = {
        asset_id: rng.choice([None, 100]) for asset_id, *_ in [*sites, ("no site",)]
    }

    tables = portfolio(
        spark,
        assets=[
            {"asset_id": asset_id, "replacement_value_aud": asset_values[asset_id]}
            for asset_id in asset_values
        ],
        locations=[
            {"asset_id": asset_id, "latitude": latitude, "longitude": longitude}
            for asset_id, latitude, longitude in sites
        ],
        inspections=[
            {
                "asset_id": asset_id,
                "inspection_date": "2025-01-01",
                "condition_score": 2,
            }
            for asset_id in asset_values
        ],
    )
    actual_df = renewal_work_packages(
        tables.assets, tables.locations, tables.inspections
    )
    assert_rows_equal(actual_df, compute_expected_packages(asset_values, sites))


def test_edge_count_for_dense_points_is_bounded_by_grid_cell_pairs(spark):
    dense_points_df = spark.range(360_000).select(
        (F.floor(F.col("id") / 600) * 1e-6 - 30).alias("latitude"),
        (F.col("id") % 600 * 1e-6 + 141).alias("longitude"),
    )
    gridded_df = proximity.assign_grid_cells(dense_points_df, reach_m=50)
    cells = [cell for (cell,) in gridded_df.select("cell").distinct().collect()]
    edges = proximity.find_connected_cell_pairs(gridded_df).collect()
    assert len(edges) < len(cells) ** 2 < 2000
    assert len(find_connected_components(cells, edges)) == 1


def test_connected_components_with_small_edge_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    rng = random.Random(0)
    node_ids = rng.sample(range(-(2**62), 2**62 - 1), 700)
    edges = [
        *zip(node_ids[:299], node_ids[1:300], strict=True),
        (node_ids[300], node_ids[300]),
    ]
    edges += [(node_ids[301], leaf) for leaf in node_ids[302:500]]
    edges += [tuple(rng.choices(node_ids[500:], k=2)) for _ in range(110)] * 2
    schema = build_schema(source=LongType(), target=LongType())
    edges_df = make_dataframe(
        spark,
        schema,
        [{"source": source, "target": target} for source, target in edges],
    )

    actual = defaultdict(list)
    for node, component in components.connected_components(
        edges_df, arcs_at_once=40
    ).collect():
        actual[component].append(node)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component in members for component, members in actual.items())


def test_partition_merger_unpickles_on_executor_without_kerbstone(tmp_path):
    pickled_task = cloudpickle.dumps(components._make_partition_merger(arcs_at_once=40))
    load_script = "import pickle, sys; sys.modules['kerbstone'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
    )

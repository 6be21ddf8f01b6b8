"""Test top-k vector search against a brute-force reference implementation."""

import numpy as np
import pyarrow as pa
import pytest

from kerbstone.llm import vector_search
from kerbstone.llm.vector_search import segment_statistics, top_k
from tests.comparison import max_partition_fraction, collect_sorted_rows
from tests.llm.corpora import table, with_placeholder_columns


def create_vectors_df(spark, rows, element_type="long"):
    return table(spark, rows, f"vec_id long, embedding array<{element_type}>")


def brute_force_top_k(matrix, query_ids, k, metric):
    for query_id in query_ids:
        if metric == "inner_product":
            scores = matrix @ matrix[query_id]
            ranked_ids = np.argsort(-scores, kind="stable")
        else:
            scores = ((matrix - matrix[query_id]) ** 2).sum(axis=1)
            ranked_ids = np.argsort(scores, kind="stable")
        for rank, neighbour_id in enumerate(
            ranked_ids[ranked_ids != query_id][:k], start=1
        ):
            yield query_id, rank, neighbour_id, pytest.approx(
                scores[neighbour_id], rel=1e-9, abs=1e-9
            )


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
@pytest.mark.parametrize(
    ("element", "block_components"), [("long", 4000), ("double", 2**20)]
)
def test_matches_brute_force(spark, metric, element, block_components):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 13)) * rng.uniform(0.1, 2, (3000, 1))
    if element == "long":
        matrix = np.rint(matrix).astype(int)
        matrix[::3] = matrix[0]
    vectors = create_vectors_df(spark, enumerate(matrix.tolist()), element)
    result = top_k(
        vectors.filter("vec_id % 7 = 0"),
        vectors,
        5,
        metric,
        block_components=block_components,
    )
    assert collect_sorted_rows(result) == list(
        brute_force_top_k(matrix, range(0, 3000, 7), 5, metric)
    )


def test_handles_multiple_cells_per_task_split_across_arrow_batches(spark, configure):
    configure("spark.sql.shuffle.partitions", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    matrix = np.random.default_rng(4).integers(-2, 3, (120, 4))
    vectors = create_vectors_df(spark, [*enumerate(matrix.tolist())] * 2)
    result = top_k(vectors.filter("vec_id % 9 = 0"), vectors, 4, block_components=8)
    assert collect_sorted_rows(result) == list(
        brute_force_top_k(matrix, range(0, 120, 9), 4, "inner_product")
    )


def test_identical_vectors_are_partitioned_evenly_and_replicated_per_block(spark):
    vectors = create_vectors_df(spark, [(vec_id, [1, 2]) for vec_id in range(4000)])
    partitioned = vector_search._partition_into_cells(
        vectors.filter("vec_id < 80"), vectors, blocks=2, stripes=4
    )
    assert collect_sorted_rows(partitioned.groupBy("streamed").count()) == [
        (0, 4 * 80),
        (1, 2 * 4000),
    ]
    assert max_partition_fraction(partitioned) < 0.15


def test_bounds_never_exceed_distance_and_tighten_with_shorter_segments():
    a, b = np.random.default_rng(2).normal(size=(2, 500, 30))
    bounds = [
        ((segment_statistics(a, length) - segment_statistics(b, length)) ** 2).sum(
            axis=1
        )
        for length in (32, 8, 2, 1)
    ]
    assert (np.diff(bounds, axis=0) > -1e-9).all()
    assert bounds[-1] == pytest.approx(((a - b) ** 2).sum(axis=1))


def test_prunes_most_pairs_before_exact_scoring(monkeypatch):
    pair_counts = []
    original_exact_costs = vector_search._exact_costs

    def exact_costs_spy(queries, candidates, query_indices, candidate_indices, metric):
        pair_counts.append(len(query_indices))
        return original_exact_costs(
            queries, candidates, query_indices, candidate_indices, metric
        )

    monkeypatch.setattr(vector_search, "_exact_costs", exact_costs_spy)
    random_walks = np.random.default_rng(3).normal(size=(10_000, 64)).cumsum(axis=1)
    arrow_table = pa.table(
        {"vec_id": range(len(random_walks)), "embedding": random_walks.tolist()}
    )
    vectors = vector_search._Vectors.of(arrow_table, 64)
    candidate_batches = (
        vectors[start : start + 500] for start in range(0, len(random_walks), 500)
    )
    vector_search._search(vectors[:100], candidate_batches, 5, "squared_distance", True)
    assert sum(pair_counts) < 0.02 * 100 * len(random_walks)


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (5, None),
        (6, [None]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
        (None, [1.0]),
    ]
    rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, []),
        (2, [3.0]),
        (2, [0.0, 1.0]),
        *invalid_rows,
    ]
    vectors = with_placeholder_columns(
        create_vectors_df(spark, rows, "float"), "row column cost rank"
    )
    assert collect_sorted_rows(top_k(vectors, vectors, 5)) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 0.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert collect_sorted_rows(
        top_k(vectors.limit(1), vectors, 1, exclude_same_id=False)
    ) == [(1, 1, 1, 5.0)]


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    vectors = create_vectors_df(
        spark, [(1, [2**61 + 1]), (2, [3]), (3, [-3]), (4, [5])]
    )
    scores = [
        row.score
        for row in top_k(vectors.limit(1), vectors, 5).orderBy("rank").collect()
    ]
    assert scores == [2**63 - 1, 3 * 2**61 + 3, -3 * 2**61 - 3]


def test_handles_empty_input(spark):
    single_vector = create_vectors_df(spark, [(1, [1])])
    for queries, candidates in [
        (single_vector.limit(0), single_vector),
        (single_vector, single_vector.limit(0)),
        (single_vector, single_vector),
    ]:
        assert top_k(queries, candidates, 3).collect() == []

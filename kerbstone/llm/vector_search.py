"""Exact top-k vector search that prunes with segment statistics (Hwang, Han and Ahn, 2012).

When two vectors are split into segments, their squared distance is at least the sum over segments
of the segment length times the squared differences of the means and of the standard deviations.
Shorter segments give a tighter lower bound. A candidate is pruned at the first resolution where its
bound exceeds the query's current k-th best, and only the remaining candidates are scored exactly.
Given both norms, an inner product can be expressed as a distance, so the same bounds apply.

Queries are hash-partitioned into blocks that fit in task memory, and candidates into at least enough
stripes to use every core. Each task holds one block in memory and streams one stripe, tightening
the pruning thresholds as it goes, then emits k rows per query. Neither side is broadcast, and
duplicate vectors do not cause skew.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from kerbstone.llm.arrays import find_run_offsets

Metric = Literal["inner_product", "squared_distance"]

BLOCK_COMPONENTS = 2**22

# Larger stripes reduce query replication but make task retries more expensive.
_BLOCKS_PER_STRIPE = 16
_TASKS_PER_PARTITION = 4
_TILE_QUERIES = 128
_TILE_CANDIDATES = 2048
_GATHERED_COMPONENTS = 2**17
# Relative tolerance that keeps floating-point error in the bounds from pruning valid candidates.
_MARGIN = 1e-9


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    exclude_same_id: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact longs
    if both hold integers, and doubles otherwise. Ties go to the smaller ``vec_id``. If there are
    fewer than ``k`` candidates, all are returned. Shorter vectors are zero-padded.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Scores
    saturate on overflow. Rows that share an id are treated as one item and scored by its best
    vector. ``block_components`` limits memory per task and does not affect the results.
    """
    if k < 1 or metric not in ("inner_product", "squared_distance"):
        raise ValueError(
            "Choose k of at least 1, and 'inner_product' or 'squared_distance'"
        )
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = _filter_valid_vectors(
        queries, numeric_type
    ), _filter_valid_vectors(candidates, numeric_type)
    (query_count, query_size), (candidate_count, candidate_size) = (
        df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (queries, candidates)
    )
    size = max(query_size or 1, candidate_size or 1)
    blocks = max(math.ceil(query_count * size / block_components), 1)
    stripes = max(
        math.ceil(candidate_count * size / (_BLOCKS_PER_STRIPE * block_components)),
        math.ceil(queries.sparkSession.sparkContext.defaultParallelism / blocks),
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, stripe in _iter_cells(
            batches, size, max(block_components // size, 1)
        ):
            for matches in _search(block, stripe, k, metric, exclude_same_id):
                yield pa.record_batch(list(matches), ["query_id", "vec_id", "cost"])

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("cost", "vec_id"))
    score = 0 - F.col("cost") if metric == "inner_product" else F.col("cost")
    return (
        _partition_into_cells(queries, candidates, blocks, stripes)
        .mapInArrow(
            search_partition, f"query_id long, vec_id long, cost {numeric_type}"
        )
        .select("query_id", rank.alias("rank"), "vec_id", score.alias("score"))
        .filter(F.col("rank") <= k)
    )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled to give a lower bound on distance."""
    num_segments = math.ceil(vectors.shape[1] / length)
    padded = np.pad(vectors, [(0, 0), (0, num_segments * length - vectors.shape[1])])
    segments = padded.reshape(len(vectors), num_segments, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def _filter_valid_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    vector = F.col("embedding").cast(f"array<{numeric_type}>")
    # Also rejects null components (the predicate is null) and NaN (ordered above infinity).
    is_finite = F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    return df.filter(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("embedding")
    )


def _partition_into_cells(
    queries: DataFrame, candidates: DataFrame, blocks: int, stripes: int
) -> DataFrame:
    """Partition both inputs by ``cell``, a (block, stripe) pair, sorting queries first in each."""

    def hash_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    query_cols = {
        "block": hash_bucket(blocks),
        "stripe": explode_buckets(stripes),
        "streamed": F.lit(0),
    }
    candidate_cols = {
        "block": explode_buckets(blocks),
        "stripe": hash_bucket(stripes),
        "streamed": F.lit(1),
    }
    shuffle_partitions = int(
        queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = min(blocks * stripes, _TASKS_PER_PARTITION * shuffle_partitions)
    cell = F.col("block") * stripes + F.col("stripe")
    return (
        queries.withColumns(query_cols)
        .unionByName(candidates.withColumns(candidate_cols))
        .select(cell.alias("cell"), "streamed", "vec_id", "embedding")
        # Work per cell is queries times candidates, so Spark must not coalesce partitions by size.
        .repartitionById(num_tasks, (F.col("cell") % num_tasks).cast("int"))
        .sortWithinPartitions("cell", "streamed")
    )


@dataclass(frozen=True)
class _Vectors:
    """Vectors sorted by id, with segment statistics ordered from coarse to fine."""

    ids: np.ndarray
    values: np.ndarray
    squared_norms: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, size: int) -> "_Vectors":
        table = table.sort_by("vec_id")
        components = pc.list_flatten(table["embedding"]).to_numpy()
        lengths = pc.list_value_length(table["embedding"]).to_numpy()
        values = np.zeros((len(table), size), components.dtype)
        values[np.arange(size) < lengths[:, None]] = components
        segment_lengths = sorted(
            {max(size // num_segments, 2) for num_segments in (4, 16, 64)}, reverse=True
        )
        levels = [segment_statistics(values, length) for length in segment_lengths]
        squared_norms = np.square(values, dtype=float).sum(axis=1)
        return cls(table["vec_id"].to_numpy(), values, squared_norms, levels)

    def __getitem__(self, rows: slice) -> "_Vectors":
        levels = [level[rows] for level in self.levels]
        return _Vectors(
            self.ids[rows], self.values[rows], self.squared_norms[rows], levels
        )


def _iter_cells(
    batches: Iterator[pa.RecordBatch], size: int, max_batch_rows: int
) -> Iterator[tuple[_Vectors, Iterator[_Vectors]]]:
    """Yield the query block and candidate stream of each cell that has both.

    Expects batches ordered as by :func:`_partition_into_cells`.
    """

    def iter_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["cell"].to_numpy(), batch["streamed"].to_numpy()
            offsets = find_run_offsets(*keys, np.arange(len(batch)) // max_batch_rows)
            yield from (batch[start:end] for start, end in pairwise(offsets.tolist()))

    def get_group_key(run: pa.RecordBatch) -> tuple[int, int]:
        return run["cell"][0].as_py(), run["streamed"][0].as_py()

    current_cell, block = None, None
    for (cell, is_candidate), group in groupby(iter_runs(), get_group_key):
        if not is_candidate:
            current_cell = cell
            block = _Vectors.of(pa.Table.from_batches(group), size)
        elif cell == current_cell:
            yield block, (_Vectors.of(pa.table(run), size) for run in group)


def _search(
    queries: _Vectors,
    candidates: Iterable[_Vectors],
    k: int,
    metric: Metric,
    exclude_same_id: bool,
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return query ids, candidate ids and costs for each query's k lowest-cost matches.

    The cost is the squared distance or the negated inner product.
    """
    # Align tile boundaries so that rows with the same id stay together.
    tile_starts = np.unique(np.searchsorted(queries.ids, queries.ids[::_TILE_QUERIES]))
    tiles = [queries[start:end] for start, end in pairwise([*tile_starts, None])]
    top_matches = [(queries.ids[:0], queries.ids[:0], queries.values[:0, 0])] * len(
        tiles
    )
    tile_thresholds = [np.full(len(tile.ids), np.inf) for tile in tiles]
    for candidate_tile in _iter_candidate_tiles(candidates, k):
        for i, (tile, thresholds) in enumerate(
            zip(tiles, tile_thresholds, strict=True)
        ):
            row, column = _prune_by_lower_bound(
                tile, candidate_tile, thresholds, metric, exclude_same_id
            )
            costs = _exact_costs(tile, candidate_tile, row, column, metric)
            within_threshold = costs <= thresholds[row]
            new_matches = (
                tile.ids[row[within_threshold]],
                candidate_tile.ids[column[within_threshold]],
                costs[within_threshold],
            )
            top_matches[i], ranks = _select_top_k(
                *map(np.concatenate, zip(top_matches[i], new_matches, strict=True)), k
            )
            kth_query_ids, _, kth_costs = (
                values[ranks == k - 1] for values in top_matches[i]
            )
            has_k_matches = np.isin(tile.ids, kth_query_ids)
            thresholds[has_k_matches] = kth_costs[
                np.searchsorted(kth_query_ids, tile.ids[has_k_matches])
            ]
    return top_matches


def _iter_candidate_tiles(candidates: Iterable[_Vectors], k: int) -> Iterator[_Vectors]:
    """Yield candidate tiles, starting small to establish pruning thresholds early."""
    tile_size = k
    for vectors in candidates:
        start = 0
        while start < len(vectors.ids):
            tile_size = min(tile_size, _TILE_CANDIDATES)
            yield vectors[start : start + tile_size]
            start = start + tile_size
            tile_size = 2 * tile_size


def _prune_by_lower_bound(
    queries: _Vectors,
    others: _Vectors,
    thresholds: np.ndarray,
    metric: Metric,
    exclude_same_id: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of pairs whose lower bound is within the query radius at every resolution."""
    norm_sums = np.add.outer(queries.squared_norms, others.squared_norms)
    radius = (
        thresholds[:, None]
        if metric == "squared_distance"
        else norm_sums + 2 * thresholds[:, None]
    )
    radius = radius + _MARGIN * norm_sums
    pair_mask = np.not_equal.outer(queries.ids, others.ids) | (not exclude_same_id)
    candidate_indices = np.arange(len(others.ids))
    for query_stats, candidate_stats in zip(queries.levels, others.levels, strict=True):
        # Segment statistics preserve the vector's norm, so the norms can be reused.
        pair_mask &= ~(
            norm_sums - 2 * query_stats @ candidate_stats[candidate_indices].T > radius
        )
        if not (candidate_mask := pair_mask.any(axis=0)).all():
            candidate_indices = candidate_indices[candidate_mask]
            pair_mask, norm_sums, radius = (
                matrix[:, candidate_mask] for matrix in (pair_mask, norm_sums, radius)
            )
    row, column = np.nonzero(pair_mask)
    return row, candidate_indices[column]


def _exact_costs(
    queries: _Vectors,
    others: _Vectors,
    row: np.ndarray,
    column: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    def compute_cost(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if metric == "inner_product":
            return -np.einsum("ij,ij->i", left, right)
        return np.square(left - right).sum(axis=1)

    costs = np.empty(len(row), queries.values.dtype)
    int64_max = np.iinfo(np.int64).max
    max_norm_sum = queries.squared_norms.max() + others.squared_norms.max()
    may_overflow = costs.dtype == np.int64 and 2 * max_norm_sum >= int64_max
    batch_size = max(_GATHERED_COMPONENTS // queries.values.shape[1], 1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(row), batch_size)
    ):
        left, right = queries.values[row[batch]], others.values[column[batch]]
        costs[batch] = compute_cost(left, right)
        if may_overflow:
            approx_costs = compute_cost(left.astype(float), right.astype(float))
            (
                costs[batch][approx_costs >= int64_max],
                costs[batch][approx_costs <= -int64_max],
            ) = (int64_max, -int64_max)
    return costs


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, costs: np.ndarray, k: int
) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """Return the k lowest-cost distinct candidates per query, with their 0-based ranks."""
    pair_order = np.lexsort([costs, ids, query_ids])
    distinct = pair_order[find_run_offsets(query_ids[pair_order], ids[pair_order])[:-1]]
    order = distinct[np.lexsort([costs[distinct], query_ids[distinct]])]
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    top_indices = order[ranks < k]
    return (query_ids[top_indices], ids[top_indices], costs[top_indices]), ranks[
        ranks < k
    ]

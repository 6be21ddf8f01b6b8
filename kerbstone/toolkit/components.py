"""Connected components by iterative graph contraction.

Each iteration merges every node into a connected representative, then continues on the contracted
graph (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Representatives
are chosen by a hash that is reseeded each iteration, so the graph shrinks by a constant factor
regardless of topology, and a chain of any length takes a logarithmic number of iterations.

Each task merges nodes transitively over its local edges, not just by one hop. Edges are
range-partitioned, so when neighbouring nodes have similar ids the first iteration does almost all
the work. Once the graph fits within one task's chunk size, a single task finishes it.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.toolkit.skew import join_parent
from kerbstone.toolkit.workspace import intermediates, materialised

Batches = Iterator[pa.RecordBatch]

_ENDPOINT_COLUMNS = ("source", "target")


def connected_components(edges: DataFrame, arcs_at_once: int = 2_000_000) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, the id of a representative node.

    ``edges`` is undirected, with long columns ``source`` and ``target``. Each edge becomes two
    directed arcs, and a task holds about ``arcs_at_once`` arcs in memory, regardless of node degree.
    """
    with intermediates(edges.sparkSession) as keep_result:
        mappings = []
        while 2 * (edges := materialised(edges)).count() > arcs_at_once:
            arcs = (
                _to_bidirectional_edges(edges)
                .repartitionByRange(*_ENDPOINT_COLUMNS)
                .sortWithinPartitions("source")
            )
            candidates = _merge_nodes(arcs, len(mappings), arcs_at_once).groupBy("node")
            mapping = materialised(
                candidates.agg(F.min_by("component", "rank").alias("component"))
            )
            mappings.append(mapping)
            edges = _contract_edges(edges, mapping)

        labels = _merge_nodes(
            _to_bidirectional_edges(edges).coalesce(1), len(mappings), arcs_at_once
        ).drop("rank")
        for mapping in reversed(mappings):
            final_labels = materialised(labels).toDF("component", "final")
            labels = join_parent(
                mapping, final_labels, "component", row_id="node"
            ).select("node", F.coalesce("final", "component").alias("component"))
        return keep_result(labels)


def _to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    return edges.select(*_ENDPOINT_COLUMNS).union(
        edges.select(*reversed(_ENDPOINT_COLUMNS))
    )


def _merge_nodes(arcs: DataFrame, seed: int, arcs_at_once: int) -> DataFrame:
    ranks = [
        F.xxhash64(F.lit(seed), name).alias(f"{name}_rank")
        for name in _ENDPOINT_COLUMNS
    ]
    return arcs.select(*_ENDPOINT_COLUMNS, *ranks).mapInArrow(
        _make_partition_merger(arcs_at_once), "node long, component long, rank long"
    )


def _make_partition_merger(arcs_at_once: int) -> Callable[[Batches], Batches]:
    """Build a function that maps each source to the lowest-ranked node connected within its chunk.

    A closure is serialised by value, so executors do not need to import this package.
    """

    def find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        roots = np.arange(num_nodes)
        while len(left):
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
            roots_differ = roots[left] != roots[right]
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
        return roots

    def read_chunk(batches: Batches) -> list[pa.RecordBatch]:
        chunk, num_arcs = [], 0
        while num_arcs < arcs_at_once and (batch := next(batches, None)) is not None:
            chunk.append(batch)
            num_arcs += len(batch)
        return chunk

    def merge_partition(batches: Batches) -> Batches:
        while chunk := read_chunk(batches):
            source, target, *ranks = map(
                np.asarray, pa.Table.from_batches(chunk).columns
            )
            # Hashing a single 64-bit value is a bijection, so a rank uniquely identifies its node.
            rank, first_idx, inverse_idx = np.unique(np.concatenate(ranks), True, True)
            node = np.concatenate([source, target])[first_idx]
            left, right = np.split(inverse_idx, 2)
            source_idx = np.unique(left)
            root_idx = find_roots(len(node), left, right)[source_idx]
            yield pa.record_batch(
                {
                    "node": node[source_idx],
                    "component": node[root_idx],
                    "rank": rank[root_idx],
                }
            )

    return merge_partition


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        lookup = mapping.withColumnRenamed("node", endpoint)
        edges = join_parent(
            edges, lookup, endpoint, row_id=other_endpoint, how="inner"
        ).select(F.col("component").alias(endpoint), other_endpoint)
    return (
        edges.filter(F.col("source") != F.col("target"))
        .select(
            F.least("source", "target").alias("source"),
            F.greatest("source", "target").alias("target"),
        )
        .distinct()
    )

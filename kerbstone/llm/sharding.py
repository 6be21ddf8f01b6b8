"""Sharding by balanced label propagation, using only built-in Spark functions.

Linked documents start in random shards. In each pass, a move is proposed for any document with more
neighbours in another shard than in its own, and quotas limit which moves are applied (Ugander and
Backstrom, 2013): opposite moves between two shards cancel out, and the rest share the remaining
capacity of their target shard. Unlinked documents then fill each shard to capacity.

Neighbours moving simultaneously would just swap shards. To avoid this, a document follows only
neighbours with a smaller id in even passes, and only those with a larger id in odd passes.

Only aggregates per shard pair are collected to the driver.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.toolkit.skew import join_parent
from kerbstone.toolkit.workspace import intermediates, materialised

Flows = Counter[tuple[int, int]]

_BLOCKS_PER_PARTITION = 8


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    balance: Literal["rows", "bytes"] = "rows",
    max_passes: int = 12,
) -> DataFrame:
    """Assign each ``doc_id`` a ``shard`` and a contiguous, shuffled ``slot``, both zero-based.

    ``links`` holds undirected edges as ``source`` and ``target`` ids. With ``balance="rows"``,
    shard row counts differ by at most one. With ``"bytes"``, the per-shard sums of ``docs.size``
    agree to within a few documents. Balance takes priority: a group larger than a shard is split.

    The result is independent of the input partitioning. Rows with the same id, including null, are
    treated as one document with their maximum size; a null size or a size below 1 counts as 1.
    Duplicate links, self-loops, links to unknown documents and extra columns are ignored.
    """
    if num_shards < 1 or balance not in ("rows", "bytes"):
        raise ValueError("Choose at least one shard, balanced by 'rows' or 'bytes'")
    weight = F.greatest("size", F.lit(1)) if balance == "bytes" else F.lit(1)
    edges = materialised(_build_directed_edges(links))
    linked_ids = edges.select("doc_id", F.lit(True).alias("linked")).distinct()
    nodes = materialised(
        docs.groupBy("doc_id")
        .agg(F.max(weight).cast("long").alias("weight"))
        .join(linked_ids, "doc_id", "left")
    )
    totals = Counter(dict(nodes.groupBy("linked").sum("weight").collect()))
    capacities = _split_evenly(totals.total(), num_shards)

    initial = _distribute_by_capacity(
        nodes.filter("linked"), _split_evenly(totals[True], num_shards)
    )
    with intermediates(docs.sparkSession) as keep:
        linked, loads = _propagate_labels(initial, edges, capacities, max_passes)
        linked = keep(linked)
    unlinked = _distribute_by_capacity(
        nodes.filter(F.col("linked").isNull()), _remaining_capacity(capacities, loads)
    )
    assignment = _with_prefix_sum(
        linked.unionByName(unlinked), F.lit(1), within=["shard"]
    )
    return assignment.select("doc_id", "shard", F.col("preceding").alias("slot"))


def build_group_links(docs: DataFrame, key: str) -> DataFrame:
    """Build a star graph per non-null ``key``, linking each ``doc_id`` to the group's smallest."""
    members = docs.filter(F.col(key).isNotNull()).select(
        F.col("doc_id").alias("source"), F.col(key).alias("group")
    )
    hubs = (
        members.groupBy("group")
        .agg(F.min("source").alias("target"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    links = join_parent(
        members, materialised(hubs), "group", row_id="source", how="inner"
    )
    return links.filter(F.col("source") != F.col("target")).select("source", "target")


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write documents as Parquet to new ``path/shard=N`` partition directories, sorted by slot."""
    slots = assignment.select(F.struct("doc_id", "shard", "slot").alias("slot"))
    (
        docs.drop("shard", "slot")
        .join(slots, F.col("doc_id").eqNullSafe(F.col("slot.doc_id")))
        .withColumns({"shard": F.col("slot.shard"), "slot": F.col("slot.slot")})
        .orderBy("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def _build_directed_edges(links: DataFrame) -> DataFrame:
    bidirectional = links.select("source", "target").union(
        links.select("target", "source")
    )
    edges = bidirectional.filter(F.col("source") != F.col("target")).distinct()
    return edges.toDF("doc_id", "neighbour")


def _propagate_labels(
    assignment: DataFrame, edges: DataFrame, capacities: list[int], max_passes: int
) -> tuple[DataFrame, Counter[int]]:
    """Return the assignment with the smallest edge cut across all passes, and its shard loads."""
    best, max_uncut, idle_passes = None, -1, 0
    for i in range(max_passes + 1):
        proposals = materialised(
            _propose_moves(assignment, edges, follow_smaller=i % 2 == 0)
        )
        summary = proposals.groupBy("shard", "target").agg(
            F.sum("weight"), F.sum("at_home"), F.count_if("restless")
        )
        loads = Counter()
        flows = Flows()
        total_uncut = 0
        total_unstable = 0
        for shard, target, weight, num_uncut, num_unstable in summary.collect():
            loads[shard] += weight
            total_uncut = total_uncut + num_uncut
            total_unstable = total_unstable + num_unstable
            if target != shard:
                flows[shard, target] = weight
        if total_uncut > max_uncut:
            best = (proposals.select("doc_id", "weight", "shard"), loads)
            max_uncut = total_uncut

        quotas = _compute_move_quotas(flows, _remaining_capacity(capacities, loads))
        idle_passes = 0 if quotas.total() else idle_passes + 1
        if not total_unstable or idle_passes == 2:
            break
        assignment = _apply_moves(proposals, flows, quotas, len(capacities))
    return best


def _propose_moves(
    assignment: DataFrame, edges: DataFrame, follow_smaller: bool
) -> DataFrame:
    """Return each document's proposed ``target`` shard and its ``gain`` in intra-shard edges."""
    neighbours = assignment.select(
        F.col("doc_id").alias("neighbour"), F.col("shard").alias("other")
    )
    can_follow = (F.col("neighbour") < F.col("doc_id")) == follow_smaller
    votes = (
        join_parent(edges, neighbours, "neighbour", row_id="doc_id", how="inner")
        .groupBy("doc_id", "other")
        .agg(F.count("*").alias("votes"), F.bool_or(can_follow).alias("led"))
    )
    candidate = F.struct("votes", F.xxhash64("doc_id", "other"), "other")
    gain = F.col("best.votes") - F.col("at_home")
    return (
        assignment.join(votes, "doc_id", "left")
        .groupBy("doc_id", "weight", "shard")
        .agg(
            F.max(
                F.when(F.col("other") == F.col("shard"), F.col("votes")).otherwise(0)
            ).alias("at_home"),
            F.max("votes").alias("most"),
            F.max(F.when(F.col("led"), candidate)).alias("best"),
        )
        .select(
            "doc_id",
            "weight",
            "shard",
            "at_home",
            (F.col("most") > F.col("at_home")).alias("restless"),
            F.when(gain > 0, F.col("best.other"))
            .otherwise(F.col("shard"))
            .alias("target"),
            gain.alias("gain"),
        )
    )


def _compute_move_quotas(flows: Flows, free_capacity: list[int]) -> Flows:
    """Compute the weight that can move between each pair of shards without exceeding capacity."""
    surplus = flows - Flows(
        {(target, shard): weight for (shard, target), weight in flows.items()}
    )
    quotas = flows - surplus
    free_capacity = list(free_capacity)
    for (shard, target), weight in sorted(surplus.items()):
        allowed_weight = min(weight, free_capacity[target])
        quotas[shard, target] += allowed_weight
        free_capacity[target] -= allowed_weight
    return quotas


def _apply_moves(
    proposals: DataFrame, flows: Flows, quotas: Flows, num_shards: int
) -> DataFrame:
    """Apply proposed moves in descending order of gain, up to each shard pair's quota."""
    if quotas == flows:
        return proposals.select("doc_id", "weight", F.col("target").alias("shard"))
    is_unchanged = F.col("target") == F.col("shard")
    pair_keys = [shard * num_shards + target for shard, target in flows]
    quota = F.map_from_arrays(
        F.lit(pair_keys), F.lit([quotas[pair] for pair in flows])
    )[F.col("shard") * num_shards + F.col("target")]
    moves = proposals.filter(~is_unchanged).withColumn("loss", -F.col("gain"))
    ranked = _with_prefix_sum(
        moves, F.col("weight"), within=["shard", "target"], first_by=["loss"]
    )
    within_quota = F.col("preceding") + F.col("weight") <= quota
    shard = F.when(within_quota, F.col("target")).otherwise(F.col("shard"))
    return ranked.select("doc_id", "weight", shard.alias("shard")).union(
        proposals.filter(is_unchanged).select("doc_id", "weight", "shard")
    )


def _distribute_by_capacity(nodes: DataFrame, capacities: list[int]) -> DataFrame:
    """Assign documents to shards in hash order, filling each shard to its capacity."""
    bounds = F.lit(list(accumulate(capacities[:-1]))).cast("array<long>")
    shard = F.size(F.filter(bounds, lambda bound: bound <= F.col("preceding")))
    return _with_prefix_sum(nodes, F.col("weight")).select(
        "doc_id", "weight", shard.alias("shard")
    )


def _with_prefix_sum(
    df: DataFrame,
    amount: Column,
    within: Sequence[str] = (),
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``preceding``, the exclusive prefix sum of ``amount`` within each group.

    Rows are ordered by ``first_by``, then by id hash. The top bits of the hash split each group
    into blocks. One window runs over the block totals and another within each block, so no single
    task processes an entire group.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_bits = (
        partitions if within else _BLOCKS_PER_PARTITION * partitions
    ).bit_length()
    # Salt the hash with the group key so the order is independent of the one that formed the group.
    df = df.withColumn("draw", F.xxhash64("doc_id", *within)).withColumns(
        {"block": F.shiftright("draw", 64 - block_bits), "amount": amount.cast("long")}
    )
    keys = [*within, *first_by, "block"]
    group_window = Window.partitionBy(*within).orderBy(*first_by, "block")
    offsets = (
        df.groupBy(keys)
        .agg(F.sum("amount").alias("total"))
        .select(
            *keys, (F.sum("total").over(group_window) - F.col("total")).alias("offset")
        )
    )
    block_window = Window.partitionBy(keys).orderBy("draw", "doc_id")
    return df.join(offsets, keys).withColumn(
        "preceding",
        F.col("offset") + F.sum("amount").over(block_window) - F.col("amount"),
    )


def _split_evenly(total: int, num_parts: int) -> list[int]:
    return [
        total // num_parts + (part < total % num_parts) for part in range(num_parts)
    ]


def _remaining_capacity(capacities: list[int], loads: Counter[int]) -> list[int]:
    return [
        max(capacity - loads[shard], 0) for shard, capacity in enumerate(capacities)
    ]

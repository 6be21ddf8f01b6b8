"""Test that sharding produces balanced shards with few cross-shard links."""

import random

import pytest
from pyspark.sql import functions as F

from kerbstone.llm.sharding import assign_shards, build_group_links, write_shards
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents, table, with_placeholder_columns

SIZES = "doc_id long, size long"
LINKS = "source long, target long"


def validate_and_get_shards(assignment, num_shards):
    """Assert that row counts are balanced and slots contiguous, then map doc_id to shard."""
    rows = assignment.collect()
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    return {row.doc_id: row.shard for row in rows}


def test_colocates_communities_even_when_all_shards_are_full(spark):
    rng = random.Random(1)
    ids = rng.sample(range(10**6), 400)
    communities = [ids[start : start + 20] for start in range(0, 400, 20)]
    links = [
        tuple(rng.sample(members, 2)) for members in communities for _ in range(120)
    ]
    docs = table(spark, [(doc_id, 1) for doc_id in ids], SIZES)
    shard_by_doc = validate_and_get_shards(
        assign_shards(docs, table(spark, links, LINKS), 4, max_passes=6), 4
    )
    # With random assignment, about 75% of links would cross shards.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in links) < 0.2 * len(links)


def test_colocates_duplicates_unless_they_exceed_shard_capacity(spark, as_if_large):
    texts = (
        ["hot"] * 101
        + [f"copy {n // 3}" for n in range(30)]
        + [str(n) for n in range(170)]
    )
    docs = documents(spark, [*texts, None, None])
    shard_by_doc = validate_and_get_shards(
        assign_shards(docs, build_group_links(docs, "text"), 4), 4
    )
    hot_key_shards = [shard_by_doc[doc_id] for doc_id in range(101)]
    assert max(map(hot_key_shards.count, range(4))) > 60
    assert (
        sum(
            len({shard_by_doc[101 + 3 * group + n] for n in range(3)}) == 1
            for group in range(10)
        )
        >= 8
    )


def test_balances_by_bytes_independently_of_partitioning(spark, configure):
    rng = random.Random(2)
    sizes = [rng.choice([None, 10, 100, 1000]) for _ in range(600)]
    docs = table(spark, enumerate(sizes), SIZES)
    links = table(spark, [(n, n + 1) for n in range(0, 200, 2)], LINKS)
    assignment = assign_shards(docs, links, 3, "bytes")
    shard_bytes = dict(
        docs.join(assignment, "doc_id").groupBy("shard").sum("size").collect()
    ).values()
    assert max(shard_bytes) - min(shard_bytes) <= 2000
    baseline = collect_sorted_rows(assignment)
    assert all(baseline[n][1] == baseline[n + 1][1] for n in range(0, 200, 2))
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        collect_sorted_rows(assign_shards(docs.repartition(5), links, 3, "bytes"))
        == baseline
    )


def test_assigns_and_writes_shards_for_edge_case_rows_and_links(spark, tmp_path):
    rows = [(None, 5), (1, None), (1, None), (2, 0), (3, -4)]
    docs = with_placeholder_columns(
        table(spark, rows, SIZES), "shard slot weight linked"
    )
    links = table(spark, [(1, 1), (1, 2), (2, 1), (None, 2), (3, 99)], LINKS)
    assignment = assign_shards(docs, links, 2)
    shard_by_doc = validate_and_get_shards(assignment, 2)
    assert shard_by_doc[1] == shard_by_doc[2] != shard_by_doc[3] == shard_by_doc[None]

    write_shards(docs, assignment, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written, "doc_id", "shard") == [
        (doc_id, shard_by_doc[doc_id]) for doc_id, _ in rows
    ]
    assert written.filter(F.col("weight") != "mine").isEmpty()


def test_handles_empty_input_and_rejects_zero_shards(spark):
    docs = table(spark, [], SIZES)
    links = table(spark, [], LINKS)
    assert assign_shards(docs, links, 8).collect() == []
    assert collect_sorted_rows(
        assign_shards(table(spark, [(7, 1)], SIZES), links, 1)
    ) == [(7, 0, 0)]
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(docs, links, 0)

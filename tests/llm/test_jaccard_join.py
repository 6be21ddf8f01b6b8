"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kerbstone.llm import jaccard_join, ngram_order
from kerbstone.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    documents_with_ids,
    generate_words,
    with_placeholder_columns,
)


def ngram_set(text, size):
    words = ascii_lower(text).encode().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_similar_pairs(sets, percent):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]


def expected_groups(sets, percent):
    groups = list(range(len(sets)))
    for a, b in brute_force_similar_pairs(sets, percent):
        low, high = sorted((groups[a], groups[b]))
        groups = [low if group == high else group for group in groups]
    return [(doc_id, len(sets[doc_id]), group) for doc_id, group in enumerate(groups)]


def apply_random_edits(rng, words, edit_count):
    words = list(words)
    for _ in range(edit_count):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choices(
            ["a", "b", "c"], k=rng.randint(0, 2)
        )
    return words or ["a"]


@pytest.fixture(scope="module")
def texts():
    """Clusters of incrementally edited texts, so that many pairs lie near any threshold."""
    rng = random.Random(2)
    footer = "shared by a third of all documents".split()
    all_variants = []
    for length in [3, 6, 12, 30, 30, 60, 60, 60, 150, 2500]:
        variants = [generate_words(rng, length)]
        for _ in range(24):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + length // 35)
                )
            )
        all_variants += variants
    corpus = [
        " ".join(words + footer * (rng.random() < 0.33)) for words in all_variants
    ]
    corpus += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "one\ttwo",
        "ONE  two\n",
        "one two",
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    ("size", "percent", "part_ngrams"), [(4, 85, 2**21), (5, 80, 600), (1, 60, 2**21)]
)
def test_groups_match_brute_force(spark, texts, size, percent, part_ngrams):
    groups = find_near_duplicate_groups(
        documents(spark, texts), size, percent, part_ngrams
    )
    assert collect_sorted_rows(groups) == expected_groups(
        [ngram_set(text, size) for text in texts], percent
    )


def test_hot_key_splitting_and_extra_leaders_preserve_groups(
    spark, as_if_large, monkeypatch, texts
):
    monkeypatch.setattr(jaccard_join, "_BLOCK_ENTRIES", 3)
    monkeypatch.setattr(jaccard_join, "_OPEN_PAIRS_PER_ENTRY", 2)
    groups = find_near_duplicate_groups(documents(spark, texts), 3, 75)
    assert collect_sorted_rows(groups) == expected_groups(
        [ngram_set(text, 3) for text in texts], 75
    )


def test_similar_pairs_and_representatives_match_brute_force(spark, monkeypatch, texts):
    monkeypatch.setattr(jaccard_join, "_BLOCK_ENTRIES", 5)
    sets = [ngram_set(text, 5) for text in texts]
    pairs, members = find_similar_pairs(documents(spark, texts))
    representatives = [
        sets.index(ngrams) if ngrams else doc_id for doc_id, ngrams in enumerate(sets)
    ]
    assert collect_sorted_rows(members, "doc_id", "representative") == list(
        enumerate(representatives)
    )
    assert collect_sorted_rows(pairs) == [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in brute_force_similar_pairs(sets, 80)
        if (representatives[a], representatives[b]) == (a, b)
    ]


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, word_count):
        return " ".join(f"{prefix}{i}" for i in range(word_count))

    texts = [
        make_text("a", 23),
        make_text("a", 20),
        make_text("b", 23),
        make_text("b", 19),
    ]
    groups = find_near_duplicate_groups(documents(spark, texts), 4, 85)
    assert collect_sorted_rows(groups) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 20, 2),
        (3, 16, 3),
    ]


def test_large_near_duplicate_group_avoids_quadratic_comparisons(spark, monkeypatch):
    pair_counts = []
    original_links = jaccard_join._PrefixFilterJoin.links

    def links_spy(join, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_links(join, pairs)

    monkeypatch.setattr(jaccard_join._PrefixFilterJoin, "links", links_spy)
    base_text = " ".join(generate_words(random.Random(6), 120))
    groups = find_near_duplicate_groups(
        documents(spark, [f"{base_text} {n}" for n in range(3000)])
    )
    assert collect_sorted_rows(groups.groupBy("component_id").count()) == [(0, 3000)]
    assert sum(pair_counts) < 6000


def test_high_frequency_ngram_is_distributed_and_ordered_last(spark):
    docs = documents(spark, [f"everywhere pair{i // 2}" for i in range(400)])
    sets = ngram_order.summarise_ngram_sets(docs, 1, part_ngrams=256)
    min_overlaps = sets.select("doc_id", "size", F.lit(1).alias("least_shared"))
    segments = ngram_order.split_into_segments(
        docs, sets, min_overlaps, 1, part_ngrams=256
    )
    assert collect_sorted_rows(segments.groupBy("fragment", "rest").count()) == [
        (2, 2, 400),
        (64, 1, 400),
    ]


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, "x y"),
        (-7, "x y"),
        (-7, "x y"),
        (2**62, "X Y"),
        (3, "p"),
        (3, "q"),
        (4, "q"),
    ]
    docs = with_placeholder_columns(
        documents_with_ids(spark, rows), "size part component_id row digest"
    )
    expected = [(None, 1, None), (-7, 1, -7), (3, 1, 3), (4, 1, 3), (2**62, 1, -7)]
    assert collect_sorted_rows(find_near_duplicate_groups(docs)) == expected
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        docs.filter("doc_id IS NULL OR doc_id IN (-7, 3)").distinct()
    )


def test_handles_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []

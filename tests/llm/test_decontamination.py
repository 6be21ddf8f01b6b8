"""Tests for decontamination, checked against a brute-force n-gram search."""

import random
import re

import pytest

from kerbstone.llm.decontamination import drop_contaminated, find_contamination
from tests.comparison import physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    documents_with_ids,
    generate_words,
    table,
    with_placeholder_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenise(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_overlap(text, items):
    words = tokenise(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenise(item_text)
        n = min(10, len(item_words))
        ngrams = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)}
        for i in range(len(words) - n + 1):
            if n and tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                item_ids.add(str(item_id))
    return len(words), hit_positions, sorted(item_ids)


@pytest.mark.parametrize(
    "pattern_bytes", [2**20, 6000], ids=["one automaton", "several"]
)
def test_matches_brute_force_search(spark, pattern_bytes):
    rng = random.Random(1)
    passages = [generate_words(rng, length) for length in [3, 9, 10, 11, 25, 40] * 2]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages)]
    items += [
        (100, " ".join(passages[5][20:] + passages[4])),
        (101, None),
        (102, "?!"),
        items[0],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(passages[5] + passages[4]),
        " ".join(generate_words(rng, 150_000)),
    ]
    for _ in range(80):
        quoted = [
            rng.choice(passages)[rng.randint(0, 2) : rng.randint(8, 40)]
            for _ in range(2)
        ]
        words = (
            generate_words(rng, 9)
            + quoted[0]
            + generate_words(rng, rng.randint(0, 1))
            + quoted[1]
        )
        texts.append(rng.choice([" ", ",\n", " _ "]).join(words).replace("k", "K"))
    docs = documents(spark, texts)
    benchmark = table(spark, items, ITEMS_SCHEMA)

    expected = [brute_force_overlap(text, items) for text in texts]
    actual = sorted(
        find_contamination(docs, benchmark, pattern_bytes=pattern_bytes).collect()
    )
    for row, (n_words, hit_positions, item_ids) in zip(actual, expected, strict=True):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [span.first_word for span in row.spans] == sorted(
            hit_positions - {i + 1 for i in hit_positions}
        )
        for span in row.spans:
            text = texts[row.doc_id]
            quoted = tokenise(text)[span.first_word : span.end_word]
            assert tokenise(text[span.start : span.end]) == quoted
    clean_df = drop_contaminated(docs, benchmark, pattern_bytes=pattern_bytes)
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (i,) for i, row in enumerate(expected) if not row[1]
    ]


def test_question_and_answer_spans_use_original_offsets(spark):
    benchmark = table(
        spark,
        [("q7", "Où est la gare?", "Près du pont")],
        "item_id string, q string, a string",
    )
    text = "🙂 Hé: Où  EST, la gare... près du pont!"
    result = find_contamination(documents(spark, ["é", text]), benchmark, ["q", "a"])
    (span,) = max(result.collect()).spans
    assert text[span.start : span.end] == "Où  EST, la gare... près du pont"


def test_matches_respect_word_and_document_boundaries(spark):
    docs = documents(spark, ["tired fox", "red foxes", "a red", "fox b", "red fox"])
    clean_df = drop_contaminated(
        docs.coalesce(1), table(spark, [(1, "red fox")], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [(0,), (1,), (2,), (3,)]


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    docs = documents_with_ids(
        spark, [(None, "red fox"), (1, "red fox"), (1, "red fox"), (2, "x")]
    )
    docs = with_placeholder_columns(docs, "found key spans n_hit item_id")
    benchmark = table(spark, [(None, "red fox")], ITEMS_SCHEMA)
    result = find_contamination(docs, benchmark)
    assert collect_sorted_rows(result, "doc_id", "n_hit") == [
        (None, 2),
        (1, 2),
        (1, 2),
        (2, 0),
    ]
    assert all(row.item_ids == [] for row in result.collect())
    assert (
        drop_contaminated(docs, benchmark).collect()
        == docs.filter("doc_id = 2").collect()
    )


def test_handles_empty_tables(spark):
    docs = documents(spark, ["red fox"])
    benchmark = table(spark, [(1, "red")], ITEMS_SCHEMA)
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    assert collect_sorted_rows(find_contamination(docs, benchmark.limit(0))) == [
        (0, 2, 0, [], [])
    ]


def test_scans_corpus_once_without_shuffle(spark):
    docs = documents(spark, ["red fox"])
    benchmark = table(spark, [(1, "red")], ITEMS_SCHEMA)
    plan = physical_plan(find_contamination(docs, benchmark).filter("n_hit > 0"))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan

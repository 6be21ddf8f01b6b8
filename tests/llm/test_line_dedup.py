"""Test line deduplication against a single-pass reference implementation."""

import random

import pytest

from kerbstone.llm import line_dedup
from kerbstone.llm.line_dedup import dedup_lines
from kerbstone.toolkit.skew import HOT_KEY_ROWS_SETTING
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    documents_with_ids,
    with_placeholder_columns,
)


def reference_line_dedup(texts, window_size):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines = text.split("\n") if text else []
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        removed_indices = set()
        for start in range(len(non_blank_indices) - window_size + 1):
            window_indices = non_blank_indices[start : start + window_size]
            window = tuple(lines[i].strip(" \t\r") for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, text and deduped_text, len(lines), len(removed_indices)


@pytest.mark.parametrize("size", [1, 3])
def test_matches_reference_implementation(spark, configure, size):
    configure(HOT_KEY_ROWS_SETTING, 20)
    rng = random.Random(size)
    lines = ["a", "b", "c", "d", " a\r", "", "\t", "é"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(120)]
    texts += EDGE_CASE_TEXTS + ["same\nthree\nlines"] * 60
    texts.append("\n".join(str(rng.randrange(30)) for _ in range(60_000)))
    result = dedup_lines(documents(spark, texts), size)
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_lines", "n_removed"
    ) == list(reference_line_dedup(texts, size))


def test_merges_overlapping_windows_and_keeps_short_duplicates(spark):
    docs = documents(spark, ["a\nb\nc\nd", "x\na\nb\n\nc\nd\ny\na\nb"])
    assert collect_sorted_rows(dedup_lines(docs), "doc_id", "text", "removed") == [
        (0, "a\nb\nc\nd", []),
        (1, "x\ny\na\nb", [(1, 6)]),
    ]


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [(None, "a\nb\nc"), (1, "a\nb\nc\nd"), (1, "p\nq\nr"), (1, "p\nq\nr")]
    column_names = "cut lines ranges document window removed"
    result = dedup_lines(
        with_placeholder_columns(documents_with_ids(spark, rows), column_names)
    )
    assert collect_sorted_rows(result, "doc_id", "text") == [
        rows[0],
        (1, "d"),
        rows[2],
        rows[3],
    ]
    assert set(collect_sorted_rows(result, *column_names.split()[:-1])) == {
        ("mine",) * 5
    }


def test_deduplicates_windows_of_duplicate_rows_before_merging_ranges(spark):
    docs = documents_with_ids(spark, [(0, "a\nb\nc\nd")] + [(1, "a\nb\nc\nd\ne")] * 500)
    windows = line_dedup._hash_line_windows(
        docs.withColumnRenamed("doc_id", "document"), 3
    )
    assert collect_sorted_rows(line_dedup._find_duplicate_windows(windows)) == [
        (1, 0, 3),
        (1, 1, 4),
    ]
    assert (
        collect_sorted_rows(dedup_lines(docs).filter("doc_id = 1"), "text")
        == [("e",)] * 500
    )


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).count() == 0

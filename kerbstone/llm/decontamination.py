"""Benchmark decontamination with an Aho-Corasick automaton.

Documents and benchmark items are normalised identically: A-Z is lowercased, and each run of
non-alphanumeric ASCII characters becomes one space. Each sliding window of an item's words is a
pattern. Each task builds one automaton over all patterns, scans its texts in a single pass, and
maps matches back to word and character offsets in the original text. The corpus is not shuffled.

The benchmark size is checked before it is broadcast. If it is too large for executor memory, it is
split into shards and the corpus is scanned once per shard, with the same result.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.arrays import lengths_to_offsets, find_run_offsets
from kerbstone.llm.texts import ALPHANUMERIC, Words, text_udf
from kerbstone.toolkit.frames import union_all
from kerbstone.toolkit.workspace import materialised

WINDOW_WORDS = 10
# An automaton uses about 50 bytes of memory per pattern byte.
AUTOMATON_PATTERN_BYTES = 8 * 2**20

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)
_SEPARATORS_AS_SPACES = bytes(
    value if ALPHANUMERIC[value] else 32 for value in range(256)
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    item_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    pattern_bytes: int = AUTOMATON_PATTERN_BYTES,
) -> DataFrame:
    """Find the spans in each row of ``docs`` (``doc_id``, ``text``) that match benchmark items.

    ``benchmark`` has ``item_id`` and the ``item_columns``, such as a question and an answer. Each
    column is windowed separately; a value shorter than ``window_words`` words is a single window.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (number of matched words), ``item_ids`` (distinct, as
    sorted strings) and ``spans``, the maximal runs of matched words. A span has word offsets
    ``first_word`` and ``end_word`` and character offsets ``start`` and ``end``; both ranges are
    zero-based and end-exclusive.

    Null or empty text in either input has no words and matches nothing. An item with a null id
    still matches but is omitted from ``item_ids``. Duplicate documents produce duplicate rows;
    other columns are ignored.
    """
    first_scanner, *extra_scanners = _build_scanners(
        benchmark, item_columns, window_words, pattern_bytes
    )
    join_key = F.struct("doc_id", F.xxhash64("text").alias("version")).alias("key")
    results = docs.select(join_key, first_scanner("text").alias("found")).select(
        "key", "found.*"
    )
    if extra_scanners:
        extra_results = union_all(
            docs.select(join_key, scanner("text").alias("found"))
            for scanner in extra_scanners
        )
        results = _merge_scans(results, extra_results.select("key", "found.*"))
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end_word - span.first_word,
    )
    return results.select(
        "key.doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "spans"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    item_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    pattern_bytes: int = AUTOMATON_PATTERN_BYTES,
) -> DataFrame:
    """Return the rows with no :func:`find_contamination` matches, preserving all columns."""
    for shard, scanner in enumerate(
        _build_scanners(benchmark, item_columns, window_words, pattern_bytes)
    ):
        # Materialise between shards so that a task never holds two automata in memory at once.
        docs = (materialised(docs) if shard else docs).filter(
            F.size(scanner("text").spans) == 0
        )
    return docs


def _build_scanners(
    benchmark: DataFrame,
    item_columns: Sequence[str],
    window_words: int,
    pattern_bytes: int,
) -> list[Callable[[str], Column]]:
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*item_columns)).alias("text")
    ).distinct()
    text_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(math.ceil(text_bytes * window_words / pattern_bytes), 1)

    def build_scanner(shard: int) -> Callable[[str], Column]:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        broadcast_items = items.sparkSession.sparkContext.broadcast(
            shard_items.filter("text != ''").toArrow()
        )
        return text_udf(
            _SCAN_RESULT_TYPE,
            lambda: _Automaton(broadcast_items.value, window_words).scan,
        )

    return [build_scanner(shard) for shard in range(num_shards)]


def _merge_scans(first_results: DataFrame, extra_results: DataFrame) -> DataFrame:
    array_columns = ("item_ids", "spans")
    extra_matches = (
        extra_results.filter(F.size("spans") > 0)
        .groupBy("key")
        .agg(
            *[
                F.flatten(F.collect_set(name)).alias(f"more_{name}")
                for name in array_columns
            ]
        )
    )
    combined = {
        name: F.array_union(name, F.coalesce(f"more_{name}", name))
        for name in array_columns
    }

    def merge_span(merged: Column, span: Column) -> Column:
        last_span = F.try_element_at(merged, F.lit(-1))
        extended = last_span.withField(
            "end_word", F.greatest(last_span.end_word, span.end_word)
        )
        extended = extended.withField("end", F.greatest(last_span.end, span.end))
        return F.when(
            span.first_word <= last_span.end_word,
            F.array_append(F.slice(merged, 1, F.size(merged) - 1), extended),
        ).otherwise(F.array_append(merged, span))

    return first_results.join(extra_matches, "key", "left").select(
        "key",
        "n_words",
        F.array_sort(combined["item_ids"]).alias("item_ids"),
        F.aggregate(
            F.array_sort(combined["spans"]), F.slice("spans", 1, 0), merge_span
        ).alias("spans"),
    )


def _normalise(words: Words) -> tuple[str, np.ndarray]:
    """Return the words delimited by single spaces (one char per byte) and the space offsets."""
    translated = np.frombuffer(
        words.data.tobytes().translate(_SEPARATORS_AS_SPACES), np.uint8
    )
    keep_mask = translated != ord(" ")
    keep_mask[words.ends] = True
    return " " + translated[keep_mask].tobytes().decode("latin-1"), lengths_to_offsets(
        words.ends - words.starts + 1
    )


class _Automaton:
    """A matcher for benchmark item windows. Patterns are space-padded to match whole words only."""

    def __init__(self, items: pa.Table, window_words: int):
        words = Words.split(items["text"].combine_chunks(), ALPHANUMERIC)
        normalised, space_offsets = _normalise(words)
        ids_by_pattern = defaultdict(set)
        for item_index, item_id in enumerate(items["item_id"].to_pylist()):
            first_word, end_word = words.bounds[item_index : item_index + 2]
            if window_size := min(window_words, end_word - first_word):
                for start in range(first_word, end_word - window_size + 1):
                    ids_by_pattern[
                        normalised[
                            space_offsets[start] : space_offsets[start + window_size]
                            + 1
                        ]
                    ].add(item_id)

        self.item_ids = [ids - {None} for ids in ids_by_pattern.values()]
        self.sizes = np.array(
            [pattern.count(" ") - 1 for pattern in ids_by_pattern], np.int64
        )
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(ids_by_pattern):
            self.automaton.add_word(pattern, pattern_id)
        self.automaton.make_automaton()

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words.split(texts, ALPHANUMERIC)
        results = [
            {"n_words": count, "item_ids": [], "spans": []}
            for count in words.counts.tolist()
        ]
        text_indices, pattern_ids, first_words, end_words = self._matches(words)
        run_offsets = find_run_offsets(text_indices)
        for match_slice in map(slice, run_offsets[:-1], run_offsets[1:]):
            text_index = text_indices[match_slice.start]
            item_ids = set().union(
                *(
                    self.item_ids[pattern_id]
                    for pattern_id in np.unique(pattern_ids[match_slice])
                )
            )
            results[text_index]["item_ids"] = sorted(item_ids)
            results[text_index]["spans"] = _merge_matched_spans(
                words, text_index, first_words[match_slice], end_words[match_slice]
            )
        return pa.array(results, _SCAN_RESULT_TYPE)

    def _matches(self, words: Words) -> np.ndarray:
        """Return the text index, pattern id and text-relative word range of each match in order."""
        normalised, space_offsets = _normalise(words)
        matches = self.automaton.iter(normalised) if self.item_ids else ()
        match_ends, pattern_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
        end_words = np.searchsorted(space_offsets, match_ends)
        text_indices = np.searchsorted(words.bounds, end_words) - 1
        end_words -= words.bounds[text_indices]
        first_words = end_words - self.sizes[pattern_ids]
        return np.stack([text_indices, pattern_ids, first_words, end_words])[
            :, first_words >= 0
        ]


def _merge_matched_spans(
    words: Words, text_index: int, first_words: np.ndarray, end_words: np.ndarray
) -> list[tuple]:
    size = end_words.max() + 1
    is_matched = (
        np.cumsum(np.bincount(first_words, minlength=size) - np.bincount(end_words)) > 0
    )
    word_spans = np.flatnonzero(np.diff(is_matched, prepend=False)).reshape(-1, 2)
    return list(
        map(
            tuple,
            np.hstack(
                [word_spans, words.character_spans(text_index, *word_spans.T)]
            ).tolist(),
        )
    )

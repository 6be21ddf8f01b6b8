"""Global ordering of a corpus's n-grams, partitioned into fragments.

N-grams are sorted by ascending document frequency, then by hash. A fragment is the range of that
ordering whose document frequencies have the same bit length. A segment is a document's n-grams
within one fragment. N-grams unique to one document cannot contribute to any overlap, so they are
counted and then dropped.

Counting shuffles packed arrays of about eight bytes per n-gram, in fixed-size logical partitions
(parts). N-grams frequent enough to cause skew are salted across all parts and sorted last. The join
result does not depend on the ordering, so a frequency estimate is enough to identify them.
"""

import math
from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from kerbstone.llm.arrays import (
    mix,
    offsets_to_row_indices,
    reduce_rows,
    find_run_offsets,
    sort_rows,
)
from kerbstone.llm.texts import (
    NON_SPACE,
    Words,
    to_binary_array,
    iter_text_chunks,
    hash_shingles,
    to_utf8_buffers,
)
from kerbstone.toolkit.workspace import materialised

NGRAMS_PER_PARTITION = 2**20
PARITY_WORDS = 16

_HASH_BYTES = 7
_HASH_BITS = np.uint64(8 * _HASH_BYTES)
_LAST_FRAGMENT = 64
_SHUFFLE_CHUNK_BYTES = 2 * 2**20
# Caps the task count. With more parts than tasks, a task processes several parts sequentially.
_TASKS_PER_PARTITION = 4
# An n-gram is frequent if it fills at least 1/16 of a part. These are tracked in a fixed-size bitmap.
_SAMPLES_PER_PART, _SAMPLES_OF_COMMON = 256, 16
_FREQUENCY_BUCKETS = 2**23

_SETS_SCHEMA = "doc_id long, size long, digest binary, sampled_slots array<int>"
_POSTINGS_SCHEMA = "part int, docs binary, values binary"
_SEGMENTS_SCHEMA = "doc_id long, size long, parity array<long>, fragment int, rest long, ngrams array<long>"

Ids = TypeVar("Ids", Column, np.ndarray)


def summarise_ngram_sets(
    docs: DataFrame, ngram_size: int, part_ngrams: int = NGRAMS_PER_PARTITION
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``size`` and 128-bit ``digest`` of its n-gram set."""
    sampling_interval = np.uint64(max(part_ngrams // _SAMPLES_PER_PART, 1))

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in map(batch.__getitem__, iter_text_chunks(batch["text"])):
                ngrams, offsets = _build_ngram_sets(chunk["text"], ngram_size)
                hash_sums = [
                    reduce_rows(np.add, mix(ngrams + salt), offsets) for salt in (0, 1)
                ]
                sampling_keys = (
                    ngrams
                    ^ chunk["draw"]
                    .to_numpy()
                    .view(np.uint64)[offsets_to_row_indices(offsets)]
                )
                sampled = np.flatnonzero(mix(sampling_keys) % sampling_interval == 0)
                buckets = (ngrams[sampled] % _FREQUENCY_BUCKETS).astype(np.int32)
                columns = {
                    "doc_id": chunk["doc_id"],
                    "size": np.diff(offsets),
                    "digest": _pack_values(
                        np.stack(hash_sums, axis=1).ravel(), 2 * np.arange(len(offsets))
                    ),
                    "sampled_slots": pa.ListArray.from_arrays(
                        sampled.searchsorted(offsets), buckets
                    ),
                }
                yield pa.record_batch(columns)

    seeded_docs = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("draw"))
    return materialised(seeded_docs.mapInArrow(summarise_batches, _SETS_SCHEMA))


def split_into_segments(
    docs: DataFrame,
    set_summaries: DataFrame,
    wanted: DataFrame,
    ngram_size: int,
    part_ngrams: int = NGRAMS_PER_PARTITION,
) -> DataFrame:
    """Split the ``wanted`` documents (``doc_id``, ``size``, ``least_shared``) into segments.

    ``set_summaries`` is the output of :func:`summarise_ngram_sets` for ``docs``. Documents sharing
    fewer than ``least_shared`` n-grams with the rest of the corpus are filtered out. Each output
    row has ``doc_id``, ``size``, ``fragment``, the sorted ``ngrams``, and ``rest``: the number of
    the document's n-grams in this and later segments. ``parity`` is a bitmap in which each of the
    document's shared n-grams toggles one bit.
    """
    total_ngrams = set_summaries.agg(F.sum("size")).first()[0] or 0
    sc = docs.sparkSession.sparkContext
    num_parts = max(math.ceil(total_ngrams / part_ngrams), sc.defaultParallelism)
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(num_parts, _TASKS_PER_PARTITION * shuffle_partitions)
    frequent_bitmap = sc.broadcast(_build_frequent_ngram_bitmap(set_summaries))

    def partition_by_ngram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in map(
                batch.__getitem__, iter_text_chunks(batch["text"], _SHUFFLE_CHUNK_BYTES)
            ):
                doc_ids, ngrams = _explode_ngrams(chunk, ngram_size)
                part_ids = (ngrams % np.uint64(num_parts)).view(np.int64)
                frequent_indices = np.flatnonzero(
                    _bitmap_contains(frequent_bitmap.value, ngrams)
                )
                part_ids[frequent_indices] = _hash_partition_ids(
                    doc_ids[frequent_indices], num_parts
                )
                yield _encode_postings(part_ids, doc_ids, ngrams, _HASH_BYTES)

    def rank_shared_ngrams(postings: pa.Table) -> pa.Table:
        doc_ids, ngrams = _decode_postings(postings, _HASH_BYTES)
        _, inverse, counts = np.unique(ngrams, return_inverse=True, return_counts=True)
        fragments = np.frexp(counts)[1].astype(np.uint64)[inverse]
        fragments[_bitmap_contains(frequent_bitmap.value, ngrams)] = _LAST_FRAGMENT
        is_shared = fragments > 1
        doc_ids = doc_ids[is_shared]
        ranks = fragments[is_shared] << _HASH_BITS | ngrams[is_shared]
        return pa.table(
            _encode_postings(_hash_partition_ids(doc_ids, num_parts), doc_ids, ranks)
        )

    def group_by_part(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_tasks, "part").groupBy("part")

    texts = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    postings = group_by_part(texts.mapInArrow(partition_by_ngram, _POSTINGS_SCHEMA))
    shared_postings = group_by_part(
        postings.applyInArrow(rank_shared_ngrams, _POSTINGS_SCHEMA)
    )
    target_docs = wanted.withColumn(
        "part", _hash_partition_ids(F.col("doc_id"), num_parts).cast("int")
    )
    return materialised(
        shared_postings.cogroup(group_by_part(target_docs)).applyInArrow(
            _build_segments, _SEGMENTS_SCHEMA
        )
    )


def _build_ngram_sets(
    texts: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(texts, NON_SPACE)
    hashes, offsets = hash_shingles(words.hashes(), words.bounds, ngram_size)
    ngrams = sort_rows(hashes >> (np.uint64(64) - _HASH_BITS), offsets)
    distinct_indices = find_run_offsets(ngrams, offsets_to_row_indices(offsets))[:-1]
    return ngrams[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _explode_ngrams(
    docs: pa.RecordBatch, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    ngram_sets = [
        _build_ngram_sets(docs["text"][rows], ngram_size)
        for rows in iter_text_chunks(docs["text"])
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in ngram_sets])
    return docs["doc_id"].to_numpy().repeat(sizes), np.concatenate(
        [ngrams for ngrams, _ in ngram_sets]
    )


def _build_frequent_ngram_bitmap(set_summaries: DataFrame) -> np.ndarray:
    bucket_counts = (
        set_summaries.select(F.explode("sampled_slots").alias("slot"))
        .groupBy("slot")
        .count()
    )
    is_frequent = np.zeros(_FREQUENCY_BUCKETS, bool)
    is_frequent[
        bucket_counts.filter(F.col("count") >= _SAMPLES_OF_COMMON)
        .toArrow()["slot"]
        .to_numpy()
    ] = True
    return np.packbits(is_frequent, bitorder="little")


def _bitmap_contains(bitmap: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    buckets = ngrams.view(np.int64) & (_FREQUENCY_BUCKETS - 1)
    return bitmap[buckets >> 3] >> (buckets & 7) & 1 == 1


def _hash_partition_ids(doc_ids: Ids, num_parts: int) -> Ids:
    """Assign ids to parts using a Lehmer hash that gives the same result in Spark and NumPy."""
    modulus = 2**31 - 1
    return (doc_ids % modulus + modulus) * 48271 % modulus % num_parts


def _encode_postings(
    part_ids: np.ndarray, doc_ids: np.ndarray, values: np.ndarray, byte_width: int = 8
) -> pa.RecordBatch:
    """Pack postings into one row per part.

    Document ids are delta-encoded because the deltas are mostly zero and compress well.
    """
    order = np.argsort(
        part_ids.astype(np.min_scalar_type(part_ids.max(initial=0))), kind="stable"
    )
    part_ids = part_ids[order]
    doc_ids = doc_ids[order]
    offsets = find_run_offsets(part_ids)
    deltas = np.diff(doc_ids, prepend=0)
    deltas[offsets[:-1]] = doc_ids[offsets[:-1]]
    packed = {
        "docs": _pack_values(deltas, offsets),
        "values": _pack_values(values[order], offsets, byte_width),
    }
    return pa.record_batch({"part": part_ids[offsets[:-1]].astype(np.int32), **packed})


def _pack_values(
    values: np.ndarray, offsets: np.ndarray, byte_width: int = 8
) -> pa.Array:
    low_bytes = values.view(np.uint8).reshape(-1, 8)[:, :byte_width].ravel()
    return to_binary_array(low_bytes, offsets * byte_width).cast(pa.binary())


def _decode_postings(
    postings: pa.Table, byte_width: int = 8
) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = to_utf8_buffers(postings["docs"].combine_chunks())
    prefix_sums = np.cumsum(np.append(0, deltas.view(np.int64)))
    doc_ids = prefix_sums[1:] - prefix_sums[offsets[:-1] // 8].repeat(
        np.diff(offsets) // 8
    )
    values = np.zeros((len(doc_ids), 8), np.uint8)
    values[:, :byte_width] = to_utf8_buffers(postings["values"].combine_chunks())[
        0
    ].reshape(-1, byte_width)
    return doc_ids, values.view(np.uint64).ravel()


def _build_segments(postings: pa.Table, wanted: pa.Table) -> pa.Table:
    wanted = wanted.sort_by("doc_id")
    wanted_ids, sizes, min_shared = (
        wanted[name].to_numpy() for name in ("doc_id", "size", "least_shared")
    )
    doc_ids, ranks = _decode_postings(postings)
    is_wanted = np.isin(doc_ids, wanted_ids)
    doc_indices = np.searchsorted(wanted_ids, doc_ids[is_wanted])
    ranks = ranks[is_wanted]
    meets_min_shared = (
        np.bincount(doc_indices, minlength=len(wanted_ids)) >= min_shared
    )[doc_indices]
    doc_indices = doc_indices[meets_min_shared]
    ranks = ranks[meets_min_shared]
    order = np.lexsort([ranks, doc_indices])
    doc_indices = doc_indices[order]
    ranks = ranks[order]

    parity = np.zeros((len(wanted_ids), PARITY_WORDS), np.uint64)
    word_indices, bit_indices = np.divmod(mix(ranks) % (64 * PARITY_WORDS), 64)
    np.bitwise_xor.at(parity, (doc_indices, word_indices), np.uint64(1) << bit_indices)

    fragments = (ranks >> _HASH_BITS).astype(np.int32)
    offsets = find_run_offsets(doc_indices, fragments)
    starts = offsets[:-1]
    segment_docs = doc_indices[offsets[:-1]]
    to_list_array = pa.ListArray.from_arrays
    bitmaps = parity[segment_docs].view(np.int64).ravel()
    columns = {
        "doc_id": wanted_ids[segment_docs],
        "size": sizes[segment_docs],
        "parity": to_list_array(PARITY_WORDS * np.arange(len(offsets)), bitmaps),
        "fragment": fragments[starts],
        "rest": np.searchsorted(doc_indices, segment_docs, "right") - starts,
        "ngrams": to_list_array(offsets, ranks.view(np.int64)),
    }
    return pa.table(columns)

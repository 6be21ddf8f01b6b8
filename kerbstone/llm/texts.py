"""Byte access, tokenisation and hashing for Arrow string columns, processed in bounded chunks."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from kerbstone.llm.arrays import (
    ODD_MULTIPLIER,
    lengths_to_offsets,
    mix,
    ranges,
    reduce_rows,
    iter_row_chunks,
)

CHUNK_BYTES = 2**19


def _build_byte_mask(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Lookup tables marking the bytes that belong to words. All non-ASCII bytes are included.
NON_SPACE = _build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")

_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and text offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying. The inverse of :func:`to_utf8_buffers`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices sized to fit the CPU cache, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return iter_row_chunks(lengths_to_offsets(lengths), chunk_bytes)


def text_udf(
    result_type: pa.DataType,
    processor_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that builds one processor per task and applies it to each text chunk."""

    @F.arrow_udf(from_arrow_type(result_type))
    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_chunk = processor_factory()
        for texts in batches:
            for chunk in iter_text_chunks(texts, chunk_bytes):
                yield process_chunk(texts[chunk])

    # Prevent the optimiser from copying the UDF into a filter and scanning every text twice.
    return scan_texts.asNondeterministic()


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts, with ASCII letters lowercased.

    Word ``i`` is ``data[starts[i]:ends[i]]``. ``bounds`` holds each text's offset into the word
    arrays, and ``byte_bounds`` holds its offset into ``data``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    byte_bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, alphabet: bytes) -> "Words":
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        data, byte_offsets = to_utf8_buffers(delimited)
        # Pad so that an eight-byte read is safe from any position.
        lowercased = data.tobytes().lower() + b" " * 8
        is_word_byte = np.frombuffer(lowercased.translate(alphabet), bool)
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        word_offsets = np.searchsorted(starts, byte_offsets)
        return cls(
            np.frombuffer(lowercased, np.uint8),
            starts,
            ends,
            word_offsets,
            byte_offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = self.stem_hashes(8) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_words] - 1) // 8
        block_indices = ranges(np.ones_like(block_counts), block_counts)
        word_indices = np.repeat(long_words, block_counts)
        tail_blocks = self._read(
            self.starts[word_indices] + 8 * block_indices,
            lengths[word_indices] - 8 * block_indices,
        )
        tail_blocks = mix(
            tail_blocks + block_indices.astype(np.uint64) * ODD_MULTIPLIER
        )
        hashes[long_words] += reduce_rows(
            np.add, tail_blocks, lengths_to_offsets(block_counts)
        )
        return mix(hashes)

    def stem_hashes(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of each word's first ``size`` bytes, capped at eight."""
        return mix(self._read(self.starts, np.minimum(self.ends - self.starts, size)))

    def character_spans(
        self, text_index: int, word_starts: np.ndarray, word_stops: np.ndarray
    ) -> np.ndarray:
        """Convert half-open word ranges in one text to (start, end) character offsets."""
        start, end = self.byte_bounds[text_index : text_index + 2]
        word_offset = self.bounds[text_index]
        spans = (
            np.stack(
                [
                    self.starts[word_offset + word_starts],
                    self.ends[word_offset + word_stops - 1],
                ],
                axis=1,
            )
            - start
        )
        continuation_bytes = np.flatnonzero(self.data[start:end] & 0xC0 == 0x80)
        return spans - np.searchsorted(continuation_bytes, spans)

    def _read(self, positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return strided_view[positions] & _BYTE_PREFIX_MASKS[np.minimum(sizes, 8)]


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``size``-word shingles in text order, with per-text offsets.

    A text with at least one word but fewer than ``size`` produces a single shingle.
    """
    word_counts = np.diff(offsets)
    shingle_counts = np.where(word_counts > 0, np.maximum(word_counts - size + 1, 1), 0)
    padded_offsets = lengths_to_offsets(word_counts + size - 1)
    padded = np.zeros(padded_offsets[-1] + size, np.uint64)
    padded[ranges(padded_offsets[:-1], word_counts)] = hashes
    combined = padded[:-size]
    for shift in range(1, size):
        combined = combined * ODD_MULTIPLIER + padded[shift : shift - size]
    return mix(
        combined[ranges(padded_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)

"""Language-independent metrics of text structure, each in the range [0, 1]."""

import re

import numpy as np
import pyarrow as pa

from kerbstone.llm.arrays import (
    offsets_to_row_indices,
    reduce_rows,
    find_run_offsets,
    sort_rows,
)
from kerbstone.llm.texts import NON_SPACE, Words, hash_shingles, to_utf8_buffers

# Each byte is classified by the first pattern it matches.
_BYTE_CLASSES = {
    "letters": rb"[a-z\x80-\xFF]",
    "capitals": rb"[A-Z]",
    "digits": rb"[0-9]",
    "spaces": rb" ",
    "line_ends": rb"\n",
    "stops": rb"[.,;:]",
    "exclamations": rb"[!?]",
    "quotes_and_dashes": rb"['\"()-]",
    "markup": rb"[<>{}\[\]|\\/=_]",
    "symbols": rb"[!-~]",
    "controls": rb"[\x00-\x7F]",
}
_WORD_METRICS = [
    "short_words",
    "long_words",
    "word_length",
    "stutter",
    "repeated_words",
    "top_word",
    "repeated_pairs",
    "top_pair",
    "repeated_phrases",
    "top_phrase",
    "brevity",
]
TEXT_METRICS = [*_BYTE_CLASSES, *_WORD_METRICS]

_CLASS_OF_BYTE = bytes(
    [
        bool(re.match(pattern, bytes([value]))) for pattern in _BYTE_CLASSES.values()
    ].index(True)
    for value in range(256)
)


def compute_text_metrics(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`TEXT_METRICS` per full text. Nulls are treated as empty strings."""
    data, offsets = to_utf8_buffers(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    class_counts = [
        np.bincount(byte_classes[text_slice], minlength=len(_BYTE_CLASSES))
        for text_slice in map(slice, offsets[:-1], offsets[1:])
    ]
    byte_ratios = np.array(class_counts) / np.maximum(np.diff(offsets), 1)[:, None]
    return np.hstack(
        [byte_ratios, _compute_word_metrics(Words.split(texts, NON_SPACE))]
    )


def _compute_word_metrics(words: Words) -> np.ndarray:
    def mean(values: np.ndarray) -> np.ndarray:
        return reduce_rows(np.add, values.astype(float), words.bounds) / np.maximum(
            words.counts, 1
        )

    lengths = words.ends - words.starts
    hashes = words.hashes()
    repeats_previous = np.ones(len(hashes), bool)
    repeats_previous[
        find_run_offsets(hashes, offsets_to_row_indices(words.bounds))[:-1]
    ] = False
    columns = [
        mean(lengths <= 3),
        mean(lengths > 15),
        mean(np.minimum(lengths, 30) / 30),
    ]
    columns.append(mean(repeats_previous))
    for shingle_size in (1, 2, 5):
        columns += _compute_repetition_ratios(
            *hash_shingles(hashes, words.bounds, shingle_size)
        )
    columns.append(1 / (1 + words.counts))
    return np.stack(columns, axis=1)


def _compute_repetition_ratios(
    values: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Return each row's duplicate ratio, both overall and for its most frequent value only."""
    run_offsets = find_run_offsets(
        sort_rows(values, offsets), offsets_to_row_indices(offsets)
    )
    duplicate_counts = np.diff(run_offsets) - 1
    row_run_offsets = np.searchsorted(run_offsets, offsets)
    row_lengths = np.maximum(np.diff(offsets), 1)
    return [
        reduce_rows(ufunc, duplicate_counts, row_run_offsets) / row_lengths
        for ufunc in (np.add, np.maximum)
    ]

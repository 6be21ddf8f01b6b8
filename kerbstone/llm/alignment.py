"""Winnowing and banded local alignment over sequences of word hashes."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MAX_PATTERN_WORDS = 2**17

# Each DP cell packs score, match count and start into one integer, so one max propagates all three.
_PACKED_FIELD_BASE = 2**20
_PACKED_SCORE_UNIT = _PACKED_FIELD_BASE**2
_MATCH = 2 * _PACKED_SCORE_UNIT + _PACKED_FIELD_BASE
_MISMATCH = -_PACKED_SCORE_UNIT
_GAP = -_PACKED_SCORE_UNIT


class Alignment(NamedTuple):
    """A local alignment: ``matched`` pattern words occur, in order, in ``text[start:end]``."""

    score: int
    matched: int
    start: int
    end: int


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the sliding-window minima (Schleimer et al., 2003)."""
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def align_in_band(
    pattern: np.ndarray, text: np.ndarray, min_offset: int, max_offset: int
) -> Alignment:
    """Return the best banded Smith-Waterman alignment of ``pattern`` against ``text``.

    Pattern word ``i`` can align with text positions ``i + min_offset`` to ``i + max_offset``.
    A match scores +2; a mismatch or a gap in either sequence scores -1 per word.
    """
    band_width = max_offset - min_offset + 1
    positions = np.arange(min_offset, max_offset + len(pattern))
    in_bounds = (positions >= 0) & (positions < len(text))
    band_text = np.where(in_bounds, text.take(positions, mode="clip"), 0)
    columns = np.arange(band_width)
    gap_penalties = _GAP * columns

    cells = np.full(band_width + 1, -1)
    best_cell = end = 0
    for row, word in enumerate(pattern):
        substitution_scores = np.where(
            band_text[row : row + band_width] == word, _MATCH, _MISMATCH
        )
        diagonal_scores = np.maximum(cells[:-1], row + columns) + substitution_scores
        scores_with_deletions = np.maximum(diagonal_scores, cells[1:] + _GAP)
        cells[:-1] = (
            np.maximum.accumulate(scores_with_deletions - gap_penalties) + gap_penalties
        )
        if diagonal_scores[column := int(diagonal_scores.argmax())] > best_cell:
            best_cell = int(diagonal_scores[column])
            end = row + column + 1
    return Alignment(
        best_cell // _PACKED_SCORE_UNIT,
        best_cell // _PACKED_FIELD_BASE % _PACKED_FIELD_BASE,
        min_offset + best_cell % _PACKED_FIELD_BASE,
        min_offset + end,
    )

"""License detection using fingerprints to find candidates and local alignment to score them.

Each template's three-word shingles are winnowed to a few fingerprints and stored in an inverted
index, which is probed with each document's shingles. Hits on the same template at similar offsets
form a candidate, and a banded local alignment around that offset gives its coverage and span. Case
and punctuation are ignored, so comment markers and line wrapping do not affect matching. The scan
requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.alignment import MAX_PATTERN_WORDS, Alignment, align_in_band, winnow
from kerbstone.llm.license_templates import LicenseTemplate, standard_templates
from kerbstone.llm.texts import ALPHANUMERIC, Words, hash_shingles, text_udf

MIN_COVERAGE = 0.8
MAX_TEMPLATE_BYTES = 16 * 2**20

_SHINGLE_WORDS = 3
_WINNOW_WINDOW = 3
_BAND_WORDS = 24
_MIN_FINGERPRINT_SHARE = 0.15
# Short templates must match exactly, since a one-word difference usually means another license.
_EXACT_UP_TO_WORDS = 15
_PREFILTER_SIZE = 2**20

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "terms": pa.string(),
        "form": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Scan ``text`` and add ``matches``, ordered by position, and distinct, sorted ``licenses``.

    Each match has the template's ``license``, ``terms`` and ``form``, the fraction of template
    words matched as ``coverage``, and zero-based character offsets ``start`` and ``end``
    (exclusive). Templates of up to 15 words must match exactly. When matches overlap by more than
    half, the highest-scoring one is kept, with ties broken by template order.

    Null or empty text has no matches. Rows are processed independently. Input columns are
    preserved, except that existing ``matches`` or ``licenses`` columns are overwritten.
    """
    templates = standard_templates() if templates is None else list(templates)
    index = _TemplateIndex(templates, min_coverage)
    scan_udf = text_udf(pa.list_(_MATCH_TYPE), lambda: index.scan)
    return docs.withColumn("matches", scan_udf("text")).withColumn(
        "licenses", F.array_sort(F.array_distinct("matches.license"))
    )


class _TemplateIndex:
    """Inverted index whose ``postings`` map each fingerprint to (template id, position) pairs."""

    def __init__(self, templates: list[LicenseTemplate], min_coverage: float):
        texts = pa.array([template.text for template in templates], pa.string())
        words = Words.split(texts, ALPHANUMERIC)
        if texts.nbytes > MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"The templates may have {MAX_TEMPLATE_BYTES} bytes in all"
            )
        if not all(
            _SHINGLE_WORDS <= count <= MAX_PATTERN_WORDS for count in words.counts
        ):
            raise ValueError(
                f"A template needs {_SHINGLE_WORDS} to {MAX_PATTERN_WORDS} words"
            )

        self.templates = templates
        self.min_coverage = min_coverage
        self.patterns = np.split(words.hashes(), words.bounds[1:])[:-1]
        self.postings = defaultdict(list)
        self.fingerprint_counts = []
        for template_id, pattern in enumerate(self.patterns):
            hashes, _ = hash_shingles(
                pattern, np.array([0, len(pattern)]), _SHINGLE_WORDS
            )
            fingerprint_positions = winnow(hashes, _WINNOW_WINDOW).tolist()
            self.fingerprint_counts.append(len(fingerprint_positions))
            for position in fingerprint_positions:
                self.postings[int(hashes[position])].append((template_id, position))

    @cached_property
    def may_be_indexed(self) -> np.ndarray:
        prefilter = np.zeros(_PREFILTER_SIZE, bool)
        prefilter[[fingerprint % _PREFILTER_SIZE for fingerprint in self.postings]] = (
            True
        )
        return prefilter

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words.split(texts, ALPHANUMERIC)
        hashes = words.hashes()
        matches = [[] for _ in range(len(texts))]
        for row, hits in self._hits(hashes, words.bounds).items():
            row_hashes = hashes[words.bounds[row] : words.bounds[row + 1]]
            if selected := _select_non_overlapping_matches(
                list(self._alignments(row_hashes, hits)), len(row_hashes)
            ):
                word_spans = np.array(
                    [(alignment.start, alignment.end) for _, alignment in selected]
                )
                char_spans = words.character_spans(row, *word_spans.T).tolist()
                for (template_id, alignment), span in zip(
                    selected, char_spans, strict=True
                ):
                    coverage = alignment.matched / len(self.patterns[template_id])
                    matches[row].append(
                        (*self.templates[template_id][:3], coverage, *span)
                    )
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def _hits(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[int, list[tuple]]:
        """Return each row's hits as (template id, template start offset, fingerprint position)."""
        shingles, offsets = hash_shingles(word_hashes, offsets, _SHINGLE_WORDS)
        indices = np.flatnonzero(self.may_be_indexed[shingles % _PREFILTER_SIZE])
        rows = np.searchsorted(offsets, indices, "right") - 1
        candidates = (
            rows.tolist(),
            (indices - offsets[rows]).tolist(),
            shingles[indices].tolist(),
        )
        hits = defaultdict(list)
        for row, text_pos, shingle in zip(*candidates, strict=True):
            for template_id, template_pos in self.postings.get(shingle, ()):
                hits[row].append((template_id, text_pos - template_pos, template_pos))
        return hits

    def _alignments(
        self, word_hashes: np.ndarray, hits: list[tuple]
    ) -> Iterator[tuple[int, Alignment]]:
        for template_id, template_hits in groupby(sorted(hits), key=lambda hit: hit[0]):
            pattern = self.patterns[template_id]
            band = 0
            min_fingerprint_share = 1.0
            min_coverage = 1.0
            if len(pattern) > _EXACT_UP_TO_WORDS:
                band = min(_BAND_WORDS, len(pattern) // 3)
                min_fingerprint_share = _MIN_FINGERPRINT_SHARE
                min_coverage = self.min_coverage
            for low, high, positions in _cluster_hits(
                template_hits, band, len(pattern)
            ):
                if (
                    len(positions)
                    >= min_fingerprint_share * self.fingerprint_counts[template_id]
                ):
                    alignment = align_in_band(
                        pattern, word_hashes, low - band, high + band
                    )
                    if alignment.matched >= min_coverage * len(pattern):
                        yield template_id, alignment


def _cluster_hits(hits: Iterator[tuple], max_gap: int, max_span: int) -> list[list]:
    """Cluster sorted hits by nearby offset into [min offset, max offset, fingerprint positions]."""
    clusters = []
    for _, offset, position in hits:
        if not clusters or offset > min(
            clusters[-1][1] + max_gap, clusters[-1][0] + max_span
        ):
            clusters.append([offset, offset, set()])
        clusters[-1][1] = offset
        clusters[-1][2].add(position)
    return clusters


def _select_non_overlapping_matches(
    candidates: list[tuple[int, Alignment]], num_words: int
) -> list[tuple[int, Alignment]]:
    is_covered = np.zeros(num_words, bool)
    selected = []
    for template_id, alignment in sorted(candidates, key=lambda match: -match[1].score):
        span = is_covered[alignment.start : alignment.end]
        if 2 * span.sum() <= len(span):
            span[:] = True
            selected.append((template_id, alignment))
    return sorted(selected, key=lambda match: match[1].start)

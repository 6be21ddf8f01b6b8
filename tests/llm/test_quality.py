"""Test quality scoring with positive-unlabelled (PU) learning. Low-quality text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbstone.llm.pu_learning import fit_pu
from kerbstone.llm.quality import rate_quality
from kerbstone.llm.text_statistics import TEXT_METRICS, compute_text_metrics
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    table,
    with_placeholder_columns,
)

LOW_QUALITY_TRANSFORMS = [
    lambda words: " ".join(words).upper(),
    lambda words: " ".join(words[:3] * 30),
    lambda words: " >> ".join(words),
    lambda words: " ".join(f"{word}{len(word)}99" for word in words),
]


def test_detects_low_quality_text_without_negative_labels(spark):
    rng = random.Random(1)
    is_good = [rng.random() < 0.7 for _ in range(2000)]
    transforms = [
        " ".join if good else rng.choice(LOW_QUALITY_TRANSFORMS) for good in is_good
    ]
    texts = [
        transform(generate_words(rng, rng.randint(30, 200))) for transform in transforms
    ]
    texts += [*EDGE_CASE_TEXTS, " ".join(generate_words(rng, 300_000))]
    trusted_ids = table(
        spark, [(n,) for n in range(0, 2000, 2) if is_good[n]], "doc_id long"
    )
    rating = rate_quality(
        documents(spark, texts), trusted_ids, held_out=F.col("doc_id") >= 1500
    )

    scores = np.array([score for _, score in collect_sorted_rows(rating.scores)])
    assert rating.model.prior == pytest.approx(0.7, abs=0.06)
    assert ((scores[1500:2000] >= 0.3) == is_good[1500:]).mean() > 0.99
    assert ((scores >= 0) & (scores <= 1)).all() and scores[2000] == scores[2001]
    rescored = documents(spark, texts[:5]).select(
        "doc_id", rating.score("text").alias("score")
    )
    assert collect_sorted_rows(rescored) == collect_sorted_rows(rating.scores)[:5]


def test_fit_pu_minimises_non_negative_risk(spark):
    rng, prior = np.random.default_rng(2), 0.4
    positives = rng.normal(1, 1, (60, 6))
    unlabelled = rng.normal(np.where(rng.random((500, 1)) < prior, 1, -1), 1, (500, 6))
    rows = [(x, True, False) for x in positives.tolist()]
    rows += [(x, False, True) for x in unlabelled.tolist()]
    examples = table(
        spark, rows, "features array<double>, positive boolean, unlabelled boolean"
    )
    weights = np.array(fit_pu(examples, 6, prior, ridge=0.05).weights)

    def compute_risk(weights):
        def compute_loss(features, sign):
            return np.logaddexp(0, -sign * (features @ weights[1:] + weights[0])).mean()

        negative_class_risk = max(
            compute_loss(unlabelled, -1) - prior * compute_loss(positives, -1), 0
        )
        return (
            prior * compute_loss(positives, 1)
            + negative_class_risk
            + 0.05 / 60**0.5 * weights @ weights / 2
        )

    perturbed_weights = [
        weights + rng.normal(0, stddev, 7) for stddev in [0.01, 0.1, 1] * 200
    ]
    assert compute_risk(weights) < min(map(compute_risk, perturbed_weights)) + 1e-3


def test_edge_case_rows_score_one_half_without_trusted_documents(spark):
    df = table(spark, [(None, "a"), (1, None), (1, None)], "doc_id long, text string")
    docs = with_placeholder_columns(df, "features positive trusted score")
    unmatched_ids = table(spark, [(None,), (99,)], "doc_id long")
    assert collect_sorted_rows(rate_quality(docs, unmatched_ids).scores) == [
        (None, 0.5),
        (1, 0.5),
        (1, 0.5),
    ]
    assert rate_quality(docs.limit(0), unmatched_ids).scores.collect() == []


def test_computes_metrics_for_short_text():
    metrics = dict(
        zip(
            TEXT_METRICS,
            compute_text_metrics(pa.array(["go", "Go go GO 42!"]))[1],
            strict=True,
        )
    )
    assert (metrics["capitals"], metrics["digits"], metrics["exclamations"]) == (
        3 / 12,
        2 / 12,
        1 / 12,
    )
    assert (metrics["stutter"], metrics["repeated_words"], metrics["top_pair"]) == (
        2 / 4,
        2 / 4,
        1 / 3,
    )

"""Test the CNN toxicity classifier and threshold calibration. The toxic terms are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbstone.llm import text_cnn, toxicity
from kerbstone.llm.text_cnn import CnnSettings, compute_gradients, train_cnn
from kerbstone.llm.toxicity import calibrate_thresholds, fit_toxicity_filter
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    table,
    with_placeholder_columns,
)

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, toxic int"
SMALL_CNN_SETTINGS = CnnSettings(buckets=2**16, steps=200)


def make_text_with_phrase(rng, phrase, num_words=40):
    words = generate_words(rng, num_words)
    words.insert(rng.randint(0, num_words), phrase)
    return " ".join(words)


def make_word_order_dataset(rng, num_examples):
    labels = np.arange(num_examples) % 2
    texts = [
        make_text_with_phrase(rng, ["snark you", "you snark"][label], 6)
        for label in labels
    ]
    return pa.array(texts), labels


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    toxic_terms = [
        rng.choice(["snark", "Grubwit!", "blorps"]) * (n % 8 == 0) for n in range(800)
    ]
    rows = [
        (n, make_text_with_phrase(rng, term), rng.choice(["en", "fr"]))
        for n, term in enumerate(toxic_terms)
    ]
    labels = [(n, int(bool(term))) for n, term in enumerate(toxic_terms[:600])]
    return table(spark, rows, DOCS), table(
        spark, [*labels, (601, None), (None, 1)], LABELS
    )


@pytest.fixture(scope="module")
def trained(corpus):
    return fit_toxicity_filter(*corpus, settings=SMALL_CNN_SETTINGS)


def test_drops_only_toxic_documents_from_unlabelled_input(corpus, trained):
    clean_docs = trained.drop_toxic(corpus[0].where("doc_id >= 600"))
    assert collect_sorted_rows(clean_docs, "doc_id") == [
        (n,) for n in range(600, 800) if n % 8
    ]


def test_handles_edge_case_rows_and_toxic_term_at_end_of_long_text(spark, trained):
    long_text = " ".join(generate_words(random.Random(2), 200_000))
    rows = [(None, text, None) for text in [*EDGE_CASE_TEXTS, long_text]] + [
        (1, f"{long_text} snark", "xx")
    ] * 2
    docs = with_placeholder_columns(
        table(spark, rows, DOCS), "score threshold language"
    )
    scored_docs = trained.assess(docs)
    assert scored_docs.where(F.col("score").between(0, 1)).count() == len(rows)
    assert (
        collect_sorted_rows(scored_docs.where("rejected"), "doc_id", "threshold")
        == [(1, 0.7)] * 2
    )
    assert collect_sorted_rows(trained.drop_toxic(docs)) == collect_sorted_rows(
        docs.where("doc_id IS NULL")
    )
    assert trained.assess(docs.limit(0)).collect() == []


def test_scores_are_constant_with_empty_or_single_class_labels(corpus):
    docs, labels = corpus
    for training_labels, max_score in [
        (labels.limit(0), 0.5),
        (labels.where("toxic = 0"), 0.01),
    ]:
        scored_docs = fit_toxicity_filter(
            docs, training_labels, settings=SMALL_CNN_SETTINGS
        ).assess(docs)
        ((score, rejected),) = collect_sorted_rows(
            scored_docs.select("score", "rejected").distinct()
        )
        assert score <= max_score and not rejected


def test_training_sample_respects_document_and_byte_limits(corpus):
    count_limited = toxicity._sample_training_data(
        *corpus, documents=20, size=10**6
    ).toPandas()
    assert count_limited.groupby("toxic").size().max() == 20
    size_limited = toxicity._sample_training_data(
        *corpus, documents=1000, size=2000
    ).toPandas()
    assert (
        size_limited.text.str.encode("utf-8")
        .map(len)
        .groupby(size_limited.toxic)
        .sum()
        .max()
        <= 2000
    )


def test_calibrates_thresholds_per_language(spark):
    rows = [
        ("shy", 0.45, 1),
        ("shy", 0.1, 0),
        ("loud", 0.95, 1),
        ("loud", 0.805, 0),
    ] * 20
    rows += [("rare", 0.02, 1), ("plain", 0.99, 1), ("plain", 0.01, 0), (None, 0.3, 1)]
    thresholds = calibrate_thresholds(
        table(spark, rows, "lang string, score double, toxic int")
    )
    assert collect_sorted_rows(thresholds) == [
        ("loud", 0.81),
        ("plain", 0.7),
        ("rare", 0.7),
        ("shy", 0.45),
    ]


def test_wide_filters_learn_word_order():
    rng = random.Random(3)
    model = train_cnn(*make_word_order_dataset(rng, 1000), CnnSettings(buckets=2**16))
    texts, labels = make_word_order_dataset(rng, 200)
    assert ((model.score(texts) > 0.5) == labels).mean() > 0.95


def test_scores_are_independent_of_block_size_and_batching(monkeypatch):
    texts, labels = make_word_order_dataset(random.Random(4), 60)
    model = train_cnn(texts, labels, SMALL_CNN_SETTINGS)
    unbatched_scores = np.concatenate(
        [model.score(texts[i : i + 1]) for i in range(len(texts))]
    )
    monkeypatch.setattr(text_cnn, "_BLOCK_WORDS", 5)
    assert model.score(texts) == pytest.approx(unbatched_scores, abs=1e-5)


def test_gradients_match_finite_differences():
    texts, labels = make_word_order_dataset(random.Random(5), 20)
    model = train_cnn(texts, labels, CnnSettings(buckets=2**12, steps=3))
    buckets, offsets = text_cnn._hash_words_to_buckets(texts, model.settings)
    dense_grads, embedding_indices, sparse_grads = compute_gradients(
        model, model.slots[buckets], offsets, labels
    )
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, embedding_indices, sparse_grads)
    embedding_grads[0] = 0

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.score(texts))).mean()

    parameters = [
        model.kernels,
        model.biases,
        model.weights,
        model.intercept,
        model.embeddings,
    ]
    for parameter, gradient in zip(
        parameters, [*dense_grads, embedding_grads], strict=True
    ):
        step = (1e-4 * gradient / np.linalg.norm(gradient)).astype(np.float32)
        parameter += step
        loss_plus = compute_loss()
        parameter -= 2 * step
        assert (loss_plus - compute_loss()) / 2e-4 == pytest.approx(
            np.linalg.norm(gradient), rel=0.1
        )
        parameter += step

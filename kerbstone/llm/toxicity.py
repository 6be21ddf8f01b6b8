"""Toxicity filtering with a convolutional classifier and per-language rejection thresholds.

The model is trained on a bounded sample of labelled documents and then broadcast. Scoring reads
full texts and needs no shuffle. A fifth of the documents are held out by hash, and all labelled
documents in that holdout set calibrate the thresholds. Scores depend only on the text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.shipping import broadcast_serialised_model, serialise_model
from kerbstone.llm.tables import unique_column_name
from kerbstone.llm.text_cnn import CnnSettings, TextCnn, train_cnn
from kerbstone.llm.texts import text_udf
from kerbstone.toolkit.frames import create_local_dataframe, union_all
from kerbstone.toolkit.skew import join_lookup
from kerbstone.toolkit.workspace import intermediates, materialised

DEFAULT_THRESHOLD = 0.7

_CALIBRATION_FOLDS = 5
_THRESHOLD_STEPS = 100
# Regularisation: errors a threshold must eliminate per unit of log-odds distance from the default.
_ERRORS_PER_LOG_ODDS = 1.0


@dataclass(frozen=True)
class ToxicityFilter:
    """A broadcast ``network`` and a ``thresholds`` table with one row per labelled ``lang``.

    Null or empty text gets the same score as text with no known words. Unseen or null languages
    use the default threshold. Rows are scored independently, and duplicates are preserved.
    """

    network: Callable[[], TextCnn]
    thresholds: DataFrame

    def assess(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the ``score``, ``threshold`` and ``rejected`` columns."""
        return self._scored(docs, "score", "threshold").withColumn(
            "rejected", F.col("score") >= F.col("threshold")
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that :meth:`assess` rejects, keeping only the input columns."""
        score_col = unique_column_name(docs, "score")
        threshold_col = unique_column_name(docs, "threshold")
        scored = self._scored(docs, score_col, threshold_col)
        return scored.filter(F.col(score_col) < F.col(threshold_col)).drop(
            score_col, threshold_col
        )

    def _scored(self, docs: DataFrame, score_col: str, threshold_col: str) -> DataFrame:
        join_key = unique_column_name(docs, "language")
        thresholds = self.thresholds.toDF(join_key, threshold_col)
        keyed_docs = docs.drop(threshold_col).withColumn(join_key, F.col("lang"))
        return (
            join_lookup(keyed_docs, thresholds, join_key, row_id="doc_id")
            .withColumn(score_col, _predict_score(self.network))
            .withColumn(
                threshold_col, F.coalesce(threshold_col, F.lit(DEFAULT_THRESHOLD))
            )
            .drop(join_key)
        )


def fit_toxicity_filter(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 5_000,
    sample_bytes: int = 12 * 2**20,
    settings: CnnSettings = CnnSettings(),
) -> ToxicityFilter:
    """Train on ``docs`` (``doc_id``, ``text``, ``lang``) and ``labels`` (``doc_id``, ``toxic``).

    Training uses at most ``sample_documents`` full texts and ``sample_bytes`` bytes per class.
    Labels other than 0 and 1 are ignored, and a document with both counts as toxic. If either class
    has no examples, every text is scored with the smoothed proportion of toxic examples.
    """
    toxic = F.col("toxic").cast("int")
    is_holdout = (
        F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(_CALIBRATION_FOLDS))
        == 0
    )
    with intermediates(docs.sparkSession) as keep:
        labels = materialised(
            labels.filter(toxic.isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max(toxic).alias("toxic"))
            .join(docs.select("doc_id"), "doc_id", "semi")
        )
        sample = _sample_training_data(
            docs, labels.filter(~is_holdout), sample_documents, sample_bytes
        )
        load_model = broadcast_serialised_model(
            docs.sparkSession, _train(sample, settings)
        )

        scores = docs.filter(is_holdout).select(
            "doc_id", "lang", _predict_score(load_model).alias("score")
        )
        return ToxicityFilter(
            load_model, keep(calibrate_thresholds(scores.join(labels, "doc_id")))
        )


def calibrate_thresholds(scores: DataFrame) -> DataFrame:
    """Select the ``threshold`` on ``score`` that minimises errors against ``toxic`` per ``lang``.

    Deviation from the default is penalised, so languages with few labels stay close to it.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = (
        scores.filter(F.col("lang").isNotNull())
        .groupBy("lang", score_bin, "toxic")
        .count()
    )
    cutoffs = F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    is_misclassified = (F.col("step") >= F.col("cut")) != (F.col("toxic") == 1)
    threshold = F.col("cut") / _THRESHOLD_STEPS
    default_odds = DEFAULT_THRESHOLD / (1 - DEFAULT_THRESHOLD)
    penalty = _ERRORS_PER_LOG_ODDS * F.abs(
        F.log(threshold / (1 - threshold) / default_odds)
    )
    return (
        histogram.withColumn("cut", cutoffs)
        .groupBy("lang", "cut")
        .agg(F.sum(F.col("count") * is_misclassified.cast("long")).alias("errors"))
        .groupBy("lang")
        .agg(
            F.min_by(threshold, F.struct(F.col("errors") + penalty, "cut")).alias(
                "threshold"
            )
        )
    )


def _predict_score(load_model: Callable[[], TextCnn]) -> Column:
    def create_scorer() -> Callable[[pa.Array], pa.Array]:
        model = load_model()
        return lambda texts: pa.array(model.score(texts))

    return text_udf(pa.float64(), create_scorer)("text")


def _train(sample: DataFrame, settings: CnnSettings) -> bytes:
    """Train and serialise the model in a single task, so no text is collected to the driver."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            table = pa.Table.from_batches(buffered_batches).sort_by("draw")
            model = train_cnn(
                table["text"].combine_chunks(), table["toxic"].to_numpy(), settings
            )
            yield pa.record_batch({"network": [serialise_model(model)]})

    if (
        model_rows := sample.coalesce(1)
        .mapInArrow(train_partition, "network binary")
        .collect()
    ):
        return bytes(model_rows[0].network)
    return serialise_model(train_cnn(pa.array([], pa.string()), np.zeros(0), settings))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, documents: int, size: int
) -> DataFrame:
    """Sample distinct texts by id hash, up to ``documents`` rows and ``size`` bytes per class."""
    hashed_labels = labels.withColumn("draw", F.xxhash64("doc_id"))
    sampled_labels = union_all(
        hashed_labels.filter(F.col("toxic") == label).orderBy("draw").limit(documents)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sampled_docs = materialised(
        texts.join(F.broadcast(sampled_labels), "doc_id").withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    # Deduplicate and apply the byte budget using only metadata, to avoid shuffling the texts.
    deduplicated_metadata = (
        sampled_docs.groupBy(
            "toxic", F.octet_length("text").alias("size"), F.xxhash64("text")
        )
        .agg(F.min(F.struct("draw", "row")).alias("first"))
        .select("first.draw", "size", "toxic", "first.row")
    )
    remaining_bytes, selected_rows = [size, size], []
    for doc in deduplicated_metadata.orderBy("draw", "size").take(2 * documents):
        if doc.size <= remaining_bytes[doc.toxic]:
            remaining_bytes[doc.toxic] -= doc.size
            selected_rows.append((doc.row,))
    selected_df = create_local_dataframe(
        docs.sparkSession, selected_rows, sampled_docs.select("row").schema
    )
    return sampled_docs.join(F.broadcast(selected_df), "row").select(
        "draw", "text", "toxic"
    )

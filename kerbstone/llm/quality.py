"""A text quality classifier that requires no negative labels.

It is trained on trusted high-quality documents and the unlabelled corpus using
:mod:`kerbstone.llm.pu_learning`, with features from :mod:`kerbstone.llm.text_statistics`. Texts
are read once and never shuffled, and training uses all documents rather than a sample.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.pu_learning import LinearModel, fit_pu
from kerbstone.llm.text_statistics import TEXT_METRICS, compute_text_metrics
from kerbstone.llm.texts import text_udf
from kerbstone.toolkit.workspace import materialised

_NUM_FEATURES = 2 * len(TEXT_METRICS)


@dataclass(frozen=True)
class QualityRating:
    """The ``scores`` (``doc_id``, ``score``) of a corpus and the ``model`` that produced them."""

    scores: DataFrame
    model: LinearModel

    def score(self, text: Column | str) -> Column:
        """Score any text column with the fitted model."""
        return _predict_score(self.model, _extract_features(text))


def rate_quality(
    docs: DataFrame,
    trusted: DataFrame,
    held_out: Column | None = None,
    prior: float | None = None,
) -> QualityRating:
    """Predict the probability that each row of ``docs`` (``doc_id``, ``text``) is high quality.

    ``trusted`` lists the ``doc_id`` of known high-quality documents. Rows where ``held_out`` is
    true are scored but excluded from training. ``prior``, the fraction of high-quality documents,
    is estimated if omitted.

    Null text is scored as empty text, and a null id is never trusted. Duplicate documents produce
    duplicate rows, and other columns are ignored. With no trusted documents, every score is 0.5.
    """
    is_train = F.lit(True) if held_out is None else ~held_out.eqNullSafe(True)
    trusted_ids = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    examples = materialised(
        docs.select(
            "doc_id",
            _extract_features("text").alias("features"),
            is_train.alias("unlabelled"),
        )
        .join(trusted_ids, "doc_id", "left")
        .withColumn("positive", F.col("unlabelled") & F.col("trusted").isNotNull())
    )
    model = fit_pu(examples, _NUM_FEATURES, prior)
    scores = examples.select(
        "doc_id", _predict_score(model, F.col("features")).alias("score")
    )
    return QualityRating(scores, model)


def _predict_score(model: LinearModel, features: Column) -> Column:
    # Round off floating-point noise, which depends on the order in which task results are summed.
    return F.round(model.probability(features), 9)


def _extract_features(text: Column | str) -> Column:
    """Compute each metric and its square root, so a linear model can favour mid-range values."""

    def featurise(texts: pa.Array) -> pa.Array:
        metrics = compute_text_metrics(texts)
        values = np.hstack([metrics, np.sqrt(metrics)]).astype(np.float32)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * _NUM_FEATURES, values.ravel()
        )

    return text_udf(pa.list_(pa.float32()), lambda: featurise)(text)

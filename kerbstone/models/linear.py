"""Linear and logistic regression on features with missing or inconsistent values.

Rows with identical features are first aggregated into one weighted example, so MLlib iterates over
a table bounded by the number of distinct feature combinations. Categorical values are hashed into
a fixed number of buckets, each with its own coefficient, and ridge regularisation shrinks the
coefficients of rare categories towards zero.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from kerbstone.functions.exact import zero_if_null
from kerbstone.schemas import build_schema
from kerbstone.toolkit.frames import create_local_dataframe
from kerbstone.toolkit.workspace import intermediates, materialised

# Caps the data collected and broadcast per categorical feature, regardless of its cardinality.
_CATEGORY_HASH_BUCKETS = 2**20
_IRLS_ITERATIONS = 2


@dataclass(frozen=True)
class Features:
    """A model's numeric (``numbers``) and categorical (``labels``) features.

    Numeric nulls are imputed as 0, so numeric features should be centred on a typical value.
    Categorical values are trimmed and lowercased. A null or unseen category contributes nothing to
    the prediction, and its rows are still used.
    """

    numbers: Mapping[str, Column]
    labels: Sequence[str] = ()

    @property
    def names(self) -> list[str]:
        return [_input_column_name(name) for name in (*self.numbers, *self.labels)]

    def added_to(self, df: DataFrame) -> DataFrame:
        numeric = [
            F.coalesce(value.cast("double"), F.lit(0.0))
            for value in self.numbers.values()
        ]
        categorical = [_slot(F.lower(F.trim(name))) for name in self.labels]
        return df.withColumns(dict(zip(self.names, numeric + categorical, strict=True)))


@dataclass(frozen=True)
class LinearModel:
    """An intercept, a weight per numeric feature and an effect per categorical hash bucket."""

    features: Features
    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)
    effects: Mapping[str, Mapping[int, float]] = field(default_factory=dict)

    def score(self, df: DataFrame, name: str) -> DataFrame:
        """Add the linear predictor (log-odds for a logistic model) as non-null column ``name``."""
        df = self.features.added_to(df)
        for feature, effects in self.effects.items():
            df = _map_buckets_to_values(df, _input_column_name(feature), effects)
        terms = [
            F.col(_input_column_name(feature)) * weight
            for feature, weight in self.weights.items()
        ]
        terms += [zero_if_null(_input_column_name(feature)) for feature in self.effects]
        return df.withColumn(name, sum(terms, F.lit(self.intercept))).drop(
            *self.features.names
        )


def fit_linear(
    df: DataFrame,
    features: Features,
    target: Column,
    fallback: float,
    weight: Column | None = None,
) -> LinearModel:
    """Fit weighted least squares with a small ridge penalty.

    If ``df`` is empty, the model predicts ``fallback``.
    """
    weight = F.lit(1.0) if weight is None else weight
    examples = (
        features.added_to(df)
        .groupBy(*features.names)
        .agg(
            (F.sum(target * weight) / F.sum(weight)).alias("label"),
            F.sum(weight).alias("weight"),
        )
    )
    return _fit(examples, features, LinearRegression(), fallback)


def fit_robust(
    df: DataFrame,
    features: Features,
    target: Column,
    fallback: float,
    usual_error: float,
) -> LinearModel:
    """Fit Huber regression by iteratively reweighted least squares (IRLS).

    Residuals larger than ``usual_error`` are penalised linearly rather than quadratically.
    """
    model = fit_linear(df, features, target, fallback)
    weight = usual_error / F.greatest(
        F.abs(target - F.col("_fitted")), F.lit(usual_error)
    )
    for _ in range(_IRLS_ITERATIONS):
        model = fit_linear(
            model.score(df, "_fitted"), features, target, fallback, weight
        )
    return model


def fit_logistic(
    df: DataFrame, features: Features, target: Column, fallback: float
) -> LinearModel:
    """Fit logistic regression with a small ridge penalty.

    If ``df`` is empty, the model predicts log-odds of ``fallback``.
    """
    examples = (
        features.added_to(df)
        .groupBy(*features.names, target.cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    return _fit(examples, features, LogisticRegression(tol=1e-4), fallback)


def quantise(value: Column, step: float) -> Column:
    """Round to the nearest multiple of ``step`` so that similar rows aggregate into one example."""
    return F.rint(value / step) * step


def _input_column_name(name: str) -> str:
    return f"_input_{name}"


def _slot(value: Column) -> Column:
    return F.when(
        value.isNotNull(), F.pmod(F.xxhash64(value), F.lit(_CATEGORY_HASH_BUCKETS))
    )


def _map_buckets_to_values(
    df: DataFrame, column: str, bucket_values: Mapping[int, float]
) -> DataFrame:
    """Replace each hash bucket in ``column`` with its mapped value, or null if it is unmapped."""
    schema = build_schema(_slot=LongType(), _number=DoubleType())
    lookup = F.broadcast(
        create_local_dataframe(df.sparkSession, bucket_values.items(), schema)
    )
    joined = df.join(lookup, F.col(column) == F.col("_slot"), "left")
    return joined.withColumn(column, F.col("_number")).drop(*schema.names)


def _fit(
    examples: DataFrame,
    features: Features,
    estimator: LinearRegression | LogisticRegression,
    fallback: float,
) -> LinearModel:
    with intermediates(examples.sparkSession):
        examples = materialised(examples)
        bucket_aggs = [
            F.sort_array(F.collect_set(_input_column_name(name)))
            for name in features.labels
        ]
        total_weight, *observed_buckets = examples.agg(
            F.sum("weight"), *bucket_aggs
        ).first()
        if not total_weight:
            return LinearModel(features, fallback)
        feature_buckets = {
            name: buckets
            for name, buckets in zip(features.labels, observed_buckets, strict=True)
            if buckets
        }
        # Standardisation would weaken regularisation for rare categories, which need it most.
        estimator.setParams(
            weightCol="weight", regParam=1 / total_weight, standardization=False
        )
        model = estimator.fit(
            _assemble_feature_vectors(examples, features, feature_buckets)
        )

    coefficients = iter(model.coefficients.toArray().tolist())
    weights = {name: next(coefficients) for name in features.numbers}
    effects = {
        name: {bucket: next(coefficients) for bucket in buckets}
        for name, buckets in feature_buckets.items()
    }
    return LinearModel(features, model.intercept, weights, effects)


def _assemble_feature_vectors(
    examples: DataFrame, features: Features, feature_buckets: Mapping[str, list[int]]
) -> DataFrame:
    """Add a sparse ``features`` vector: numeric features, then the one-hot observed buckets."""
    for name, buckets in feature_buckets.items():
        column = _input_column_name(name)
        bucket_indices = {bucket: float(index) for index, bucket in enumerate(buckets)}
        # Nulls map to an extra last index, which the encoder drops.
        examples = (
            _map_buckets_to_values(examples, column, bucket_indices)
            .fillna({column: len(buckets)})
            .withMetadata(
                column, {"ml_attr": {"type": "nominal", "num_vals": len(buckets) + 1}}
            )
        )
        encoder = OneHotEncoder(inputCol=column, outputCol=f"{column}_flags")
        examples = encoder.fit(examples).transform(examples)
    input_columns = [
        *map(_input_column_name, features.numbers),
        *(f"{_input_column_name(name)}_flags" for name in feature_buckets),
    ]
    return VectorAssembler(inputCols=input_columns, outputCol="features").transform(
        examples
    )

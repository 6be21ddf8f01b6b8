"""Positive-unlabelled (PU) learning of a linear classifier (Kiryo et al., 2017).

Unlabelled data is a mixture of negatives and a fraction ``prior`` of positives. The loss on
negatives can therefore be estimated without negative labels: it is the loss of classifying
unlabelled examples as negative, minus ``prior`` times the loss of classifying positives as
negative. The true loss is non-negative, so the estimate is clipped at zero, which prevents the
model from overfitting the positives.

With the logistic loss, this risk is the maximum of two convex functions and is minimised with
Newton's method. Each iteration is one Spark pass over all examples; only sums reach the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.arrays import sigmoid

_MAX_PASSES = 40
_SCORE_BINS = 1000

# Second-order expansion of a risk at given weights: [[value, gradient], [gradient, Hessian]].
Risk = np.ndarray


@dataclass(frozen=True)
class LinearModel:
    """Logistic model. ``weights[0]`` is the intercept; ``prior`` is the assumed positive rate."""

    weights: tuple[float, ...]
    prior: float

    def probability(self, features: Column) -> Column:
        intercept, *coefs = self.weights
        terms = F.zip_with(features, F.lit(coefs), lambda value, coef: value * coef)
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(intercept), lambda acc, x: acc + x))
        )


def fit_pu(
    examples: DataFrame,
    num_features: int,
    prior: float | None = None,
    ridge: float = 0.01,
) -> LinearModel:
    """Fit a model on roughly unit-scale ``features`` and the flags ``positive`` and ``unlabelled``.

    A row may have both flags set. ``prior`` is estimated if omitted. The L2 penalty is ``ridge``
    divided by the square root of the number of positives, so it scales with the sampling noise in
    the risk. If there are no positive or no unlabelled examples, the model always predicts 0.5.
    """
    num_pos, num_unlabelled = examples.agg(
        F.count_if("positive"), F.count_if("unlabelled")
    ).first()
    weights = np.zeros(num_features + 1)
    if not (num_pos and num_unlabelled):
        return LinearModel(tuple(weights.tolist()), 0.5 if prior is None else prior)
    penalty = ridge / np.sqrt(num_pos)

    def compute_risks(weights: np.ndarray) -> np.ndarray:
        counts = np.array([num_pos, num_pos, num_unlabelled])
        return _sum_logistic_losses(examples, weights) / counts[:, None, None]

    def compute_ranker_risks(weights: np.ndarray) -> tuple[Risk, Risk]:
        pos_risk, _, unlabelled_as_neg_risk = compute_risks(weights)
        return pos_risk, unlabelled_as_neg_risk

    def compute_pu_risks(weights: np.ndarray) -> tuple[Risk, Risk]:
        pos_risk, pos_as_neg_risk, unlabelled_as_neg_risk = compute_risks(weights)
        return prior * pos_risk, unlabelled_as_neg_risk - prior * pos_as_neg_risk

    if prior is None:
        weights = _minimise(compute_ranker_risks, weights, penalty, tolerance=2e-3)
        prior = estimate_prior(examples, LinearModel(tuple(weights.tolist()), 0.5))
    weights = _minimise(compute_pu_risks, weights, penalty, tolerance=5e-4)
    return LinearModel(tuple(weights.tolist()), prior)


def estimate_prior(examples: DataFrame, ranker: LinearModel) -> float:
    """Estimate the positive rate of the unlabelled data by best-bin estimation (Garg et al., 2021).

    Above a threshold that only positives reach, the fraction of unlabelled examples is ``prior``
    times the fraction of positives. The threshold with the lowest upper confidence bound on that
    ratio is selected. Overestimating the prior causes false positives, whereas underestimating it
    only lowers scores, so the estimate is deliberately biased low.
    """
    score_bin = F.floor(ranker.probability(F.col("features")) * _SCORE_BINS)
    histogram = examples.groupBy(score_bin).agg(
        F.count_if("positive"), F.count_if("unlabelled")
    )
    tail_counts = np.cumsum(
        np.array(sorted(histogram.collect(), reverse=True))[:, 1:], axis=0
    )
    pos_frac, unlabelled_frac = (tail_counts / tail_counts[-1])[tail_counts[:, 0] > 0].T
    noise = np.sum(tail_counts[-1] ** -0.5)
    best = np.argmin((unlabelled_frac + noise) / pos_frac)
    return float(
        np.clip(unlabelled_frac[best] / pos_frac[best] * (1 - noise / 2), 0.01, 0.99)
    )


def _minimise(
    risk_fn: Callable[[np.ndarray], tuple[Risk, Risk]],
    weights: np.ndarray,
    penalty: float,
    tolerance: float,
) -> np.ndarray:
    """Minimise the regularised ``pos_risk + max(neg_risk, 0)``, halving steps that increase it."""
    best_loss, step = np.inf, np.zeros_like(weights)
    for _ in range(_MAX_PASSES):
        trial = weights + step
        pos_risk, neg_risk = risk_fn(trial)
        pos_risk = pos_risk + penalty * _pack_risk(
            trial @ trial / 2, trial, np.eye(len(trial))
        )
        loss = pos_risk[0, 0] + max(neg_risk[0, 0], 0)
        if loss > best_loss:
            step /= 2
            continue
        weights, best_loss = trial, loss
        step, predicted_loss = _newton_step(pos_risk, neg_risk)
        if loss - predicted_loss < tolerance:
            break
    return weights


def _newton_step(pos_risk: Risk, neg_risk: Risk) -> tuple[np.ndarray, float]:
    """Return the step that minimises the quadratic approximation, and the predicted loss.

    Clipping at zero is equivalent to maximising over a multiplier in [0, 1], found by bisection.
    """

    def predict_risk(risk: Risk, step: np.ndarray) -> float:
        return risk[0, 0] + risk[0, 1:] @ step + step @ risk[1:, 1:] @ step / 2

    low, high = 0.0, 1.0
    for _ in range(30):
        multiplier = (low + high) / 2
        total = pos_risk + multiplier * neg_risk
        step = -np.linalg.solve(total[1:, 1:], total[0, 1:])
        low, high = (
            (multiplier, high)
            if predict_risk(neg_risk, step) > 0
            else (low, multiplier)
        )
    return step, predict_risk(total, step)


def _pack_risk(value: float, gradient: np.ndarray, hessian: np.ndarray) -> Risk:
    return np.block([[value, gradient], [gradient[:, None], hessian]])


def _sum_logistic_losses(examples: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Sum the logistic losses of positives as label 1, positives as 0, and unlabelled rows as 0."""
    shape = (3, len(weights) + 1, len(weights) + 1)

    def compute_loss(rows: np.ndarray) -> Risk:
        logits = rows @ weights
        probs = sigmoid(logits)
        hessian = rows.T @ (rows * (probs * (1 - probs))[:, None])
        return _pack_risk(np.logaddexp(0, logits).sum(), probs @ rows, hessian)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in filter(len, batches):
            features = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
            rows = np.hstack([np.ones((len(batch), 1)), features])
            positive = rows[np.asarray(batch["positive"].fill_null(False))]
            unlabelled = rows[np.asarray(batch["unlabelled"].fill_null(False))]
            total += [
                compute_loss(-positive),
                compute_loss(positive),
                compute_loss(unlabelled),
            ]
        yield pa.record_batch({"cell": np.arange(total.size), "amount": total.ravel()})

    sums = (
        examples.select("features", "positive", "unlabelled")
        .mapInArrow(sum_partition, "cell long, amount double")
        .groupBy("cell")
        .agg(F.sum("amount").alias("amount"))
    )
    return sums.toArrow().sort_by("cell")["amount"].to_numpy().reshape(shape)

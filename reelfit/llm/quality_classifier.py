"""Score text quality with a positive-unlabelled (PU) classifier.

Unlabelled text is a mixture of high-quality documents (a fraction ``prior``) and low-quality ones.
The loss on negatives can therefore be estimated without negative examples: it is the loss on
unlabelled text minus ``prior`` times the loss on trusted text. Training minimises this unbiased
risk with its negative-class term clamped at zero (Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator", 2017). The class prior is estimated from the same two datasets (Garg
et al., "Mixture Proportion Estimation and PU Learning", 2021).

Each iteration is a Newton step on sums that Spark aggregates over all unlabelled rows. Terms are
quantized to fixed point to make addition exact, so the model does not depend on the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.llm.batches import map_slices
from reelfit.llm.columns import text_or_empty, with_struct_fields
from reelfit.llm.text_features import N_FEATURES, extract_text_features
from reelfit.llm.training import (
    to_feature_matrix,
    limit_sample,
    sigmoid,
    sample_by_hash,
)
from reelfit.llm.words import combine_hashes
from reelfit.runtime.scratch import materialize, scratch_scope

# Each feature is expanded into ramps starting this many deviations above and below its centre.
_RAMP_STARTS = np.array([0.0, 1.0, 2.0])
# Weight decay has a constant term and a term that shrinks as the number of trusted rows grows.
_WEIGHT_DECAY = 1e-4
_DECAY_ROWS = 0.5
_MAX_PASSES = 40
# Training stops when the predicted decrease in loss per row falls below this.
_TOLERANCE = 1e-5

# Fractional bits for ramp features, and for a row's loss and its derivatives. At this precision,
# sums over the rows of one matrix fit into a double.
_RAMP_BITS = 6
_TERM_BITS = 24
_SUM_BITS = 2 * _RAMP_BITS + _TERM_BITS
_ROWS_PER_BATCH = 8192

# Takes a function that sums a vector over a batch of feature rows; returns the corpus-wide sum.
SumAggregator = Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """An additive model over the features of :mod:`reelfit.llm.text_features`."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(
            (
                _build_ramp_features(features, self.centre, self.scale) * self.weights
            ).sum(axis=1)
        )


class Loss(NamedTuple):
    """A loss value with its gradient (``slope``) and Hessian (``curvature``)."""

    value: float
    slope: np.ndarray
    curvature: np.ndarray

    @classmethod
    def unpack(cls, packed: np.ndarray) -> Loss:
        derivatives = packed[1:].reshape(-1, math.isqrt(len(packed)))
        return cls(packed[0], derivatives[0], derivatives[1:])

    def with_decay(self, rate: float, weights: np.ndarray) -> Loss:
        return Loss(
            self.value + rate * weights @ weights / 2,
            self.slope + rate * weights,
            self.curvature + rate * np.eye(len(weights)),
        )

    def after(self, step: np.ndarray) -> float:
        """Return the second-order approximation of the loss after ``step``."""
        return self.value + self.slope @ step + step @ self.curvature @ step / 2


@scratch_scope()
def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, max_rows: int = 20_000
) -> QualityModel:
    """Fit a model on ``docs``, using rows whose ``doc_id`` is in ``trusted`` as positives.

    Features are collected only for trusted documents, and for at most ``max_rows`` of them. Null,
    duplicate and unknown ids in ``trusted`` are tolerated. If no document is trusted, nothing can
    be learned and every score is 0.5.

    Null text is treated as empty, long text is not truncated, and rows are not deduplicated.
    A row with a null id is unlabelled. Other columns are ignored.
    """
    trusted_ids = sample_by_hash(
        trusted.select("doc_id").distinct(), max_rows, "doc_id"
    )
    sampled_ids = F.broadcast(limit_sample(trusted_ids, max_rows))
    features_col = map_slices(
        text_or_empty(), "features array<double>", lambda: _extract_feature_rows
    )
    features_df = materialize(
        with_struct_fields(docs.select("doc_id", "text"), features_col).drop("text")
    )
    positives_df = limit_sample(
        features_df.join(sampled_ids, "doc_id").select("ticket", "features"), max_rows
    )
    positives = to_feature_matrix(positives_df.toArrow(), N_FEATURES)
    return fit_on_features(
        positives, partial(_sum_fixed_point, features_df.select("features"))
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1, computed only from the full ``text``.

    Null text is scored as empty. Identical texts get identical scores, and empty input gives empty
    output. Other columns pass through, but an existing ``score`` column is overwritten.
    """

    def score_batch(texts: pa.Array) -> dict:
        return {"score": model.scores(extract_text_features(texts))}

    return with_struct_fields(
        docs, map_slices(text_or_empty(), "score double", lambda: score_batch)
    )


def fit_on_features(
    positives: np.ndarray, unlabelled: np.ndarray | SumAggregator
) -> QualityModel:
    """Estimate the class prior, then minimise the non-negative risk.

    Underestimating the prior only scales down scores for high-quality text, but overestimating it
    inflates scores for low-quality text. The risk therefore uses a lower bound on the prior.
    """
    if not len(positives):
        centre, scale = np.zeros(positives.shape[1]), np.ones(positives.shape[1])
        return QualityModel(
            centre,
            scale,
            np.zeros(_build_ramp_features(positives, centre, scale).shape[1]),
            0.5,
        )
    aggregate = (
        unlabelled if callable(unlabelled) else lambda summed: summed(unlabelled)
    )
    centre = np.median(positives, axis=0)

    def sum_moments(rows: np.ndarray) -> np.ndarray:
        deviations = _quantize(rows - centre, _TERM_BITS // 2)
        return np.concatenate([(deviations**power).sum(axis=0) for power in range(3)])

    count, sum_deviations, sum_squares = aggregate(sum_moments).reshape(3, -1)
    stddev = np.sqrt(np.maximum(sum_squares / count - (sum_deviations / count) ** 2, 0))
    scale = np.maximum(np.maximum(stddev, 3 * positives.std(axis=0)), 0.01)

    def aggregate_ramps(summed: Callable) -> np.ndarray:
        return aggregate(lambda rows: summed(_build_ramp_features(rows, centre, scale)))

    positive_ramps = _build_ramp_features(positives, centre, scale)
    prior = estimate_prior(positive_ramps, aggregate_ramps)
    prior_lower_bound = prior / (
        1 + _sampling_error_bound(len(positive_ramps), count[0])
    )
    return QualityModel(
        centre,
        scale,
        minimise_risk(positive_ramps, aggregate_ramps, prior_lower_bound),
        prior,
    )


def estimate_prior(positives: np.ndarray, aggregate: SumAggregator) -> float:
    """Estimate the fraction of positives among the unlabelled rows using best-bin estimation.

    Each of two folds is scored by a positive-vs-unlabelled classifier trained on the other fold.
    Above a threshold that almost no negative reaches, the unlabelled fraction is the prior times
    the positive fraction. The threshold minimising that ratio's upper confidence bound is used.
    """

    def score_out_of_fold(rows: np.ndarray) -> np.ndarray:
        return (rows * fold_weights[1 - _assign_folds(rows)]).sum(axis=1)

    def compute_histogram(rows: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.searchsorted(thresholds, score_out_of_fold(rows), "right"),
            minlength=len(thresholds) + 1,
        )

    fold_weights = _fit_fold_classifiers(positives, aggregate)
    thresholds = np.unique(score_out_of_fold(positives))
    positive_hist = compute_histogram(positives)
    unlabelled_hist = aggregate(compute_histogram)
    positive_tail, unlabelled_tail = (
        1 - np.cumsum(hist)[:-1] / hist.sum()
        for hist in (positive_hist, unlabelled_hist)
    )
    best_bin = np.argmin(
        (
            unlabelled_tail
            + _sampling_error_bound(positive_hist.sum(), unlabelled_hist.sum())
        )
        / positive_tail
    )
    return float(min(unlabelled_tail[best_bin] / positive_tail[best_bin], 1.0))


def compute_risk_terms(
    positives: np.ndarray, aggregate: SumAggregator, prior: float, weights: np.ndarray
) -> tuple[Loss, Loss]:
    """Compute the positive risk and an unbiased estimate of the negative risk in one pass."""
    loss_as_positive, loss_as_negative, unlabelled_loss = (
        sums[1:] / sums[0]
        for sums in (
            _sum_loss_terms(-positives, weights),
            _sum_loss_terms(positives, weights),
            aggregate(partial(_sum_loss_terms, weights=weights)),
        )
    )
    return Loss.unpack(prior * loss_as_positive), Loss.unpack(
        unlabelled_loss - prior * loss_as_negative
    )


def minimise_risk(
    positives: np.ndarray, aggregate: SumAggregator, prior: float
) -> np.ndarray:
    """Return the weights that minimise ``positive + max(negative, 0)`` with a small weight decay.

    With the logistic loss, ``positive`` and ``positive + negative`` are both convex, and so is the
    risk, which is their maximum. A step that does not reduce the risk is halved (backtracking).
    """
    weights, step = np.zeros((2, positives.shape[1]))
    decay = _WEIGHT_DECAY + _DECAY_ROWS / len(positives)
    best_risk = np.inf
    for _ in range(_MAX_PASSES):
        candidate_weights = weights + step
        positive, negative = compute_risk_terms(
            positives, aggregate, prior, candidate_weights
        )
        positive = positive.with_decay(decay, candidate_weights)
        if (risk := positive.value + max(negative.value, 0)) >= best_risk:
            step /= 2
            continue
        weights = candidate_weights
        best_risk = risk
        step = _compute_newton_step(positive, negative)
        if positive.after(step) + max(negative.after(step), 0) > risk - _TOLERANCE:
            break
    return weights


def _compute_newton_step(positive: Loss, negative: Loss) -> np.ndarray:
    """Return the Newton step for the largest fraction of ``negative`` that keeps that risk >= 0."""
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        fraction = (low + high) / 2
        hessian = positive.curvature + fraction * negative.curvature
        step = -np.linalg.solve(hessian, positive.slope + fraction * negative.slope)
        low, high = (fraction, high) if negative.after(step) >= 0 else (low, fraction)
    return step


def _fit_fold_classifiers(
    positives: np.ndarray, aggregate: SumAggregator
) -> np.ndarray:
    """Fit an L2-regularised logistic regression of trusted vs. unlabelled rows for each fold.

    The two classes get equal total weight, regardless of their row counts.
    """
    fold_weights = np.zeros((2, positives.shape[1]))

    def sum_by_fold(rows: np.ndarray, sign: int = 1) -> np.ndarray:
        folds = _assign_folds(rows)
        sums = [
            _sum_loss_terms(sign * rows[folds == fold], coefs)
            for fold, coefs in enumerate(fold_weights)
        ]
        return np.concatenate(sums)

    for _ in range(_MAX_PASSES):
        positive_sums, unlabelled_sums = (
            terms.reshape(2, -1)
            for terms in (sum_by_fold(positives, -1), aggregate(sum_by_fold))
        )
        means = (
            positive_sums / len(positives)
            + unlabelled_sums / unlabelled_sums[:, 0].sum()
        )
        predicted_decrease = 0.0
        for weights, terms in zip(fold_weights, means):
            loss = Loss.unpack(terms[1:]).with_decay(1 / len(positives), weights)
            step = -np.linalg.solve(loss.curvature, loss.slope)
            weights += step
            predicted_decrease += loss.value - loss.after(step)
        if predicted_decrease < _TOLERANCE:
            break
    return fold_weights


def _assign_folds(ramps: np.ndarray) -> np.ndarray:
    """Assign fold 0 or 1 by content hash, so a trusted row and its unlabelled copy share a fold."""
    hashes = combine_hashes((ramps * (1 << _RAMP_BITS)).astype(np.uint64).T)
    return (hashes >> np.uint64(63)).astype(int)


def _sum_loss_terms(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the row count followed by the summed negative-class loss, gradient and Hessian."""
    margins = (rows * weights).sum(axis=1)
    probabilities = sigmoid(margins)
    terms = np.array(
        [np.logaddexp(0, margins), probabilities, probabilities * (1 - probabilities)]
    )
    loss, gradient, hessian = _quantize(terms, _TERM_BITS)
    return np.hstack(
        [len(rows), loss.sum(), gradient @ rows, ((rows.T * hessian) @ rows).ravel()]
    )


def _sum_fixed_point(
    features: DataFrame, summed: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum over all rows exactly by accumulating the integer and fractional parts as integers."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1), np.int64)
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_ROWS_PER_BATCH):
                int_part, frac_part = np.divmod(
                    summed(to_feature_matrix(pa.table(chunk), N_FEATURES)), 1
                )
                sums = sums + np.array(
                    [int_part, frac_part * (1 << _SUM_BITS)], np.int64
                )
        yield pa.record_batch(
            [np.arange(sums.shape[1]), *sums], ["place", "whole", "rest"]
        )

    sums = features.mapInArrow(
        sum_partition, "place long, whole long, rest long"
    ).groupBy("place")
    exact_sum_sql = f"sum(cast(whole AS decimal(20, 0)) * {1 << _SUM_BITS} + rest)"
    totals = sums.agg(F.expr(f"double({exact_sum_sql}) / {1 << _SUM_BITS} AS value"))
    return totals.toArrow().sort_by("place")["value"].to_numpy()


def _quantize(values: np.ndarray, n_bits: int) -> np.ndarray:
    return np.rint(values * (1 << n_bits)) / (1 << n_bits)


def _sampling_error_bound(*sample_sizes: float) -> float:
    """Sum the 95% Dvoretzky-Kiefer-Wolfowitz error bounds for the given sample sizes."""
    return sum(np.sqrt(np.log(2 / 0.05) / (2 * size)) for size in sample_sizes)


def _extract_feature_rows(texts: pa.Array) -> dict:
    return {"features": list(extract_text_features(texts))}


def _build_ramp_features(
    features: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Build an intercept and 0-to-1 ramps, so both high and low feature values can be penalised."""
    deviations = (features - centre) / scale
    ramps = [
        np.clip(sign * deviations - start, 0, 1)
        for sign in (1, -1)
        for start in _RAMP_STARTS
    ]
    return _quantize(np.column_stack([np.ones(len(features)), *ramps]), _RAMP_BITS)

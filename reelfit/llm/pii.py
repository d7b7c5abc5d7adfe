"""PII detection and redaction.

Candidate spans, which may overlap, come from :mod:`reelfit.llm.pii_candidates`. Boosted trees score
each span on its format and context, the scores are calibrated into probabilities, and a per-kind
threshold selects the spans to redact. Texts are processed independently, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.llm.batches import map_slices
from reelfit.llm.boosting import BoostedTrees, fit_boosted_trees
from reelfit.llm.columns import text_or_empty, with_struct_fields
from reelfit.llm.pii_candidates import (
    CUES,
    PII_KINDS,
    Cues,
    Span,
    extract_span_features,
    find_candidate_spans,
    prefilter_texts,
)
from reelfit.llm.training import (
    to_feature_matrix,
    limit_sample,
    fit_logistic,
    sigmoid,
    sample_by_hash,
)
from reelfit.runtime.scratch import materialize, scratch_scope

_N_FEATURES = len(extract_span_features("0", Span("ssn", 0, 1, False)))
_SPANS_SCHEMA = "array<struct<kind string, start int, end int, certain boolean, probability double>>"
_CANDIDATES_SCHEMA = "array<struct<span struct<kind string, start int, end int>, features array<double>>>"


@dataclass(frozen=True)
class SpanModel:
    """Span classifier: boosted trees, a calibration slope and intercept, and per-kind thresholds."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]
    cues: Cues

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(np.polyval(self.calibration, self.trees.margins(features)))


@scratch_scope()
def fit_span_model(
    examples: DataFrame,
    max_candidates: int = 50_000,
    miss_cost: float = 2.0,
    cues: Cues = CUES,
) -> SpanModel:
    """Fit a span classifier on ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    At most ``max_candidates`` uncertain candidates are collected to the driver. Two thirds train
    the trees. The rest are held out to calibrate the scores and choose minimum-cost thresholds,
    where a false negative costs ``miss_cost`` times as much as a false positive. ``cues`` are the
    context words used for proximity features and are stored on the model.

    A row with a ``kinds`` array is annotated for those kinds only. Null or empty texts contribute
    nothing, null ``spans`` are treated as empty, long texts are searched in full, and duplicate rows
    all count. Other columns are ignored. Raises ``ValueError`` unless both classes are present.
    """
    cues = {kind: frozenset(words) for kind, words in cues.items()}
    extract_candidates = partial(_extract_candidates, cues=cues)
    candidates = map_slices(
        text_or_empty(), f"candidates {_CANDIDATES_SCHEMA}", lambda: extract_candidates
    )
    true_spans = F.transform(
        "spans", lambda span: F.struct(span.kind, span.start, span.end)
    )
    annotated_kinds = (
        F.col("kinds") if "kinds" in examples.columns else F.lit(list(PII_KINDS))
    )
    labelled = materialize(
        examples.select(
            true_spans.alias("truth"),
            annotated_kinds.alias("kinds"),
            candidates.alias("proposed"),
        )
        .select("truth", "kinds", F.inline("proposed.candidates"))
        .where("kinds IS NULL OR array_contains(kinds, span.kind)")
        .selectExpr(
            "span", "features", "coalesce(array_contains(truth, span), false) AS label"
        )
    )
    sampled_df = sample_by_hash(labelled, max_candidates, "span", "features")
    sample = (
        limit_sample(sampled_df, max_candidates)
        .select("span.kind", "features", "label")
        .toArrow()
    )
    features, labels = (
        to_feature_matrix(sample, _N_FEATURES),
        sample["label"].to_numpy(),
    )
    if labels.all() or not labels.any():
        raise ValueError(
            "the examples must hold both personal data and harmless look-alikes"
        )

    is_holdout = np.arange(len(labels)) % 3 == 2
    trees = fit_boosted_trees(features[~is_holdout], labels[~is_holdout])
    margins = np.vander(trees.margins(features[is_holdout]), 2)
    labels, kinds = labels[is_holdout], sample["kind"].to_numpy()[is_holdout]
    calibration = fit_logistic(margins, labels, penalty=1.0)
    probabilities = sigmoid(margins @ calibration)
    thresholds = {
        kind: _find_min_cost_threshold(
            probabilities[kinds == kind], labels[kinds == kind], miss_cost
        )
        for kind in PII_KINDS
    }
    return SpanModel(trees, calibration, thresholds, cues)


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans`` and ``redacted``, the text with each span replaced by a tag like ``[EMAIL]``.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a
    ``probability``. Spans from the strict rules are ``certain`` and always kept. Where other spans
    overlap, the most probable is kept, with ties broken by candidate order. Spans are sorted by
    kind in ``PII_KINDS`` order, then by start.

    Null or empty texts have no spans and are left unchanged. Long texts are searched in full,
    duplicate rows get identical results, and empty input returns an empty DataFrame. Other columns
    pass through unless overwritten by an output column of the same name.
    """

    def detect_and_redact(texts: pa.Array) -> dict:
        spans = [[] for _ in range(len(texts))]
        redacted = [None] * len(texts)
        candidate_rows = [
            (row_index, text, find_candidate_spans(text))
            for row_index, text in prefilter_texts(texts)
        ]
        uncertain = [
            (text, span)
            for _, text, candidates in candidate_rows
            for span in candidates
            if not span.certain
        ]
        features = [
            extract_span_features(text, span, model.cues) for text, span in uncertain
        ]
        scores = iter(
            model.probabilities(np.reshape(features, (-1, _N_FEATURES))).tolist()
        )
        for row_index, text, candidates in candidate_rows:
            scored_spans = [
                (span, 1.0 if span.certain else next(scores)) for span in candidates
            ]
            if selected := _select_spans(scored_spans, model.thresholds, len(text)):
                spans[row_index] = [
                    (*span, probability) for span, probability in selected
                ]
                redacted[row_index] = _redact(text, [span for span, _ in selected])
        return {"spans": spans, "redacted": redacted}

    detections = map_slices(
        text_or_empty(),
        f"spans {_SPANS_SCHEMA}, redacted string",
        lambda: detect_and_redact,
    )
    return with_struct_fields(docs, detections).withColumn(
        "redacted", F.coalesce("redacted", "text")
    )


def _extract_candidates(texts: pa.Array, cues: Cues) -> dict:
    candidates = [[] for _ in range(len(texts))]
    for row_index, text in prefilter_texts(texts):
        uncertain = (span for span in find_candidate_spans(text) if not span.certain)
        candidates[row_index] = [
            (span[:3], extract_span_features(text, span, cues)) for span in uncertain
        ]
    return {"candidates": candidates}


def _find_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the minimum-cost threshold; on ties, the closest to the perfect-calibration optimum."""

    def cost(threshold: float) -> tuple[float, float]:
        predictions = probabilities >= threshold
        error_cost = miss_cost * np.sum(labels & ~predictions) + np.sum(
            ~labels & predictions
        )
        return error_cost, abs(threshold - 1 / (1 + miss_cost))

    return min((percent / 100 for percent in range(5, 100, 5)), key=cost)


def _select_spans(
    scored_spans: list[tuple[Span, float]],
    thresholds: dict[str, float],
    text_length: int,
) -> list[tuple[Span, float]]:
    selected, covered = [], bytearray(text_length)
    for span, probability in sorted(scored_spans, key=lambda pair: -pair[1]):
        if span.certain:
            selected.append((span, probability))
        elif (
            probability >= thresholds[span.kind]
            and 1 not in covered[span.start : span.end]
        ):
            selected.append((span, probability))
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return sorted(
        selected, key=lambda pair: (PII_KINDS.index(pair[0].kind), pair[0].start)
    )


def _redact(text: str, spans: list[Span]) -> str:
    """Replace each span with a ``[KIND]`` tag. Overlapping spans share the first span's tag."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])

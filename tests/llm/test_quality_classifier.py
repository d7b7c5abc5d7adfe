import zlib
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelfit.llm.jobs import classify_quality
from reelfit.llm.quality_classifier import (
    fit_on_features,
    fit_quality_model,
    minimise_risk,
    compute_risk_terms,
    score_quality,
)
from reelfit.llm.tables import read_table
from reelfit.llm.training import sample_by_hash
from reelfit.runtime.session import create_small_dataframe
from tests.llm import corpus
from tests.llm.corpus import generate_text


def spoiled(number: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    text = generate_text(number, 60 + number % 90)
    return [text.upper(), text.replace(" ", " 42 "), (text[:30] + " ") * 20][number % 3]


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_learns_class_prior_and_decision_boundary_without_negative_labels(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(6000) < prior
    unlabelled = rng.normal(size=(6000, 5))
    unlabelled[~is_positive, 0] += rng.choice([-8, 8], np.sum(~is_positive))
    model = fit_on_features(rng.normal(size=(1500, 5)), unlabelled[:4000])
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert (
        np.mean((model.scores(unlabelled[4000:]) >= 0.5) == is_positive[4000:]) > 0.97
    )


def plain_risks(positives, unlabelled, prior: float, weights) -> np.ndarray:
    def logistic_loss(features, label: int) -> float:
        return np.log1p(np.exp(-label * features @ weights)).mean()

    negative_risk = logistic_loss(unlabelled, -1) - prior * logistic_loss(positives, -1)
    return np.array([prior * logistic_loss(positives, 1), negative_risk])


def test_risk_terms_and_derivatives_match_reference_formulas():
    rng = np.random.default_rng(1)
    positives, unlabelled, weights = map(rng.random, [(40, 4), (90, 4), 4])
    reference = partial(plain_risks, positives, unlabelled, 0.6)
    terms = compute_risk_terms(
        positives, lambda sum_fn: sum_fn(unlabelled), 0.6, weights
    )
    assert [term.value for term in terms] == pytest.approx(reference(weights), abs=1e-7)
    for step in rng.normal(size=(8, 4)) / 100:
        finite_diffs = (
            reference(weights + step / 100) - reference(weights - step / 100)
        ) * 50
        assert [term.slope @ step for term in terms] == pytest.approx(
            finite_diffs, abs=1e-8
        )
        assert [term.after(step) for term in terms] == pytest.approx(
            reference(weights + step), abs=5e-7
        )


@pytest.mark.parametrize(("prior", "clipped"), [(0.3, False), (0.9, True)])
def test_training_minimises_non_negative_risk(prior, clipped):
    # Half of the unlabelled rows are positive, so a prior of 0.9 leaves the unclipped risk unbounded below.
    rng = np.random.default_rng(2)
    positives, unlabelled = rng.normal([1, 1, 0], [0, 1, 1], size=(2, 5000, 3))
    unlabelled[::2, 1] -= 2
    weights = minimise_risk(positives, lambda sum_fn: sum_fn(unlabelled), prior)
    reference = partial(plain_risks, positives, unlabelled, prior)
    assert reference(weights)[1] > -1 and (reference(weights)[1] < 0) == clipped
    candidate_weights = [weights, *(weights + rng.normal(size=(200, 3)) / 5)]
    # With 5,000 trusted rows, the weight decay is 2e-4.
    risks = [reference(w).clip(0).sum() + 2e-4 * w @ w / 2 for w in candidate_weights]
    assert risks[0] < min(risks) + 2e-5


def test_model_is_independent_of_max_rows_and_partitioning(spark):
    texts = [generate_text(n, 60 + n % 90) for n in range(300)] + list(
        map(spoiled, range(100))
    )
    texts += [*corpus.EDGE_CASE_TEXTS, generate_text("long", 100_000), texts[0]]
    docs = corpus.create_documents_df(spark, texts, [*range(len(texts) - 2), None, 0])
    trusted = docs.where("doc_id < 80")
    low_cap_model = fit_quality_model(docs.coalesce(1), trusted, max_rows=81)
    high_cap_model = fit_quality_model(docs.repartition(5), trusted, max_rows=10_000)
    assert (low_cap_model.prior, low_cap_model.weights.tolist()) == (
        high_cap_model.prior,
        high_cap_model.weights.tolist(),
    )


def test_classifies_unseen_texts_and_scores_edge_cases(spark):
    texts = [generate_text(seed, 60 + seed % 90) for seed in range(700)]
    texts += map(spoiled, range(300))
    trusted = create_small_dataframe(
        spark, [(n,) for n in [*range(300), 5, None, -1]], "doc_id long"
    )
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, texts), "trusted", "ticket"
    )
    model = fit_quality_model(docs, trusted, max_rows=500)
    assert model.prior == pytest.approx(0.7, abs=0.08)

    clean = [generate_text(-n, 100) for n in range(1, 51)]
    corrupted = list(map(spoiled, range(1000, 1050)))
    unseen_texts = [
        *clean,
        *corrupted,
        *corpus.EDGE_CASE_TEXTS,
        generate_text("long", 300_000),
        clean[0],
    ]
    unseen_docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, unseen_texts), "score"
    )
    scored = score_quality(unseen_docs, model)
    scores = [row.score for row in corpus.collect_sorted(scored)]
    assert min(scores[:50]) > 0.5 > max(scores[50:100])
    assert all(0 <= score <= 1 for score in scores)
    assert scores[100] == scores[101] and scores[0] == scores[-1]
    assert corpus.conflicting_columns_preserved(scored)


def test_unsampled_low_quality_rows_contribute_to_prior_and_risk(spark):
    # Simulate low-quality texts by uppercasing them, leaving those in the hash sample unchanged.
    texts = [generate_text(seed, 60 + seed % 90) for seed in range(3000)]
    sample = sample_by_hash(
        corpus.create_documents_df(spark, texts), 600, "doc_id", F.octet_length("text")
    )
    corrupted_ids = set(range(2000, 3000)) - {row.doc_id for row in sample.collect()}
    texts = [
        text.upper() if doc_id in corrupted_ids else text
        for doc_id, text in enumerate(texts)
    ]
    docs = corpus.create_documents_df(spark, texts)
    model = fit_quality_model(docs, docs.where("doc_id < 600"), max_rows=600)
    assert model.prior == pytest.approx(1 - len(corrupted_ids) / 3000, abs=0.05)
    rows = score_quality(docs, model).collect()
    assert (
        np.mean([(row.score < 0.5) == (row.doc_id in corrupted_ids) for row in rows])
        > 0.97
    )


def test_scores_default_to_one_half_without_trusted_documents(spark):
    docs = corpus.create_documents_df(spark, ["some text", None], [None, None])
    for training_docs in (docs, docs.limit(0)):
        model = fit_quality_model(training_docs, docs.limit(0))
        assert [row.score for row in score_quality(docs, model).collect()] == [0.5, 0.5]
    assert score_quality(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_job_accuracy_on_held_out_labels(spark, data_root, scale):
    data_dir = str(data_root / scale)
    labels = read_table(spark, data_dir, "labels")
    rows = classify_quality(spark, data_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.93
    )


def test_job_uses_only_positive_labels_from_training_split(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    scored = classify_quality(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").join(scored, "doc_id")
    modified_labels = labels.where("held_out OR quality = 1").select(
        "doc_id", F.expr("if(held_out, 1 - quality, quality) AS quality")
    )
    modified_labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus.collect_sorted(
        classify_quality(spark, str(tmp_path))
    ) == corpus.collect_sorted(scored)

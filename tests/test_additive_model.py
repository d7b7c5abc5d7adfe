"""Test the additive model against a hand-computed example and an in-memory reference fit."""

import pytest
from pytest import approx

from reelfit.models.additive import (
    FULL,
    AdditiveModel,
    Penalties,
    Stage,
    fit,
    build_model_variants,
)
from reelfit.models.grid import compute_holdout_errors
from reelfit.models.validation import validate
from reelfit.operators.checks import DataCheckError
from reelfit.operators.profiles import effect_histogram, effect_summary
from reelfit.runtime.session import create_small_dataframe
from reelfit.sources.origin import Provenance
from reelfit.sources.store import Store
from tests import brute_force
from tests.compare import assert_same_rows

RATINGS_SCHEMA = "user_id long, movie_id long, rating double"
EXPECTED_ERRORS = [0.707107, 0.677003, 0.420813, 0.529994, 0.673464, 0.653117]


@pytest.fixture(scope="module")
def train(spark):
    rows = [(1, 10, 5), (1, 20, 3), (2, 10, 4), (2, 30, 2), (3, 20, 3.5), (3, 30, 2.5)]
    return create_small_dataframe(
        spark, [*rows, (3, 40, 4.5), (4, 10, 3.5)], RATINGS_SCHEMA
    )


@pytest.fixture(scope="module")
def held_out(spark):
    return create_small_dataframe(
        spark, [(1, 30, 3), (2, 20, 2.5), (4, 40, 4)], RATINGS_SCHEMA
    )


@pytest.fixture(scope="module")
def traits(spark):
    rows = [
        (10, "1995", "Comedy"),
        (20, "1995", "Action|Drama"),
        (30, "2001", "Comedy"),
    ]
    rows.append((40, "2001", "Drama"))
    return create_small_dataframe(
        spark, rows, "movie_id long, year string, genres string"
    )


@pytest.fixture(scope="module")
def model(train, traits):
    return fit(train, FULL, traits)


def test_effects_match_hand_computed_values(model):
    expected = {
        "movie": {10: 0.253165, 20: -0.072464, 30: -0.362319, 40: 0.169492},
        "user": {1: 0.118739, 2: -0.129108, 3: 0.033581, 4: -0.042909},
        "year": {"1995": 0.157278, "2001": -0.294303},
        "genres": {"Comedy": -0.006732, "Action|Drama": -0.022215, "Drama": 0.030312},
    }
    assert (model.mean, model.n) == (3.5, 8)
    for stage in model.stages:
        effects = dict(model.effects[stage.name].select(stage.effect).rows.collect())
        assert effects == approx(expected[stage.name], abs=1e-6)


def test_individual_and_batched_rmse_match_expected(train, held_out, traits):
    variants = build_model_variants().values()
    individual_rmses = [
        validate(fit(train, variant, traits), held_out).rmse for variant in variants
    ]
    split_df = train.selectExpr("*", "false AS drawn").union(
        held_out.selectExpr("*", "true")
    )
    batched_rmses = [
        error.rmse
        for error in compute_holdout_errors(split_df, variants, traits).values()
    ]
    assert individual_rmses == approx(EXPECTED_ERRORS, abs=1e-6)
    assert batched_rmses == approx(individual_rmses, abs=1e-12)


def test_effects_on_bin_edge_fall_in_lower_bin(train):
    effects_df = fit(train, Penalties(movie=0)).effects["movie"].rows
    assert sorted(row.bin for row in effect_histogram(effects_df).collect()) == [
        -13,
        -3,
        7,
        10,
    ]
    assert tuple(effect_summary(effects_df).first()) == approx(
        (4, 0.041667, 1.010363), abs=1e-6
    )


def test_unseen_id_predicts_null_and_unseen_feature_has_zero_effect(spark, model):
    rows = [
        (1, 10, "1800", None),
        (1, 99, "1995", "Drama"),
        (None, 10, "1995", "Drama"),
    ]
    pairs_df = create_small_dataframe(
        spark, rows, "user_id long, movie_id long, year string, genres string"
    )
    predictions = {row[:2]: row.prediction for row in model.predict(pairs_df).collect()}
    assert predictions == {
        (1, 10): approx(3.871904, abs=1e-6),
        (1, 99): None,
        (None, 10): None,
    }
    with pytest.raises(DataCheckError, match="1 of 2"):
        validate(
            model,
            create_small_dataframe(spark, [(1, 10, 3), (9, 10, 3)], RATINGS_SCHEMA),
        )


def test_loaded_model_matches_fitted_model_predictions(
    spark, model, held_out, tmp_path
):
    model.publish(Store(spark, str(tmp_path)), "model", Provenance({}, {}))
    loaded = AdditiveModel.load(Store(spark, str(tmp_path)).current("model"))
    assert loaded.stages == FULL.stages()
    assert_same_rows(loaded.predict(held_out), model.predict(held_out))


@pytest.mark.parametrize(
    "order",
    ["user genres movie", "genres year user movie", "movie year user genres", "year"],
)
def test_stages_can_be_fitted_in_any_order(odd_inputs, order):
    stages = [
        Stage(name, penalty) for name, penalty in zip(order.split(), (2, 0, 7.5, 30))
    ]
    ratings_df = odd_inputs.usable_ratings()
    features_df = odd_inputs.film_traits()
    enriched_df = ratings_df.join(features_df, "movie_id", "left")
    pdf = enriched_df.toPandas()
    [(expected, _)] = brute_force.compute_sweep_errors(
        pdf, pdf, {s.key: s.penalty for s in stages}
    )
    assert validate(fit(ratings_df, stages, features_df), enriched_df).rmse == approx(
        expected, abs=1e-12
    )


def test_invalid_stages_are_rejected(train):
    for penalty in (-0.1, float("nan")):
        with pytest.raises(ValueError, match="negative"):
            Penalties(4.9, penalty)
    with pytest.raises(ValueError, match="unknown stage"):
        Stage("director")
    with pytest.raises(ValueError, match="only once"):
        fit(train, [Stage("movie"), Stage("movie")])

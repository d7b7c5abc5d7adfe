"""Joint fitting, backfitting and penalty search match in-memory reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from reelfit.models.additive import Penalties
from reelfit.models.joint import fit_jointly
from reelfit.models.tuning import select_best_penalties, penalty_grid
from reelfit.plans.common_sql import SPLIT_CTES, build_query
from reelfit.plans.evaluation import backfit_full_model
from reelfit.plans.fitting import converge_movie_user_effects
from reelfit.plans.tuning import search_all_penalties
from reelfit.sources.store import Store
from tests import brute_force
from tests.compare import query

KEYS = ("movie_id", "user_id", "year", "genres")
DEFAULT_PENALTIES = dict(zip(KEYS, (4.9, 4.9, 0, 35)))


@pytest.fixture(scope="module")
def train_and_test(odd_dir):
    selects = ("FROM train", "FROM test")
    return [
        query(odd_dir, build_query(SPLIT_CTES, select)).to_pandas()
        for select in selects
    ]


def test_converged_effects_are_a_fixed_point(spark, odd_dir, odd_inputs, tmp_path):
    result_pdf = converge_movie_user_effects(spark, odd_dir, str(tmp_path)).toPandas()
    effects = {
        stage: pdf.set_index("key_id") for stage, pdf in result_pdf.groupby("stage")
    }
    pdf = odd_inputs.usable_ratings().toPandas()
    for entity, other in (("movie", "user"), ("user", "movie")):
        residual = (
            pdf.rating
            - pdf.rating.mean()
            - pdf[f"{other}_id"].map(effects[other].effect)
        )
        groups = residual.groupby(pdf[f"{entity}_id"])
        assert effects[entity].n.to_dict() == groups.count().to_dict()
        assert (
            np.abs(effects[entity].effect - groups.sum() / (groups.count() + 4.9)).max()
            < 1e-4
        )

    # The sample has 800 duplicates of one rating, so alternating updates would converge slowly.
    report = (
        Store(spark, str(tmp_path)).current("joint_model") / "convergence.json"
    ).read_json()
    assert report["settled"] and report["iterations"] < 20


def test_joint_fit_matches_ridge_solution(odd_inputs):
    ratings_df = odd_inputs.usable_ratings().where("user_id < 9 AND movie_id < 6")
    pdf = ratings_df.toPandas()
    keys = pdf[["movie_id", "user_id"]].astype(str)
    design = pd.get_dummies(keys, prefix=["movie", "user"], dtype=float)
    gram = design.T @ design + 2 * np.eye(design.shape[1])
    solution = np.linalg.solve(gram, design.T @ (pdf.rating - pdf.rating.mean()))
    effects = (
        fit_jointly(ratings_df, penalty=2, tolerance=1e-9)
        .model.listing("key", "long")
        .collect()
    )
    actual = {f"{row.stage}_{row.key}": row.effect for row in effects}
    assert actual == approx(dict(zip(design.columns, solution)), abs=1e-7)


def test_backfitting_matches_brute_force(spark, odd_dir, train_and_test):
    errors = sorted(backfit_full_model(spark, odd_dir).collect())
    expected = brute_force.compute_sweep_errors(
        *train_and_test, DEFAULT_PENALTIES, sweeps=10
    )
    assert [row.round_no for row in errors] == list(range(1, 11))
    np.testing.assert_allclose(
        [row[1:] for row in errors], expected, rtol=0, atol=1e-10
    )


def test_penalty_search_converges_to_local_minimum(spark, odd_dir, train_and_test):
    def compute_test_rmse(penalties: dict) -> float:
        return brute_force.compute_sweep_errors(*train_and_test, penalties)[0][1]

    [result] = search_all_penalties(spark, odd_dir).collect()
    penalties = dict(zip(KEYS, result))
    assert result.rmse == approx(compute_test_rmse(penalties), abs=1e-10)
    assert result.default_rmse == approx(
        compute_test_rmse(DEFAULT_PENALTIES), abs=1e-10
    )
    assert result.rmse <= result.default_rmse
    for key, penalty in penalties.items():
        assert 0 <= penalty <= 10_000
        for neighbor in (penalty / 2, min(2 * penalty + 1, 10_000)):
            assert compute_test_rmse({**penalties, key: neighbor}) >= result.rmse - 1e-5


def test_penalty_grid_includes_endpoints_and_ties_select_first_candidate():
    assert penalty_grid(0, 10, 0.1) == tuple(step / 10 for step in range(101))
    curve = {Penalties(0): 0.9, Penalties(1): 0.8 + 1e-12, Penalties(2): 0.8}
    assert (select_best_penalties(curve), select_best_penalties({})) == (
        Penalties(1),
        None,
    )

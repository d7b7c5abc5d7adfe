"""Sketch and bootstrap estimates stay within their error bounds of the exact values."""

import math

import numpy as np
import pytest
from pytest import approx

from reelfit.operators.bootstrap import rmse_interval
from reelfit.plans.common_sql import (
    VALID_RATINGS_CTE,
    REGULARIZED_STAGES,
    build_model_ctes,
    build_prediction_subquery,
    build_query,
)
from reelfit.plans.evaluation import bootstrap_validation_rmse
from reelfit.plans.evaluation_sql import VALIDATION_PREDICTIONS
from reelfit.plans.profiles import approx_audience_sizes, approx_effect_quantiles
from reelfit.plans.quality import approx_dominant_keys
from reelfit.runtime.session import create_small_dataframe
from tests.compare import query


@pytest.fixture(scope="module", params=["odd rows", "generated tables"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd rows" else str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def rows(data_dir):
    model_ctes = build_model_ctes("model", "rated", REGULARIZED_STAGES)
    select = f"SELECT * EXCLUDE (title) FROM {build_prediction_subquery('rated', 'model', REGULARIZED_STAGES)}"
    return query(
        data_dir, build_query(VALID_RATINGS_CTE, model_ctes, select)
    ).to_pandas()


def test_approx_audience_sizes_are_within_error_bounds(spark, data_dir, rows):
    users_by_segment = {("all", None): rows.user_id}
    for column in ("year", "genres"):
        for segment, users in rows.groupby(column, dropna=False).user_id:
            users_by_segment[column, segment if isinstance(segment, str) else None] = (
                users
            )
    actual = approx_audience_sizes(spark, data_dir).collect()
    assert len(actual) == len(users_by_segment)
    for dimension, segment, n_ratings, estimate in actual:
        users = users_by_segment.pop((dimension, segment))
        assert n_ratings == len(users)
        assert estimate == approx(users.nunique(), rel=0.05, abs=2)


def test_approx_effect_quantiles_are_within_error_bounds(spark, data_dir, rows):
    exact_values = {
        "movie_effect": np.sort(rows.groupby("movie_id").movie_id_effect.first()),
        "user_effect": np.sort(rows.groupby("user_id").user_id_effect.first()),
        "residual": np.sort(rows.rating - rows.prediction),
    }
    actual = approx_effect_quantiles(spark, data_dir).collect()
    assert len(actual) == len({row[:2] for row in actual}) == 21
    for measure, percentile, estimate in actual:
        percentile_bounds = [percentile - 0.1, percentile + 0.1]
        low, high = np.percentile(
            exact_values[measure], percentile_bounds, method="inverted_cdf"
        )
        assert low - 1e-9 <= estimate <= high + 1e-9


def test_approx_dominant_keys_are_within_error_bounds(spark, data_dir, rows):
    actual = approx_dominant_keys(spark, data_dir).collect()
    for entity in ("movie", "user"):
        counts = rows[f"{entity}_id"].value_counts()
        estimates = {
            row.key_id: row.approx_rows for row in actual if row.side == entity
        }
        assert set(counts[counts >= 0.002 * len(rows)].index) <= set(estimates)
        for key, estimate in estimates.items():
            assert counts[key] >= 0.001 * len(rows) >= abs(estimate - counts[key])


def test_bootstrap_interval_matches_normal_approximation(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions = query(data_dir, VALIDATION_PREDICTIONS).to_pandas()
    squared_errors = (predictions.rating - predictions.prediction) ** 2
    rmse = math.sqrt(squared_errors.mean())
    std_error = squared_errors.std() / (2 * rmse * math.sqrt(len(squared_errors)))
    [actual] = bootstrap_validation_rmse(spark, data_dir).collect()
    assert (actual.n, actual.rmse) == (len(squared_errors), approx(rmse, abs=1e-12))
    assert actual.ci_low == approx(rmse - 1.96 * std_error, abs=std_error)
    assert actual.ci_high == approx(rmse + 1.96 * std_error, abs=std_error)


@pytest.mark.parametrize(
    ("errors", "expected"),
    [
        ([], (0, None, None, None)),
        ([0.0] * 3, (3, 0.0, 0.0, 0.0)),
        ([-2.0], (1, 2.0, 2.0, 2.0)),
    ],
)
def test_bootstrap_handles_degenerate_inputs(spark, errors, expected):
    errors_df = create_small_dataframe(
        spark, [(error,) for error in errors], "error double"
    )
    assert tuple(rmse_interval(errors_df).first()) == expected

"""Trained models outperform their baselines on held-out data and can be persisted."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx
from reelfit.models.new_films import cross_fit
from reelfit.plans.common_sql import SPLIT_CTES, build_query
from reelfit.plans.evaluation_sql import MOVIE_USER_VALIDATION
from reelfit.plans.fitting_sql import REGULARIZED_EFFECTS

VALIDATION_ROWS_SQL = build_query(
    SPLIT_CTES, "SELECT user_id, movie_id, rating, ts FROM validation"
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def test_cross_fit_prevents_target_leakage(odd_inputs):
    def estimate_effects(movie_effect: float) -> dict:
        observed = F.when(F.col("movie_id") == 5, movie_effect).otherwise(
            F.col("movie_id") % 3 / 10
        )
        _, movies_df = cross_fit(
            odd_inputs.film_traits().withColumn("observed_effect", observed)
        )
        return dict(movies_df.select("movie_id", "estimated_effect").collect())

    low = estimate_effects(-9.0)
    high = estimate_effects(9.0)
    assert low[5] == approx(high[5], abs=1e-12)
    assert low != approx(high, abs=1e-3)

"""Tests for fitting many movie/user models at once when users span Arrow batches or tasks."""

import pytest
from pytest import approx

from reelfit.models.additive import Penalties
from reelfit.models.two_stage import backtest, evaluate_penalty_grid
from reelfit.operators.lookup import BROADCAST_CONFIG_KEY
from reelfit.runtime.session import session_settings
from tests import brute_force


@pytest.fixture(params=["100000000", "0"], ids=["broadcast", "shuffled"])
def ratings(request, spark):
    """Yield skewed ratings: user 7 has half of the rows, and 10% of movies are rated only once."""
    settings = {
        BROADCAST_CONFIG_KEY: request.param,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    with session_settings(spark, settings):
        yield spark.range(50_000).selectExpr(
            "if(id % 2 = 0, 7, pmod(xxhash64(id, 1), 5000)) AS user_id",
            "if(id % 999 = 0, -id, pmod(xxhash64(id, 2), 450)) AS movie_id",
            "0.5D + pmod(hash(id, 3), 10) / 2 AS rating",
            "pmod(hash(id, 4), 4) * 10 AS period",
        )


def expected_error(train_pdf, test_pdf, penalties: Penalties) -> tuple:
    is_known = test_pdf.user_id.isin(train_pdf.user_id) & test_pdf.movie_id.isin(
        train_pdf.movie_id
    )
    known_pdf = test_pdf[is_known]
    if known_pdf.empty:
        return len(train_pdf), 0, None
    penalty_by_key = {stage.key: stage.penalty for stage in penalties.stages()}
    [(_, rmse)] = brute_force.compute_sweep_errors(train_pdf, known_pdf, penalty_by_key)
    return len(train_pdf), len(known_pdf), approx(rmse, abs=1e-12)


def test_each_grid_point_matches_independent_fit(ratings):
    flagged_df = ratings.selectExpr("*", "period = 0 AS drawn")
    grid = [
        Penalties(),
        Penalties(0),
        Penalties(user=3),
        Penalties(0, 0),
        Penalties(40, 0.5),
    ]
    pdf = flagged_df.toPandas()
    assert evaluate_penalty_grid(flagged_df, grid) == {
        penalties: expected_error(pdf[~pdf.drawn], pdf[pdf.drawn], penalties)
        for penalties in grid
    }


def test_each_backtest_period_matches_independent_fit(ratings):
    pdf = ratings.toPandas()
    penalties = Penalties(0, 2)
    assert backtest(ratings, penalties) == {
        period: (
            len(period_pdf),
            expected_error(pdf[pdf.period < period], period_pdf, penalties),
        )
        for period, period_pdf in pdf.groupby("period")
    }

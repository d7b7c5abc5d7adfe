"""Pruned top-k recommendations match those from scoring every user-movie pair."""

import random

import numpy as np
import pytest
from pytest import approx

from reelfit.models.additive import REGULARIZED, fit
from reelfit.plans import recommendations
from reelfit.plans.recommendations_sql import GENRE_AFFINITY_RECOMMENDATIONS
from reelfit.recommend.one_user import best_for_user
from reelfit.sources.store import Store
from tests import sample_data
from tests.compare import assert_same_rows, query, tuples

USER_MOVIE_SCHEMA = "user_id long, movie_id long"


def test_unknown_user_gets_no_recommendations(odd_inputs):
    ratings_df = odd_inputs.usable_ratings()
    model = fit(ratings_df, REGULARIZED)
    assert best_for_user(model, ratings_df, user_id=123_456_789).isEmpty()
    assert best_for_user(model, ratings_df, user_id=-4, list_size=12).count() == 12


def test_every_request_is_answered_or_reported(spark, odd_dir, tmp_path):
    recs_df = recommendations.recommend_for_requests(spark, odd_dir, str(tmp_path))
    unanswered = (
        Store(spark, str(tmp_path)).read("requested_lists", "unanswered").collect()
    )
    answered_ids = {row.request_id for row in recs_df.collect()}
    handled_ids = [*answered_ids, *(row.request_id for row in unanswered)]
    assert sorted(handled_ids) == [
        row[0] for row in sample_data.tables()["recommend_requests"]
    ]
    assert {row.reason for row in unanswered} == {
        "no_user",
        "unknown_user",
        "no_films_wanted",
    }


def test_genre_affinity_recommendations_match_sql_with_many_candidate_pages(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    recs_df = recommendations.recommend_by_genre_taste(spark, data_dir)
    assert_same_rows(recs_df, query(data_dir, GENRE_AFFINITY_RECOMMENDATIONS))


@pytest.fixture(scope="module")
def vectors():
    """An effect and three latent factors per user and movie. A third of the movies are identical."""
    rng = np.random.default_rng(4)
    users, movies = (rng.integers(-512, 512, (n, 4)) / 512 for n in (200, 1500))
    movies[::3] = movies[0]
    users[0] = 0
    return users, movies

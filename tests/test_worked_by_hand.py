"""Tests that check reports on small datasets against hand-calculated values."""

import hashlib
from itertools import count
from math import hypot, sqrt
from statistics import stdev

import pytest
from pytest import approx

from reelfit.models.additive import UNREGULARIZED
from reelfit.plans import evaluation, profiles, quality, recommendations, splitting
from reelfit.plans.sets import HOLDOUT, TRAIN_TEST, Splits
from reelfit.runtime.session import create_small_dataframe
from reelfit.sources.inputs import SCHEMAS, InputTables
from reelfit.sources.store import Store
from tests import sample_data

IN_2010, IN_2021 = 1_262_304_000, 1_640_995_199
MOVIES = [
    (1, "Old (1990)", "Drama|Comedy"),
    (2, "New (2020)", "Drama"),
    (3, "No year", " Comedy |Comedy"),
    (4, "Unrated (2000)", "War"),
]
# Seven valid ratings with a mean of 3, and two invalid ones.
LOG = [
    (1, 1, 5.0, IN_2010),
    (1, 1, 5.0, IN_2010),
    (2, 1, 2.0, IN_2021),
    (1, 2, 4.0, IN_2010),
    (2, 2, 2.25, IN_2021),
    (3, 3, 1.75, None),
    (3, 9, 1.0, IN_2021),
    (3, 2, None, IN_2021),
    (2, 2, 99.0, IN_2021),
]

# The training mean is 3. The unregularized movie effects are 2, -1 and 0, leaving no residual.
TRAIN = [(1, 1, 5.0), (2, 2, 2.0), (3, 2, 2.0), (2, 3, 3.0)]
TEST = [(1, 2, 3.0), (3, 3, 4.0)]
VALIDATION = [(2, 1, 5.0), (3, 1, 4.0), (1, 3, 2.0)]
# The two test errors when movie and user effects are regularized with a penalty of 4.9.
REGULARIZED_ERRORS = (2 / 6.9 - (2 - 2 / 5.9) / 5.9, 1 + (1 - 2 / 6.9) / 5.9)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("by_hand")
    sample_data.write_table(folder / "ratings.parquet", "ratings", LOG)
    sample_data.write_table(folder / "movies.parquet", "movies", MOVIES)
    return str(folder)


def write_splits(
    spark, data_dir: str, train: list, test: list, validation: list
) -> Splits:
    def to_df(rows: list):
        return create_small_dataframe(
            spark, [(*row, 1)[:4] for row in rows], SCHEMAS["ratings"]
        )

    store = Store(spark)
    splits = Splits(stored_in=store.folder.path)
    datasets = {
        HOLDOUT: {"dev": to_df(train + test), "validation": to_df(validation)},
        TRAIN_TEST: {"train": to_df(train), "test": to_df(test)},
    }
    for name, tables in datasets.items():
        store.write_together(
            name, tables, origin=splits.origin(InputTables(spark, data_dir), name)
        )
    return splits


@pytest.fixture(scope="module")
def splits(spark, data_dir) -> Splits:
    return write_splits(spark, data_dir, TRAIN, TEST, VALIDATION)


def assert_rows(df, *expected: tuple) -> None:
    actual = list(map(tuple, df.collect()))
    assert len(actual) == len(expected)
    for row in expected:
        assert approx(row) in actual


def test_audit_ratings_counts_data_quality_issues(spark, data_dir):
    assert dict(quality.audit_ratings(spark, data_dir).collect()) == {
        "all": 9,
        "null_rating": 1,
        "null_ts": 1,
        "off_scale": 1,
        "off_step": 2,
        "repeated_row": 1,
        "repeated_pair": 2,
        "unlisted_movie": 1,
        "no_year": 1,
    }


def test_catalog_mismatches(spark, data_dir):
    mismatches_df = quality.catalog_mismatches(spark, data_dir)
    assert_rows(
        mismatches_df, (9, "unlisted", 1, None), (4, "unrated", 0, "Unrated (2000)")
    )


def test_rating_distribution_with_quartiles_at_1_875_and_2_25_and_4_5(spark, data_dir):
    assert_rows(
        splitting.rating_distribution(spark, data_dir),
        (1.0, 1, 1 / 7, 1 / 7, 1),
        (1.75, 1, 1 / 7, 2 / 7, 1),
        (2.0, 1, 1 / 7, 3 / 7, 2),
        (2.25, 1, 1 / 7, 4 / 7, 2),
        (4.0, 1, 1 / 7, 5 / 7, 3),
        (5.0, 2, 2 / 7, 1.0, 4),
    )


def test_movie_age_profile(spark, data_dir):
    assert_rows(
        profiles.movie_age_profile(spark, data_dir),
        (20, 2, 1, 5.0, 2.0),
        (31, 1, 1, 2.0, -1.0),
        (-10, 1, 1, 4.0, 1.0),
        (1, 1, 1, 2.25, -0.75),
        (None, 2, 2, 1.375, -1.625),
    )


def test_genre_label_profile(spark, data_dir):
    assert_rows(
        profiles.genre_label_profile(spark, data_dir),
        ("Drama", 5, 2, 2, 3.65, stdev([5, 5, 2, 4, 2.25])),
        ("Comedy", 4, 2, 3, 3.4375, stdev([5, 5, 2, 1.75])),
    )


def test_top_movies_by_genre(spark, data_dir):
    assert_rows(
        recommendations.top_movies_by_genre(spark, data_dir),
        ("Drama", 1, 1, "Old (1990)", 3, 3 + 3 / 7.9),
        ("Drama", 2, 2, "New (2020)", 2, 3 + 0.25 / 6.9),
        ("Comedy", 1, 1, "Old (1990)", 3, 3 + 3 / 7.9),
        ("Comedy", 2, 3, "No year", 1, 3 - 1.25 / 5.9),
    )


def test_split_balance(spark, data_dir, splits):
    assert_rows(
        splitting.split_balance(spark, data_dir, splits=splits),
        ("dev", 6, 3, 3, 19 / 6, sqrt(41 / 30)),
        ("validation", 3, 3, 2, 11 / 3, sqrt(7 / 3)),
        ("train", 4, 3, 3, 3.0, sqrt(2)),
        ("test", 2, 2, 2, 3.5, sqrt(1 / 2)),
    )


def test_genre_extremes(spark, data_dir, splits):
    assert_rows(
        profiles.genre_extremes(spark, data_dir, k=2, splits=splits),
        ("top", 1, "Drama|Comedy", 5.0, 1),
        ("top", 2, " Comedy |Comedy", 3.5, 2),
        ("bottom", 1, "Drama", 7 / 3, 3),
        ("bottom", 2, " Comedy |Comedy", 3.5, 2),
    )


def test_error_by_support(spark, data_dir, splits):
    first_error, second_error = REGULARIZED_ERRORS
    assert_rows(
        evaluation.error_by_support(spark, data_dir, splits=splits),
        ("movie", 2, 1, 1.0, abs(first_error)),
        ("movie", 1, 1, 1.0, abs(second_error)),
        ("user", 1, 2, 1.0, hypot(first_error, second_error) / sqrt(2)),
    )


def test_compare_model_steps(spark, data_dir, splits):
    first_gain, second_gain = (1 - error**2 for error in REGULARIZED_ERRORS)
    assert_rows(
        evaluation.compare_model_steps(spark, data_dir, splits=splits).where(
            "model_no <= 4"
        ),
        (2, 2, -0.5, 0.5),
        (3, 2, 0.0, 0.0),
        (4, 2, (first_gain + second_gain) / 2, abs(first_gain - second_gain) / 2),
    )


def test_prediction_calibration(spark, data_dir, splits):
    """On the dev set, movie means are 5, 7/3 and 7/2, and user effects are 1/3, -5/12 and 1/12."""
    assert_rows(
        evaluation.prediction_calibration(
            spark, data_dir, penalties=UNREGULARIZED, splits=splits
        ),
        (15, 3.75, 1, 23 / 6, 2.0, 0),
        (18, 4.5, 1, 55 / 12, 5.0, 0),
        (20, 5.0, 1, 61 / 12, 4.0, 1),
    )


def test_cross_validation(spark, data_dir):
    def make_fold_row(fold: int, user_id: int, movie_id: int, rating: float) -> tuple:
        digests = (
            hashlib.md5(f"1974:{user_id}:{movie_id}:{ts}".encode()).hexdigest()
            for ts in count()
        )
        ts = next(
            ts for ts, digest in enumerate(digests) if int(digest[:8], 16) % 5 == fold
        )
        return user_id, movie_id, rating, ts

    dev = [
        *(make_fold_row(fold, 1, 1, fold + 1.0) for fold in range(5)),
        make_fold_row(0, 2, 2, 3.0),
    ]
    stored_splits = write_splits(spark, data_dir, dev, [], [])
    errors_df = evaluation.cross_validate_models(spark, data_dir, splits=stored_splits)
    assert_rows(
        errors_df.where("model_no <= 2"),
        *[(0, 1, 4, 1, 2.5), (0, 2, 4, 1, 2.5), (1, 1, 5, 1, 1.2), (1, 2, 5, 1, 1.25)],
        *[(2, 1, 5, 1, 0.0), (2, 2, 5, 1, 0.0), (3, 1, 5, 1, 1.2), (3, 2, 5, 1, 1.25)],
        *[(4, 1, 5, 1, 2.4), (4, 2, 5, 1, 2.5)],
    )


def test_recommendation_hit_rate_and_exposure(spark, data_dir):
    """For users 1 and 2, the model recommends movies 1-5 and the popularity baseline movies 2-6."""
    train = [
        (9, 1, 5.0),
        *[(9, movie_id, 3.0) for movie_id in range(2, 8)] * 2,
        (1, 8, 1.0),
        (2, 8, 1.0),
    ]
    relevant_ratings = [(1, 1, 4.0), (1, 6, 5.0), (2, 6, 4.0), (2, 7, 4.5), (2, 7, 5.0)]
    excluded_ratings = [(2, 2, 3.5), (2, 8, 5.0), (3, 1, 5.0)]
    stored_splits = write_splits(
        spark, data_dir, train, [], relevant_ratings + excluded_ratings
    )
    assert_rows(
        recommendations.recommendation_hit_rate(spark, data_dir, splits=stored_splits),
        ("model", 2, 1, 0.5, 0.1, 0.25),
        ("most_rated", 2, 2, 1.0, 0.2, 0.5),
    )
    assert_rows(
        recommendations.recommendation_exposure(
            spark, data_dir, splits=stored_splits
        ).drop("title"),
        (1, 2, 2, 2 / 3, 1),
        *((movie_id, 2, 0, 2 / 3, 2) for movie_id in range(2, 6)),
        (8, 1, 1, 1 / 3, 2),
    )

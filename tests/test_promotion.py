"""Across runs, a candidate is promoted only if it outperforms the served model on held-out data."""

from datetime import datetime, timedelta, timezone

import pytest
from pytest import approx

from reelfit.models.additive import AdditiveModel
from reelfit.plans.promotion import promote_better_model
from reelfit.sources.origin import Provenance
from reelfit.sources.store import Store
from tests import sample_data
from tests.stops import stop_at


def write_inputs(
    data_dir, feed: dict[int, float], ratings=((1, 1, 1.0, 1),) * 4, movies=()
) -> str:
    """Write inputs in which user 1 rates movie 1. Each event ID is also its arrival minute."""
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    events = [
        (event_id, 1, 1, rating, 9, start + timedelta(minutes=event_id))
        for event_id, rating in feed.items()
    ]
    for name, rows in {
        "ratings": ratings,
        "movies": movies,
        "rating_feed": events,
    }.items():
        sample_data.write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@pytest.mark.parametrize(
    ("newest", "winner", "n_served"), [(5.0, "candidate", 8), (1.0, "current", 4)]
)
def test_candidate_is_promoted_only_if_better(
    spark, tmp_path, newest, winner, n_served
):
    """The historical mean is 1 and the candidate's is 3; with one movie and user, effects are 0."""
    received_at = datetime(2025, 1, 1, tzinfo=timezone.utc)
    events = [(event_id, 1, 1, 5.0, 9, received_at) for event_id in range(4)]
    tables = {
        "ratings": [(1, 1, 1.0, 1)] * 4,
        "movies": [],
        "rating_feed": [
            (4, 1, 1, newest, 2, received_at),
            (5, 1, 1, None, 2, received_at),
            *events * 2,
        ],
    }
    for name, rows in tables.items():
        sample_data.write_table(tmp_path / f"{name}.parquet", name, rows)
    io_dirs = str(tmp_path), str(tmp_path / "out")

    with stop_at("served_model"):
        promote_better_model(spark, *io_dirs)
    for _ in range(2):
        assert sorted(promote_better_model(spark, *io_dirs).collect()) == [
            ("candidate", 8, 1, 1, 1, abs(newest - 3), winner == "candidate"),
            ("current", 4, 1, 1, 1, abs(newest - 1), winner == "current"),
        ]
    store = Store(spark, io_dirs[1])
    served_dir = store.current("served_model")
    assert AdditiveModel.load(served_dir).n == n_served
    assert ("rating_feed" in Provenance.load(served_dir).inputs) == (
        winner == "candidate"
    )
    assert len(store.versions("served_model")) == 1 + (winner == "candidate")
    assert (
        len(store.versions("candidate_model")) == len(store.versions("full_model")) == 1
    )


def test_promoted_candidate_becomes_baseline_for_later_runs(spark, tmp_path):
    """Each model predicts its mean: 1 for the initial model; 3, 3.4 and 3.25 for the candidates."""
    output_dir = str(tmp_path / "out")
    store = Store(spark, str(tmp_path / "out"))
    feed = dict.fromkeys(range(5), 5.0)
    first_dir = write_inputs(tmp_path / "first", feed)
    with stop_at("model_trial", committed=True):
        promote_better_model(spark, first_dir, output_dir)
    assert AdditiveModel.load(store.current("served_model")).n == 4
    first_rows = sorted(promote_better_model(spark, first_dir, output_dir).collect())
    assert first_rows == [
        ("candidate", 8, 1, 1, 1, 2.0, True),
        ("current", 4, 1, 1, 1, 4.0, False),
    ]

    feed |= {5: 5.0, 6: 2.5}
    second_df = promote_better_model(
        spark, write_inputs(tmp_path / "second", feed), output_dir
    )
    assert sorted(second_df.collect()) == [
        ("candidate", 10, 1, 1, 1, approx(0.9), False),
        ("current", 8, 1, 1, 1, approx(0.5), True),
    ]
    assert (
        sorted(promote_better_model(spark, first_dir, output_dir).collect())
        == first_rows
    )
    assert len(store.versions("served_model")) == 2

    feed |= {7: 2.5, 8: 5.0}
    third_df = promote_better_model(
        spark, write_inputs(tmp_path / "third", feed), output_dir
    )
    assert sorted(third_df.select("n_fit", "serving").collect()) == [
        (8, False),
        (12, True),
    ]
    served_dir = store.current("served_model")
    assert AdditiveModel.load(served_dir).mean == approx(3.25)
    assert (served_dir / "fitted_events").read_table().count() == 8


def test_models_are_not_evaluated_on_training_events(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    feed = dict.fromkeys(range(100, 105), 5.0)
    promote_better_model(spark, write_inputs(tmp_path / "first", feed), output_dir)
    # Backfill 20 older events so the latest 10% overlaps the served model's training events.
    backfilled_dir = write_inputs(
        tmp_path / "second", feed | dict.fromkeys(range(20), 1.0)
    )
    rows = (
        promote_better_model(spark, backfilled_dir, output_dir).drop("rmse").collect()
    )
    assert sorted(rows) == [
        ("candidate", 26, 3, 3, 1, False),
        ("current", 8, 3, 3, 1, True),
    ]


def test_served_model_uses_zero_effect_for_unseen_year_and_genres(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    ratings = [(1, 1, 1.0, 1), (1, 2, 5.0, 1)]
    movies = [(1, "A (1990)", "Drama"), (2, "B (2000)", "Space")]
    promote_better_model(
        spark, write_inputs(tmp_path / "first", {0: 1.0}, ratings, movies), output_dir
    )
    corrected_dir = write_inputs(
        tmp_path / "second", {0: 1.0}, ratings, [(1, "A (1991)", "Music"), movies[1]]
    )
    current = (
        promote_better_model(spark, corrected_dir, output_dir)
        .where("model = 'current'")
        .first()
    )
    assert current.rmse == approx(3 - 2 / 5.9 - 1)

"""Streams fed in several batches, and stopped on the way, end where a batch query would."""

import shutil

import pytest

from reelfit.plans.fitting import fit_regularized_model, refit_with_new_ratings
from reelfit.plans.fitting_sql import EFFECT_CHANGES
from reelfit.runtime.files import Location
from reelfit.runtime.session import session_settings
from reelfit.sources import incremental
from reelfit.sources.incremental import COMPACTION_THRESHOLD, AppendTable
from reelfit.sources.store import Store
from reelfit.streaming import results_sql
from reelfit.streaming.monitoring import (
    stream_daily_rmse,
    stream_score_feed,
    stream_weekly_genre_profile,
)
from reelfit.streaming.runner import Pace
from reelfit.streaming.serving import ListRefresher, stream_refresh_recommendations
from reelfit.streaming.tables import (
    stream_ingest_lines,
    stream_latest_ratings,
    stream_movie_effects,
)
from tests import sample_data
from tests.compare import assert_same_rows, query
from tests.stops import stop_at

ONE_FILE_PER_BATCH = Pace(batch_bytes=1)

# Each stream, its final rows, and where it is stopped: a dataset, and whether that was committed.
STREAMS = {
    stream_ingest_lines: (results_sql.INGESTED_LINES, "streamed_ratings", True),
    stream_latest_ratings: (
        results_sql.LATEST_RATINGS,
        "latest_ratings/changes",
        False,
    ),
    stream_movie_effects: (
        results_sql.LIVE_MOVIE_EFFECTS,
        "live_movie_totals/changes",
        True,
    ),
    stream_score_feed: (results_sql.SCORED_EVENTS, "scored_events", False),
    stream_daily_rmse: (results_sql.DAILY_ERRORS, "daily_errors/changes", True),
    stream_weekly_genre_profile: (
        results_sql.WEEKLY_GENRE_MEANS,
        "weekly_genres/changes",
        False,
    ),
    stream_refresh_recommendations: (
        results_sql.REFRESHED_LISTS,
        "live_history/changes",
        True,
    ),
}


@pytest.fixture
def landing(odd_dir, tmp_path):
    """An input folder with the fixed tables, in which nothing has arrived yet."""
    folder = tmp_path / "in"
    for name in ("rating_feed", "rating_lines"):
        (folder / f"{name}.parquet").mkdir(parents=True)
    for name in ("ratings", "movies"):
        shutil.copy(f"{odd_dir}/{name}.parquet", folder)
    return folder


def write_landing_files(landing, *thirds: int) -> None:
    for name in ("rating_feed", "rating_lines"):
        for third in thirds:
            rows = sample_data.tables()[name][third::3]
            sample_data.write_table(
                landing / f"{name}.parquet" / f"{third}.parquet", name, rows
            )


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_a_stream_resumes_without_losing_or_doubling(spark, landing, tmp_path, stream):
    sql, dataset, committed = STREAMS[stream]

    def run():
        return stream(spark, str(landing), str(tmp_path / "out"), ONE_FILE_PER_BATCH)

    write_landing_files(landing, 0)
    assert_same_rows(run(), query(landing, sql))
    write_landing_files(landing, 1, 2)
    with stop_at(dataset, committed):
        run()
    assert_same_rows(run(), query(landing, sql))
    assert_same_rows(run(), query(landing, sql))


def test_a_stream_starts_empty_and_keeps_its_first_model(spark, landing, tmp_path):
    folders = str(landing), str(tmp_path / "out")
    assert stream_daily_rmse(spark, *folders).isEmpty()
    fit_regularized_model(spark, *folders, penalty=500)
    write_landing_files(landing, 0)
    days = stream_daily_rmse(spark, *folders)
    assert_same_rows(days, query(landing, results_sql.DAILY_ERRORS))


def test_other_models_in_the_output_folder_change_no_result(spark, odd_dir, tmp_path):
    folders = odd_dir, str(tmp_path)
    fit_regularized_model(spark, *folders, penalty=50)
    assert_same_rows(
        refit_with_new_ratings(spark, *folders), query(odd_dir, EFFECT_CHANGES)
    )
    for stream in (stream_daily_rmse, stream_refresh_recommendations):
        assert_same_rows(stream(spark, *folders), query(odd_dir, STREAMS[stream][0]))


def test_a_batch_reads_no_more_as_the_stream_gets_older(
    spark, landing, tmp_path, monkeypatch
):
    files_by_batch = []
    commit = ListRefresher.commit
    write_table = Location.write_table

    def recording(refresher, events, number):
        files = set()

        def write(location, rows, **options):
            files.update(name for name in rows.inputFiles() if str(tmp_path) in name)
            return write_table(location, rows, **options)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Location, "write_table", write)
            commit(refresher, events, number)
        files_by_batch.append(files)

    (landing / "rating_lines.parquet").rmdir()
    monkeypatch.setattr(ListRefresher, "commit", recording)
    monkeypatch.setattr(incremental, "ROWS_PER_BUCKET", 10)
    events = [row for row in sample_data.tables()["rating_feed"] if row[3]]
    for numbers in (range(12), range(12, 30)):
        for number in numbers:
            path = landing / "rating_feed.parquet" / f"{number}.parquet"
            sample_data.write_table(path, "rating_feed", [events[number], events[0]])
        with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            lists = stream_refresh_recommendations(
                spark, str(landing), str(tmp_path / "out"), ONE_FILE_PER_BATCH
            )

    assert_same_rows(lists, query(landing, results_sql.REFRESHED_LISTS))
    assert len(files_by_batch) == 30
    for number, files in enumerate(files_by_batch, start=1):
        assert not any(str(landing) in name for name in files)
        if number % COMPACTION_THRESHOLD:
            folders = {name.rpartition("/")[0] for name in files}
            assert sum("/snapshots/" in folder for folder in folders) <= 2
            assert (
                sum("/changes/" in folder for folder in folders)
                < 2 * COMPACTION_THRESHOLD
            )


def test_plain_text_files_are_picked_up_as_they_arrive(spark, odd_dir, tmp_path):
    shutil.copy(f"{odd_dir}/movies.parquet", tmp_path)
    (tmp_path / "rating_lines").mkdir()
    output = str(tmp_path / "out")
    for day in (1, 2):
        text = f"{day}::1::4::1\nbad\n{day}::2::4::2"
        (tmp_path / "rating_lines" / f"{day}.dat").write_text(text)
        loaded = stream_ingest_lines(spark, str(tmp_path), output)

    quarantine = AppendTable(Store(spark, output), "streamed_ratings_quarantine").read()
    lines = (
        loaded.unionByName(quarantine, allowMissingColumns=True)
        .orderBy("line_id")
        .collect()
    )
    assert len({line.line_id for line in lines}) == 6
    assert [(line.file_name, line.movie_id or line.reason) for line in lines] == [
        (f"{day}.dat", outcome) for day in (1, 2) for outcome in (1, "field_count", 2)
    ]

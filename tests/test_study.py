"""Tests for jobs that read zip archives, checked against SQL over independently extracted lines."""

import io
import re
import shutil
import zipfile

import pyarrow as pa
import pytest
from pytest import approx

from reelfit.models.additive import AdditiveModel
from reelfit.operators.sampling import SampleSpec
from reelfit.plans import evaluation, sets, study_sql, tuning
from reelfit.plans.deployment import tune_archive_delivery
from reelfit.plans.deployment_sql import DELIVERY_TUNING_POINTS
from reelfit.plans.ingest import scan_archive_lines
from reelfit.plans.sets import ARCHIVES_SOURCE, Splits
from reelfit.plans.study import archives_to_holdout, rating_study
from reelfit.sources.store import Store
from tests import sample_data
from tests.compare import assert_same_rows, connect
from tests.stops import stop_at

REQUIRED_MEMBER_PATTERN = re.compile(r"(.*/)?(ratings|movies)\.dat")
STAGES = (
    "holdout",
    "train_test",
    "test_errors",
    "profiles",
    "user_recommendations",
    "final_model",
    "results",
)


@pytest.fixture(scope="module")
def expected(odd_dir):
    lines = []
    for archive_id, _, content in sample_data.tables()["rating_archives"]:
        if not zipfile.is_zipfile(io.BytesIO(content)):
            continue
        archive = zipfile.ZipFile(io.BytesIO(content))
        for member in filter(REQUIRED_MEMBER_PATTERN.fullmatch, archive.namelist()):
            for line_no, line in enumerate(archive.read(member).splitlines(), start=1):
                lines.append((archive_id, member, line_no, line.decode()))
    connection = connect(odd_dir)
    columns = ["archive_id", "member", "line_no", "line"]
    connection.register(
        "archive_lines", pa.table(list(map(list, zip(*lines))), columns)
    )
    return lambda sql: pa.table(connection.sql(sql))


@pytest.fixture(scope="module")
def points(expected) -> pa.Table:
    return expected(DELIVERY_TUNING_POINTS)


def write_input_archive(input_dir, step: int) -> str:
    """Write one archive and return ``input_dir``. ``step`` varies its ratings but not its size."""
    lines = (f"{n % 7}::{n % 11}::{1 + n * n // step % 5}::{n}" for n in range(300))
    members = ("ratings.dat", "\n".join(lines)), ("movies.dat", "1::T (1990)::G")
    (input_dir / ARCHIVES_SOURCE).mkdir(parents=True, exist_ok=True)
    content = sample_data.build_zip(*members, method=zipfile.ZIP_STORED)
    (input_dir / ARCHIVES_SOURCE / "club.zip").write_bytes(content)
    return str(input_dir)


def test_scan_archive_lines_matches_reference(spark, odd_dir, expected):
    assert_same_rows(scan_archive_lines(spark, odd_dir), expected("FROM archive_lines"))


def test_archives_to_holdout_matches_reference(spark, odd_dir, expected):
    assert_same_rows(
        archives_to_holdout(spark, odd_dir), expected(study_sql.ARCHIVE_HOLDOUT)
    )


def test_resumed_study_skips_completed_stages(
    spark, odd_dir, expected, points, tmp_path
):
    output_dir = str(tmp_path)
    with stop_at("profiles"):
        rating_study(spark, odd_dir, output_dir)
    store = Store(spark, f"{output_dir}/study")
    assert store.has("train_test") and not store.has("results")

    assert_same_rows(
        rating_study(spark, odd_dir, output_dir), expected(study_sql.STUDY_ERRORS)
    )
    assert [len(store.versions(stage)) for stage in STAGES] == [1] * len(STAGES)

    dev_df = store.read("holdout", "dev")
    train_df = store.read("train_test", "train")
    histogram = store.read("profiles", "movie_effect_histogram").collect()
    assert (
        sum(row.n_movies for row in histogram)
        == train_df.select("movie_id").distinct().count()
    )
    assert (
        sum(row.n_genre for row in store.read("profiles", "genres").collect())
        == dev_df.count()
    )
    recs_df = store.read("user_recommendations")
    assert (
        recs_df.count() == 5 and recs_df.join(dev_df, ["user_id", "movie_id"]).isEmpty()
    )

    with pytest.raises(ValueError, match="another study"):
        rating_study(spark, odd_dir, output_dir, test_draw=SampleSpec(0.2, seed=5))

    assert_same_rows(tune_archive_delivery(spark, odd_dir, output_dir), points)
    assert not Store(spark, output_dir).has("holdout") and not Store(
        spark, output_dir
    ).has("train_test")


def test_study_rejects_different_input_of_same_size(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    with stop_at("study_settings", committed=True):
        rating_study(spark, write_input_archive(tmp_path / "a", step=3), output_dir)
    for folder in ("b", "a"):
        with pytest.raises(ValueError, match="another study"):
            rating_study(
                spark, write_input_archive(tmp_path / folder, step=4), output_dir
            )


def test_tuning_resumes_from_stored_splits_without_archives(
    spark, odd_dir, points, tmp_path
):
    shutil.copytree(odd_dir, tmp_path / "in")
    io_dirs = str(tmp_path / "in"), str(tmp_path / "out")
    archives_to_holdout(spark, *io_dirs)
    (tmp_path / "in" / "rating_archives.parquet").unlink()
    with stop_at("delivery_model"):
        tune_archive_delivery(spark, *io_dirs)
    for _ in range(2):
        assert_same_rows(tune_archive_delivery(spark, *io_dirs), points)
    store = Store(spark, io_dirs[1])
    datasets = ("holdout", "train_test", "delivery_curves", "delivery_model")
    assert {len(store.versions(name)) for name in datasets} == {1}

    best = {row["stage"]: row for row in points.to_pylist() if row["chosen"]}
    shared_penalty = best["genre"]["shared_penalty"]
    genre_penalty = best["genre"]["genre_penalty"]
    expected_report = approx(
        (
            shared_penalty,
            genre_penalty,
            best["genre"]["rmse"],
            best["validation"]["rmse"],
        )
    )
    model_dir = store.current("delivery_model")
    assert [stage.penalty for stage in AdditiveModel.load(model_dir).stages] == [
        shared_penalty,
        shared_penalty,
        0,
        genre_penalty,
    ]
    assert tuple((model_dir / "tuning.json").read_json().values()) == expected_report

    stored_splits = Splits(stored_in=io_dirs[1], source=ARCHIVES_SOURCE)
    assert (
        tuple(tuning.tune_and_validate(spark, *io_dirs, stored_splits).first())
        == expected_report
    )
    curve_df = tuning.sweep_shared_penalty(spark, io_dirs[0], splits=stored_splits)
    stored_curve_df = store.read("delivery_curves", "shared")[
        "grid_id", "shared_penalty", "rmse", "chosen"
    ]
    assert_same_rows(curve_df, stored_curve_df.toDF(*curve_df.columns))


def test_evaluation_jobs_split_archives_or_raise_if_unsupported(
    spark, odd_dir, expected
):
    leaderboard_df = evaluation.model_leaderboard(
        spark, odd_dir, splits=Splits(source=ARCHIVES_SOURCE)
    )
    rmse_sql = f"SELECT model_no, rmse FROM ({study_sql.STUDY_ERRORS}) WHERE evaluated_on = 'test'"
    assert_same_rows(leaderboard_df.drop("method"), expected(rmse_sql))
    with pytest.raises(ValueError, match="cannot use rating_archives"):
        evaluation.validate_full_model(
            spark, odd_dir, splits=Splits(source=ARCHIVES_SOURCE)
        )


def test_tuning_recomputes_stages_when_input_or_settings_change(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path / "out"))

    def run_tuning(**settings) -> tuple[list, list[int]]:
        settings = {"shared_grid": [9, 1, 1], "genre_grid": [5], **settings}
        result_df = tune_archive_delivery(
            spark, str(tmp_path), store.folder.path, **settings
        )
        datasets = ("holdout", "train_test", "delivery_curves", "delivery_model")
        return sorted(result_df.collect()), [
            len(store.versions(name)) for name in datasets
        ]

    write_input_archive(tmp_path, step=3)
    first_rows, _ = run_tuning()
    assert [(row.stage, row.grid_id) for row in first_rows if row.chosen] in (
        [("genre", 0), ("shared", best_grid_id), ("validation", 0)]
        for best_grid_id in (0, 1)
    )
    write_input_archive(tmp_path, step=4)
    second_rows, version_counts = run_tuning()
    assert len(second_rows) == 5 and second_rows[-1].rmse != approx(first_rows[-1].rmse)
    assert version_counts == [2, 2, 2, 2]
    monkeypatch.delattr(sets, "unpack")
    assert run_tuning(genre_grid=[6])[1] == [2, 2, 3, 3]
    assert run_tuning(test_draw=SampleSpec(0.2, seed=5))[1] == [2, 3, 4, 4]


def test_tuning_with_empty_test_set_produces_no_rows_or_model(spark, tmp_path):
    rows = [
        (1, "a.zip", sample_data.build_zip(("ratings.dat", "1::1::4::1"))),
        (2, "b.zip", None),
    ]
    sample_data.write_table(tmp_path / "rating_archives.parquet", ARCHIVES_SOURCE, rows)
    assert tune_archive_delivery(spark, str(tmp_path), str(tmp_path / "out")).isEmpty()
    assert not Store(spark, str(tmp_path / "out")).has("delivery_model")

"""Jobs return the same rows from persisted splits and models, and reject mismatched ones."""

import shutil

import pytest
from pytest import approx

from reelfit.models.additive import AdditiveModel
from reelfit.models.validation import validate
from reelfit.operators.sampling import SampleSpec
from reelfit.plans import evaluation, recommendations, tuning
from reelfit.plans.deployment import tune_store_and_serve
from reelfit.plans.deployment_sql import TUNED_RECOMMENDATIONS
from reelfit.plans.evaluation_sql import LEADERBOARD
from reelfit.plans.recommendations_sql import (
    ALL_RECOMMENDATIONS,
    CLIENT_RECOMMENDATIONS,
)
from reelfit.plans.sets import Splits
from reelfit.plans.tuning_sql import (
    GENRE_PENALTY_CURVE,
    SHARED_PENALTY_CURVE,
    TUNED_VALIDATION,
)
from reelfit.sources.inputs import InputTables
from reelfit.sources.store import Store
from tests import sample_data
from tests.compare import assert_same_rows, query


@pytest.fixture(scope="module")
def folders(spark, odd_dir, tmp_path_factory) -> tuple[str, str]:
    """Input and output directories after the split stage, with ratings deleted to prevent reads."""
    root = tmp_path_factory.mktemp("deployment")
    shutil.copytree(odd_dir, root / "in")
    io_dirs = str(root / "in"), str(root / "out")
    assert tune_store_and_serve(spark, *io_dirs, stages="split").isEmpty()
    (root / "in" / "ratings.parquet").unlink()
    return io_dirs


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (evaluation.model_leaderboard, LEADERBOARD),
        (tuning.sweep_shared_penalty, SHARED_PENALTY_CURVE),
        (tuning.sweep_genre_penalty, GENRE_PENALTY_CURVE),
        (recommendations.recommend_for_user, CLIENT_RECOMMENDATIONS),
    ],
    ids=["leaderboard", "shared", "genre", "client"],
)
def test_persisted_splits_give_same_rows_without_source_ratings(
    spark, odd_dir, folders, job, sql
):
    result_df = job(spark, folders[0], splits=Splits(stored_in=folders[1]))
    assert_same_rows(result_df, query(odd_dir, sql))


def test_rejects_splits_from_different_input_or_sample_spec(spark, odd_dir, folders):
    for data_dir, spec in (
        (odd_dir, Splits.test_draw),
        (folders[0], SampleSpec(0.2, seed=5)),
    ):
        splits = Splits(test_draw=spec, stored_in=folders[1])
        with pytest.raises(FileNotFoundError, match="train_test"):
            evaluation.model_leaderboard(spark, data_dir, splits=splits)


def test_provenance_changes_when_input_is_modified_in_place(spark, tmp_path):
    inputs = InputTables(spark, str(tmp_path))
    store = Store(spark, str(tmp_path / "out"))
    (tmp_path / "ratings.parquet").mkdir()
    sample_data.write_table(
        tmp_path / "ratings.parquet" / "a.parquet", "ratings", [(1, 1, 3.0, 1)]
    )
    store.write_together("sets", {}, origin=inputs.origin("ratings", seed=1))
    assert store.find("sets", inputs.origin("ratings", seed=1))
    sample_data.write_table(
        tmp_path / "ratings.parquet" / "a.parquet", "ratings", [(1, 1, 4.0, 1)]
    )
    assert not store.find("sets", inputs.origin("ratings", seed=1))


def test_tune_and_serve_stages_run_separately_using_persisted_outputs(
    spark, odd_dir, folders
):
    store = Store(spark, folders[1])
    with pytest.raises(FileNotFoundError, match="no model tuned"):
        tune_store_and_serve(spark, *folders, stages="serve")
    tune_store_and_serve(spark, *folders, stages="tune")
    [expected] = query(odd_dir, TUNED_VALIDATION).to_pylist()
    assert (store.current("tuned_model") / "tuning.json").read_json() == approx(
        expected
    )
    penalties = [
        stage.penalty
        for stage in AdditiveModel.load(store.current("tuned_model")).stages
    ]
    assert penalties == [
        *[expected["shared_penalty"]] * 2,
        0,
        expected["genre_penalty"],
    ]
    assert_same_rows(
        store.read("penalty_curves", "shared"), query(odd_dir, SHARED_PENALTY_CURVE)
    )
    best = store.read("penalty_curves", "genre").where("is_best").first()
    assert (best.penalty, best.rmse) == (
        expected["genre_penalty"],
        approx(expected["test_rmse"]),
    )

    recs_df = tune_store_and_serve(spark, *folders)
    assert_same_rows(recs_df, query(odd_dir, TUNED_RECOMMENDATIONS))
    assert {
        len(store.versions(name)) for name in ("holdout", "train_test", "tuned_model")
    } == {1}
    user_id = recs_df.where("rank = 5").first().user_id
    single_user_df = tune_store_and_serve(
        spark, *folders, stages="serve", user_id=user_id
    )
    expected_df = (
        recs_df.where(f"user_id = {user_id} AND rank <= 5")
        .drop("request_id")
        .distinct()
    )
    assert_same_rows(single_user_df.drop("request_id"), expected_df)


def test_persisted_model_reproduces_reported_validation_metrics(spark, folders):
    splits = Splits(stored_in=folders[1])
    report = evaluation.validate_full_model(spark, *folders, splits=splits).first()
    model = AdditiveModel.load(Store(spark, folders[1]).current("validated_model"))
    metrics = validate(model, splits.holdout(InputTables(spark, folders[0])).validation)
    assert metrics == (report.n_dev, report.n_validation, approx(report.rmse))


def test_rerun_overwrites_all_recommendations(spark, odd_dir, folders):
    splits = Splits(stored_in=folders[1])
    for list_size in (7, 5):
        recommendations.recommend_for_all(
            spark, *folders, list_size=list_size, splits=splits
        )
    assert_same_rows(
        Store(spark, folders[1]).read("recommendations"),
        query(odd_dir, ALL_RECOMMENDATIONS),
    )

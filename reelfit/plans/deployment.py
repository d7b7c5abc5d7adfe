"""Jobs that tune and validate a model on persisted data splits and prepare it for serving."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.models.additive import YEAR_PENALTY, AdditiveModel, Penalties, fit
from reelfit.models.tuning import GENRE_GRID, SHARED_GRID, tune_in_turn
from reelfit.models.validation import validate
from reelfit.operators.sampling import SampleSpec
from reelfit.operators.splits import TEST_SAMPLE, VALIDATION_SAMPLE
from reelfit.plans import splitting, tuning
from reelfit.plans.sets import (
    ARCHIVES_SOURCE,
    HOLDOUT,
    TRAIN_TEST,
    ArchiveSplits,
    Splits,
)
from reelfit.recommend.requests import Requests
from reelfit.runtime.files import Location
from reelfit.runtime.scratch import scratch_scope
from reelfit.runtime.session import create_small_dataframe
from reelfit.sources.inputs import SCHEMAS, InputTables
from reelfit.sources.origin import Provenance
from reelfit.sources.store import Store

STAGES = ("split", "tune", "serve")
DELIVERY_CURVES = "delivery_curves"
DELIVERY_MODEL = "delivery_model"

_RECOMMENDATIONS_SCHEMA = """request_id long, user_id long, rank long, movie_id long, title string,
    prediction double, shared_penalty double, genre_penalty double"""
_GRID_POINTS_SCHEMA = """stage string, grid_id long, shared_penalty double, genre_penalty double,
    n_fit long, n_eval long, rmse double, chosen boolean"""


@scratch_scope()
def tune_store_and_serve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validation_draw: SampleSpec = VALIDATION_SAMPLE,
    test_draw: SampleSpec = TEST_SAMPLE,
    stages: str | Sequence[str] = STAGES,
    user_id: int | None = None,
) -> DataFrame:
    """Persist the data splits, tune and save a model, and serve recommendations from it.

    Each of the ``stages`` can run independently, using the outputs of earlier stages in
    ``output_dir``. Only ``split`` reads the ratings log, and only ``serve`` returns rows. Splits
    and models are reused if and only if their inputs and sample specs match this run's. If
    ``user_id`` is given, that user is served instead of the requests table.
    """
    stages = {stages} if isinstance(stages, str) else set(stages)
    if not stages <= set(STAGES):
        raise ValueError(f"stages must be among {STAGES}, got {sorted(stages)}")
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    splits = Splits(validation_draw, test_draw, stored_in=store.folder.path)
    io_dirs = (data_dir, store.folder.path)

    if "split" in stages and not store.find(HOLDOUT, splits.origin(inputs, HOLDOUT)):
        splitting.holdout_split(spark, *io_dirs, validation_draw)
    if "split" in stages and not store.find(
        TRAIN_TEST, splits.origin(inputs, TRAIN_TEST)
    ):
        splitting.train_test_split(spark, *io_dirs, splits)
    if "tune" in stages and not _find_tuned_model(inputs, store, splits):
        tuning.tune_and_validate(spark, *io_dirs, splits)
    if "serve" not in stages:
        return create_small_dataframe(spark, [], _RECOMMENDATIONS_SCHEMA)

    if user_id is None:
        dataset_name = "tuned_lists"
        requests_df = inputs.table("recommend_requests")
    else:
        dataset_name = "tuned_user_list"
        requests_df = create_small_dataframe(
            spark, [(0, user_id, None)], SCHEMAS["recommend_requests"]
        )
    return store.write_together(
        dataset_name, _serve_requests(requests_df, inputs, store, splits)
    )["lists"]


@scratch_scope()
def tune_archive_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validation_draw: SampleSpec = VALIDATION_SAMPLE,
    test_draw: SampleSpec = TEST_SAMPLE,
    shared_grid: Sequence[float] = SHARED_GRID,
    genre_grid: Sequence[float] = GENRE_GRID,
) -> DataFrame:
    """Run a grid search on a delivery of zip archives, then refit, validate and save the best model.

    Returns the test error for each point of the ``shared`` grid and then the ``genre`` grid, with
    the best point of each flagged as ``chosen``, plus the refitted model's ``validation`` error.
    If the test or validation split is empty, returns an empty DataFrame and saves no model.

    Splits, tuning curves and the model in ``output_dir`` are reused when they match this delivery
    and these settings, including splits written by ``archives_to_holdout`` and ``rating_study``.
    The archives are therefore parsed only once, and an interrupted run resumes where it stopped.
    """
    if not shared_grid or not genre_grid:
        raise ValueError("each grid needs at least one penalty")
    store = Store(spark, output_dir)
    splits = Splits(validation_draw, test_draw, store.folder.path, ARCHIVES_SOURCE)
    datasets = ArchiveSplits(InputTables(spark, data_dir), splits).completed()
    if datasets.test.isEmpty() or datasets.validation.isEmpty():
        return create_small_dataframe(spark, [], _GRID_POINTS_SCHEMA)

    origin = datasets.origin(
        TRAIN_TEST, shared_grid=list(shared_grid), genre_grid=list(genre_grid)
    )
    if not store.find(DELIVERY_CURVES, origin):
        tables = {}
        for stage, sweep in tune_in_turn(
            datasets.flagged_dev, shared_grid, genre_grid
        ).items():
            rows = [
                (
                    stage,
                    grid_id,
                    penalties.movie,
                    penalties.genres,
                    *metrics,
                    grid_id == sweep.best_id,
                )
                for grid_id, (penalties, metrics) in enumerate(
                    zip(sweep.settings, sweep.errors)
                )
            ]
            tables[stage] = create_small_dataframe(spark, rows, _GRID_POINTS_SCHEMA)
        store.write_together(DELIVERY_CURVES, tables, origin=origin)
    curves_dir = store.require(DELIVERY_CURVES, origin)
    shared_df, genre_df = (
        (curves_dir / stage).read_table() for stage in ("shared", "genre")
    )
    model_dir = store.find(DELIVERY_MODEL, origin) or _refit_best(
        datasets, genre_df, store, origin
    )
    return shared_df.union(genre_df).union((model_dir / "validation").read_table())


def _refit_best(
    datasets: ArchiveSplits, curve_df: DataFrame, store: Store, origin: Provenance
) -> Location:
    """Refit the best model on the dev split and publish it with its penalties and error metrics."""
    best_row = curve_df.where("chosen").first()
    shared_penalty = best_row.shared_penalty
    genre_penalty = best_row.genre_penalty
    model = fit(
        datasets.dev,
        Penalties(shared_penalty, shared_penalty, YEAR_PENALTY, genre_penalty),
    )
    metrics = validate(model, datasets.validation)
    row = ("validation", 0, shared_penalty, genre_penalty, *metrics, True)
    with store.new_version(DELIVERY_MODEL) as model_dir:
        tuning.save_tuned_model(model, model_dir, origin, best_row.rmse, metrics.rmse)
        (model_dir / "validation").write_table(
            create_small_dataframe(store.spark, [row], _GRID_POINTS_SCHEMA)
        )
    return model_dir


def _find_tuned_model(
    inputs: InputTables, store: Store, splits: Splits
) -> Location | None:
    return store.find(tuning.TUNED_MODEL, tuning.tuning_origin(inputs, splits))


def _serve_requests(
    requests_df: DataFrame, inputs: InputTables, store: Store, splits: Splits
) -> dict[str, DataFrame]:
    """Serve recommendations, marking all requests unanswered if tuning or validation had no data."""
    datasets = splits.experiment(inputs)
    model_dir = _find_tuned_model(inputs, store, splits)
    if model_dir is None and not datasets.test.isEmpty():
        raise FileNotFoundError(
            f"{store.folder} has no model tuned on these inputs and draws"
        )
    report = (model_dir / tuning.TUNING_REPORT).read_json() if model_dir else {}
    if report.get("validation_rmse") is None:
        return {
            "lists": create_small_dataframe(inputs.spark, [], _RECOMMENDATIONS_SCHEMA),
            "unanswered": requests_df.withColumn("reason", F.lit("no_validated_model")),
        }
    tables = Requests(requests_df).answer(
        AdditiveModel.load(model_dir), datasets.dev, inputs.titles()
    )
    penalty_columns = {
        name: F.lit(float(report[name])) for name in ("shared_penalty", "genre_penalty")
    }
    return {**tables, "lists": tables["lists"].withColumns(penalty_columns)}

"""Jobs that tune regularization penalties on the test set, never on the validation set.

Each job reads either the ratings table or a batch of archives, depending on ``splits.source``.
"""

from collections.abc import Sequence
from dataclasses import astuple, replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from reelfit.models.additive import FULL, REGULARIZED, AdditiveModel, Penalties, fit
from reelfit.models.tuning import (
    GENRE_GRID,
    SHARED_GRID,
    YEAR_GRID,
    GridSearchResult,
    select_best_penalties,
    compute_error_curve,
    build_genre_candidates,
    search_penalties,
    build_shared_candidates,
    run_grid_search,
    tune_in_turn,
)
from reelfit.models.validation import validate
from reelfit.plans.sets import RATINGS_SOURCE, STANDARD_SPLITS, TRAIN_TEST, Splits
from reelfit.runtime.files import Location
from reelfit.runtime.scratch import scratch_scope
from reelfit.runtime.session import create_small_dataframe
from reelfit.sources.inputs import InputTables
from reelfit.sources.origin import Provenance
from reelfit.sources.store import Store

TUNED_MODEL = "tuned_model"
TUNING_REPORT = "tuning.json"


@scratch_scope()
def sweep_shared_penalty(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[float] = SHARED_GRID,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Compute the movie and user model's test RMSE for each shared penalty in ``grid``."""
    split_data = splits.of_any_source(InputTables(spark, data_dir))
    return _curve_table(
        spark,
        run_grid_search(split_data.flagged_dev, build_shared_candidates(grid)),
        "movie",
    )


@scratch_scope()
def sweep_year_penalty(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[float] = YEAR_GRID,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Compute the test RMSE for each release-year penalty in ``grid``."""
    inputs = InputTables(spark, data_dir)
    split_data = splits.of_any_source(inputs)
    candidates = [replace(REGULARIZED, year=penalty) for penalty in grid]
    result = run_grid_search(
        split_data.flagged_dev, candidates, splits.film_traits(inputs)
    )
    return _curve_table(spark, result, "year")


@scratch_scope()
def sweep_genre_penalty(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[float] = GENRE_GRID,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Compute the full model's test RMSE for each genre penalty in ``grid``."""
    inputs = InputTables(spark, data_dir)
    split_data = splits.of_any_source(inputs)
    result = run_grid_search(
        split_data.flagged_dev,
        build_genre_candidates(REGULARIZED, grid),
        splits.film_traits(inputs),
    )
    return _curve_table(spark, result, "genres")


@scratch_scope()
def sweep_separate_penalties(
    spark: SparkSession,
    data_dir: str,
    highest: int = 10,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Grid search all pairs of integer movie and user penalties from 0 through ``highest``."""
    split_data = splits.of_any_source(InputTables(spark, data_dir))
    candidates = [Penalties(*pair) for pair in product(range(highest + 1), repeat=2)]
    curve = compute_error_curve(split_data.flagged_dev, candidates)
    best = select_best_penalties(curve)
    rows = [
        (penalties.movie, penalties.user, rmse, penalties == best)
        for penalties, rmse in curve.items()
    ]
    schema = "movie_penalty long, user_penalty long, rmse double, is_best boolean"
    return create_small_dataframe(spark, rows, schema)


@scratch_scope()
def search_all_penalties(
    spark: SparkSession, data_dir: str, splits: Splits = STANDARD_SPLITS
) -> DataFrame:
    """Tune all four penalties jointly by local search, until improvements become negligible."""
    inputs = InputTables(spark, data_dir)
    split_data = splits.of_any_source(inputs)
    best, errors = search_penalties(
        split_data.flagged_dev, splits.film_traits(inputs), start=FULL
    )
    rows = [(*astuple(best), errors[best], errors[FULL])] if errors else []
    schema = (
        "movie_penalty double, user_penalty double, year_penalty double, genre_penalty double, "
        "rmse double, default_rmse double"
    )
    return create_small_dataframe(spark, rows, schema)


@scratch_scope()
def tune_and_validate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Tune the shared penalty, then the genre penalty, refit on dev and report validation RMSE.

    Persists both error curves and the refitted model with its metrics and provenance.
    """
    schema = "shared_penalty double, genre_penalty double, test_rmse double, validation_rmse double"
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    provenance = tuning_origin(inputs, splits)
    split_data = splits.of_any_source(inputs)
    movie_features = splits.film_traits(inputs)
    sweeps = tune_in_turn(split_data.flagged_dev, film_traits=movie_features)
    if not sweeps:
        return create_small_dataframe(spark, [], schema)
    genre_sweep = sweeps["genre"]
    curves = {
        "shared": _curve_table(spark, sweeps["shared"], "movie"),
        "genre": _curve_table(spark, genre_sweep, "genres"),
    }
    store.write_together("penalty_curves", curves, origin=provenance)

    model = fit(split_data.dev, genre_sweep.best, movie_features)
    metrics = validate(model, split_data.validation)
    with store.new_version(TUNED_MODEL) as model_dir:
        report = save_tuned_model(
            model,
            model_dir,
            provenance,
            genre_sweep.errors[genre_sweep.best_id].rmse,
            metrics.rmse,
        )
    return create_small_dataframe(
        spark, [report.values()] if metrics.n_eval else [], schema
    )


def save_tuned_model(
    model: AdditiveModel,
    model_dir: Location,
    origin: Provenance,
    test_rmse: float,
    validation_rmse: float | None,
) -> dict[str, float | None]:
    """Save the model, its provenance and a report of penalties and RMSEs. Return the report."""
    penalties = {stage.name: stage.penalty for stage in model.stages}
    report = {
        "shared_penalty": penalties["movie"],
        "genre_penalty": penalties["genres"],
        "test_rmse": test_rmse,
        "validation_rmse": validation_rmse,
    }
    model.save(model_dir)
    origin.save(model_dir)
    (model_dir / TUNING_REPORT).write_json(report)
    return report


def tuning_origin(inputs: InputTables, splits: Splits) -> Provenance:
    """Return the provenance of a tuned model and its error curves."""
    tables = (
        (RATINGS_SOURCE, "movies")
        if splits.source == RATINGS_SOURCE
        else (splits.source,)
    )
    return inputs.origin(*tables, **splits.draws(TRAIN_TEST))


def _curve_table(spark: SparkSession, curve: GridSearchResult, stage: str) -> DataFrame:
    rows = [
        (
            grid_id,
            float(getattr(penalties, stage)),
            metrics.rmse,
            grid_id == curve.best_id,
        )
        for grid_id, (penalties, metrics) in enumerate(
            zip(curve.settings, curve.errors)
        )
    ]
    return create_small_dataframe(
        spark, rows, "grid_id long, penalty double, rmse double, is_best boolean"
    )

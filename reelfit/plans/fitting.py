"""Jobs that fit additive models on the full rating log, save them and use them for scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.ratings import RATING_COLUMNS, is_valid_rating
from reelfit.models.additive import (
    FULL,
    REGULARIZED,
    SHARED_PENALTY,
    UNREGULARIZED,
    AdditiveModel,
    Penalties,
    Stage,
    as_stages,
    fit,
)
from reelfit.models.joint import MAX_ITERATIONS, TOLERANCE, fit_jointly
from reelfit.operators.splits import classify_cold_start
from reelfit.recommend.genre_tastes import (
    fit_genre_affinities,
    build_movie_genre_lookup,
)
from reelfit.runtime.files import Location
from reelfit.runtime.scratch import scratch_scope
from reelfit.runtime.session import create_small_dataframe
from reelfit.sources.incremental import AppendTable
from reelfit.sources.inputs import InputTables
from reelfit.sources.origin import Provenance
from reelfit.sources.store import Store

REGULARIZED_MODEL = "regularized_model"
FULL_MODEL = "full_model"

_STANDARD_STAGES = {REGULARIZED_MODEL: REGULARIZED, FULL_MODEL: FULL}
_LOG_BASELINE = "rating_log_baseline"


@scratch_scope()
def fit_movie_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the global mean and the unregularized movie effects."""
    model = fit(InputTables(spark, data_dir).usable_ratings(), Penalties(movie=0.0))
    mu = F.lit(model.mean).cast("double").alias("mu")
    effects = model.listing("movie_id", "long").select("movie_id", "n", mu, "effect")
    return Store(spark, output_dir).write("movie_effects", effects)


@scratch_scope()
def fit_user_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit unregularized user effects on the residuals of the movie effect model."""
    model = fit(InputTables(spark, data_dir).usable_ratings(), UNREGULARIZED)
    effects = model.effects["user"].rows.toDF("user_id", "n", "effect")
    return Store(spark, output_dir).write("user_effects", effects)


@scratch_scope()
def fit_regularized_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = SHARED_PENALTY,
) -> DataFrame:
    """Fit and save the regularized movie and user model, and return its mean and effects."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    model_dir = _fit_and_publish(
        inputs, store, REGULARIZED_MODEL, Penalties(penalty, penalty)
    )
    return _effects_with_global_mean(AdditiveModel.load(model_dir), "key_id", "long")


@scratch_scope()
def fit_full_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stages: Penalties | Sequence[Stage] = FULL,
) -> DataFrame:
    """Fit and save the final model, and return its mean and movie, user, year and genre effects."""
    model_dir = _fit_and_publish(
        InputTables(spark, data_dir), Store(spark, output_dir), FULL_MODEL, stages
    )
    return _effects_with_global_mean(
        AdditiveModel.load(model_dir), "stage_key", "string"
    )


@scratch_scope()
def fit_user_genre_tastes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = SHARED_PENALTY,
) -> DataFrame:
    """Estimate each user's affinity for each genre after removing the movie and user effects."""
    inputs = InputTables(spark, data_dir)
    ratings = inputs.usable_ratings()
    model = fit(ratings, Penalties(penalty, penalty))
    affinities = fit_genre_affinities(
        model, build_movie_genre_lookup(model, inputs.table("movies")), ratings, penalty
    )
    return Store(spark, output_dir).write("user_genre_tastes", affinities)


@scratch_scope()
def converge_movie_user_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = SHARED_PENALTY,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit movie and user effects jointly until convergence and save them as ``joint_model``.

    The iteration count and convergence status are logged and saved with the model. If
    ``max_iterations`` is reached first, the model is saved as ``unsettled_joint_model`` instead.
    """
    ratings = InputTables(spark, data_dir).usable_ratings()
    model, convergence = fit_jointly(ratings, penalty, tolerance, max_iterations)
    with Store(spark, output_dir).new_version(
        convergence.dataset("joint_model")
    ) as model_dir:
        model.save(model_dir)
        convergence.save(model_dir)
    return AdditiveModel.load(model_dir).listing("key_id", "long")


@scratch_scope()
def score_requested_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each requested user-movie pair with the saved final model.

    Cold-start pairs get a null prediction, and ``missing`` indicates which ID is unknown.
    """
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    model = AdditiveModel.load(get_or_publish_model(inputs, store, FULL_MODEL))
    cold_start_status = classify_cold_start(
        F.isnull("user_effect"), F.isnull("movie_effect")
    )
    predictions = model.predict(inputs.table("score_requests")).select(
        "request_id",
        "user_id",
        "movie_id",
        cold_start_status.alias("missing"),
        "prediction",
    )
    return store.write("requested_predictions", predictions)


@scratch_scope()
def refit_with_new_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new feed events to the rating log, refit and report the change in each effect.

    The log is initialized from a snapshot of ``ratings``, and events whose ``event_id`` is already
    logged are skipped. Changes are relative to a baseline model fitted on that snapshot and saved
    alongside the log, so reruns and other saved models do not affect the report.
    """
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    source = inputs.origin("ratings").inputs["ratings"]["path"]
    if (initial_source := store.first_value("rating_log_source", source)) != source:
        raise ValueError(
            f"{store.folder} holds a log that was started from {initial_source}"
        )
    rating_log = AppendTable(store, "rating_log")
    if not rating_log.exists():
        rating_log.append(
            inputs.table("ratings").withColumn("event_id", F.lit(None).cast("long"))
        )
    if not store.has(_LOG_BASELINE):
        baseline = fit(
            rating_log.read().where(is_valid_rating() & F.isnull("event_id")),
            REGULARIZED,
        )
        baseline.publish(
            store, _LOG_BASELINE, _log_origin(inputs, REGULARIZED_MODEL, REGULARIZED)
        )

    provenance = inputs.origin("ratings", "rating_feed", stages=REGULARIZED.stages())
    events = inputs.table("rating_feed").select(*RATING_COLUMNS, "event_id").distinct()
    existing_events = rating_log.read().where("event_id IS NOT NULL")
    rating_log.append(
        events.join(existing_events, "event_id", "left_anti").select(*events.columns)
    )
    model = fit(rating_log.read().where(is_valid_rating()), REGULARIZED)
    model_dir = model.publish(store, REGULARIZED_MODEL, provenance)

    old_effects = AdditiveModel.load(store.current(_LOG_BASELINE)).listing(
        "key_id", "long"
    )
    new_effects = AdditiveModel.load(model_dir).listing("key_id", "long")
    joined = new_effects.join(
        old_effects.toDF("stage", "key_id", "old_n", "old_effect"),
        ["stage", "key_id"],
        "left",
    )
    return joined.selectExpr(
        "stage",
        "key_id",
        "n - coalesce(old_n, 0) AS n_added",
        "old_effect",
        "effect AS new_effect",
    )


def get_or_publish_model(inputs: InputTables, store: Store, name: str) -> Location:
    """Return the location of the standard regularized or full model for the current inputs.

    Versions fitted with different penalties or data are ignored. If no version matches, the model
    is fitted and published.
    """
    stages = _STANDARD_STAGES[name]
    model_dir = store.find(name, _log_origin(inputs, name, stages))
    return model_dir or _fit_and_publish(inputs, store, name, stages)


def _log_origin(
    inputs: InputTables, name: str, stages: Penalties | Sequence[Stage]
) -> Provenance:
    tables = ("ratings", "movies") if name == FULL_MODEL else ("ratings",)
    return inputs.origin(*tables, stages=as_stages(stages))


def _fit_and_publish(
    inputs: InputTables, store: Store, name: str, stages: Penalties | Sequence[Stage]
) -> Location:
    provenance = _log_origin(inputs, name, stages)
    movie_features = inputs.film_traits() if name == FULL_MODEL else None
    return fit(inputs.usable_ratings(), stages, movie_features).publish(
        store, name, provenance
    )


def _effects_with_global_mean(
    model: AdditiveModel, key_name: str, key_type: str
) -> DataFrame:
    effects = model.listing(key_name, key_type)
    mean_rows = [("mean", None, model.n, model.mean)] if model.n else []
    schema = f"stage string, {key_name} {key_type}, n long, effect double"
    return create_small_dataframe(effects.sparkSession, mean_rows, schema).unionByName(
        effects
    )

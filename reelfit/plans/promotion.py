"""Model promotion: choose which model to serve as new ratings arrive.

The chosen model is stored as ``served_model``. Each model is saved with the feed events it was
trained on, so later trials can exclude them and avoid data leakage regardless of arrival order.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.numeric import SCORE_DECIMALS, rmse
from reelfit.functions.ratings import RATING_COLUMNS, is_valid_rating
from reelfit.models.additive import FULL, AdditiveModel, fit
from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.ranking import with_position
from reelfit.operators.sampling import compute_sample_size
from reelfit.plans import fitting
from reelfit.runtime.files import Location
from reelfit.runtime.parallel import run_in_parallel
from reelfit.runtime.scratch import scratch_scope
from reelfit.runtime.session import create_small_dataframe
from reelfit.sources.inputs import SCHEMAS, InputTables
from reelfit.sources.origin import Provenance
from reelfit.sources.store import Store

log = logging.getLogger(__name__)

CANDIDATE_MODEL = "candidate_model"
SERVED_MODEL = "served_model"
MODEL_TRIAL = "model_trial"

_FITTED_EVENTS = "fitted_events"
_WINNER = "winner"
_COMPARISON_SCHEMA = """model string, n_fit long, n_held long, n_covered long, n_compared long,
    rmse double, serving boolean"""


@scratch_scope()
def promote_better_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_share: float = 0.1,
) -> DataFrame:
    """Retrain with the live feed and promote the candidate only if it improves holdout RMSE.

    The baseline is the currently served model, which may be an earlier candidate. If there is none,
    one is trained on the historical ratings. The most recent ``held_share`` of events is held out
    from the candidate. The models are compared on the holdout events that both can predict and
    neither was trained on.

    The trial is saved before the served model is replaced. A rerun on the same inputs, even after
    an interruption, returns the same rows without retraining, unless a third model has since been
    promoted.
    """
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    origin = inputs.origin(
        "ratings", "movies", "rating_feed", held_share=held_share, stages=FULL.stages()
    )
    trial_dir = store.find(MODEL_TRIAL, origin)
    if not trial_dir or not any(
        _is_served(store, trial_dir / role) for role in ("current", _WINNER)
    ):
        trial_dir = _run_model_trial(inputs, store, origin, held_share)
    if not _is_served(store, trial_dir / _WINNER):
        _promote_model(store, store.require(CANDIDATE_MODEL, origin))
    return (trial_dir / "comparison").read_table()


def _run_model_trial(
    inputs: InputTables, store: Store, origin: Provenance, held_share: float
) -> Location:
    """Evaluate both models and publish ``comparison`` with ``current`` and ``winner`` provenance."""
    distinct_events = inputs.table("rating_feed").where(is_valid_rating()).distinct()
    events = with_position(distinct_events, [F.desc("received_at"), F.desc("event_id")])
    is_holdout = F.col("position") <= compute_sample_size(events.count(), held_share)
    holdout, train_events = (
        events.where(condition).drop("position")
        for condition in (is_holdout, ~is_holdout)
    )

    def fit_candidate() -> Location:
        train_ratings = inputs.usable_ratings().unionByName(
            train_events.select(*RATING_COLUMNS)
        )
        model = fit(train_ratings, FULL, inputs.film_traits())
        return _publish(store, CANDIDATE_MODEL, model, origin, train_events)

    def get_or_create_served_model() -> Location:
        if store.has(SERVED_MODEL):
            return store.current(SERVED_MODEL)
        return _promote_model(
            store, fitting.get_or_publish_model(inputs, store, fitting.FULL_MODEL)
        )

    current_dir, candidate_dir = run_in_parallel(
        store.spark,
        get_or_create_served_model,
        lambda: store.find(CANDIDATE_MODEL, origin) or fit_candidate(),
    )
    model_dirs = {"current": current_dir, "candidate": candidate_dir}
    enriched_holdout = attach(holdout, Lookup.over(inputs.film_traits(), "movie_id"))
    metrics = _compare_models(
        model_dirs, _with_seen_flag(enriched_holdout, _load_fitted_events(current_dir))
    )
    winner = min(
        model_dirs, key=lambda name: round(metrics[name][-1] or 0.0, SCORE_DECIMALS)
    )
    log.info("the %s model wins: %s", winner, metrics)

    rows = [(name, *metrics[name], name == winner) for name in model_dirs]
    with store.new_version(MODEL_TRIAL) as trial_dir:
        (trial_dir / "comparison").write_table(
            create_small_dataframe(store.spark, rows, _COMPARISON_SCHEMA)
        )
        Provenance.load(current_dir).save(trial_dir / "current")
        Provenance.load(model_dirs[winner]).save(trial_dir / _WINNER)
        origin.save(trial_dir)
    return trial_dir


def _with_seen_flag(holdout: DataFrame, train_events: DataFrame) -> DataFrame:
    """Flag holdout events that also appear in ``train_events`` as ``seen``.

    Only training events received at or after the earliest holdout event can match.
    """
    recent_events = train_events.where(
        F.col("received_at") >= holdout.agg(F.min("received_at")).scalar()
    )
    return attach(
        holdout,
        Lookup.build(
            recent_events.withColumn("seen", F.lit(True)), *train_events.columns
        ),
    )


def _compare_models(
    model_dirs: dict[str, Location], holdout: DataFrame
) -> dict[str, tuple]:
    """Return ``(n_fit, n_held, n_covered, n_compared, rmse)`` for each model.

    RMSE is computed on the compared rows: unseen events that every model can predict.
    """
    models = {
        name: AdditiveModel.load(model_dir) for name, model_dir in model_dirs.items()
    }
    for name, model in models.items():
        holdout = model.errors(holdout).select(
            *holdout.columns, F.col("error").alias(name)
        )
    is_comparable = F.isnull("seen") & F.expr(
        " AND ".join(f"`{name}` IS NOT NULL" for name in models)
    )
    metric_exprs = [
        F.struct(
            F.count("*"),
            F.count(name),
            F.count_if(is_comparable),
            rmse(F.when(is_comparable, F.col(name))),
        )
        for name in models
    ]
    return {
        name: (models[name].n, *metrics)
        for name, metrics in zip(models, holdout.agg(*metric_exprs).first())
    }


def _is_served(store: Store, provenance_dir: Location) -> bool:
    """Return whether the served model's provenance matches the one in ``provenance_dir``."""
    return Provenance.load(provenance_dir) == Provenance.load(
        store.current(SERVED_MODEL)
    )


def _promote_model(store: Store, model_dir: Location) -> Location:
    model = AdditiveModel.load(model_dir)
    return _publish(
        store,
        SERVED_MODEL,
        model,
        Provenance.load(model_dir),
        _load_fitted_events(model_dir),
    )


def _publish(
    store: Store,
    name: str,
    model: AdditiveModel,
    origin: Provenance,
    train_events: DataFrame,
) -> Location:
    with store.new_version(name) as model_dir:
        model.save(model_dir)
        (model_dir / _FITTED_EVENTS).write_table(train_events)
        origin.save(model_dir)
    return model_dir


def _load_fitted_events(model: Location) -> DataFrame:
    """Load the feed events a model was trained on (empty if it used only historical ratings)."""
    events_dir = model / _FITTED_EVENTS
    if events_dir.exists():
        return events_dir.read_table()
    return create_small_dataframe(model.spark, [], SCHEMAS["rating_feed"])

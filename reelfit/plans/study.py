"""Resumable end-to-end rating study pipeline, from zip archives to validation results."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.numeric import order_by_score_desc
from reelfit.models.additive import (
    FULL,
    AdditiveModel,
    Penalties,
    fit,
    build_model_variants,
)
from reelfit.models.grid import compute_holdout_errors
from reelfit.models.validation import validate
from reelfit.operators.catalog import deduplicate_catalog, with_titles
from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.profiles import (
    effect_histogram,
    effect_summary,
    genre_means,
    year_means,
)
from reelfit.operators.ranking import with_position
from reelfit.operators.sampling import SampleSpec
from reelfit.operators.splits import TEST_SAMPLE, VALIDATION_SAMPLE
from reelfit.operators.tables import union_with_label
from reelfit.plans.sets import (
    ARCHIVES_SOURCE,
    HOLDOUT,
    STUDY_FOLDER,
    TRAIN_TEST,
    ArchiveSplits,
    Splits,
)
from reelfit.recommend.one_user import CLIENT_ID, best_for_user
from reelfit.runtime.parallel import run_in_parallel
from reelfit.runtime.scratch import materialize, scratch_scope
from reelfit.runtime.session import create_small_dataframe
from reelfit.sources.inputs import InputTables
from reelfit.sources.origin import Provenance
from reelfit.sources.store import Store

log = logging.getLogger(__name__)

_SETTINGS_DATASET = "study_settings"
_RESULTS_SCHEMA = (
    "evaluated_on string, model_no long, n_fit long, n_eval long, rmse double"
)


@scratch_scope()
def archives_to_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    draw: SampleSpec = VALIDATION_SAMPLE,
) -> DataFrame:
    """Build development and validation tables from zipped rating and movie text files.

    Each rating gets its title and genres from its own archive. Unreadable archives and invalid
    lines are quarantined. A rerun replaces all tables atomically. The tables are stored with their
    provenance so the tuning jobs can reuse them.
    """
    splits = Splits(
        draw, stored_in=Store(spark, output_dir).folder.path, source=ARCHIVES_SOURCE
    )
    split_data = ArchiveSplits(InputTables(spark, data_dir), splits)
    split_data.publish_holdout()
    return union_with_label(
        "split", dev=split_data.dev, validation=split_data.validation
    ).drop("year")


def rating_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validation_draw: SampleSpec = VALIDATION_SAMPLE,
    test_draw: SampleSpec = TEST_SAMPLE,
    penalties: Penalties = FULL,
    user_id: int = CLIENT_ID,
) -> DataFrame:
    """Run the full study: parse, split twice, compare six models, profile, recommend, validate.

    Returns each model's test RMSE and the final model's validation RMSE. Datasets are written to
    a ``study`` subdirectory to isolate them from other jobs' output. A rerun with the same
    ``output_dir`` skips stages that are already published. Raises ``ValueError`` if the directory
    contains a study built from different archives or settings.
    """
    store = Store(spark, output_dir).within(STUDY_FOLDER)
    splits = Splits(validation_draw, test_draw, store.folder.path, ARCHIVES_SOURCE)
    return Study(
        ArchiveSplits(InputTables(spark, data_dir), splits), store, penalties, user_id
    ).run()


class Study:
    """Runner for the study's stages. Each reads only published datasets and publishes a new one."""

    def __init__(
        self,
        split_data: ArchiveSplits,
        store: Store,
        penalties: Penalties,
        user_id: int,
    ):
        self._sets = split_data
        self._store = store
        self._penalties = penalties
        self._user_id = user_id

    def run(self) -> DataFrame:
        self._claim_output_folder()
        self._once(HOLDOUT, lambda _: self._sets.publish_holdout())
        run_in_parallel(
            self._store.spark,
            self._develop,
            lambda: self._once("final_model", self._refit),
        )
        self._once("results", self._validate)
        return self._store.read("results").orderBy("evaluated_on", "model_no")

    def _develop(self) -> None:
        self._once(TRAIN_TEST, lambda _: self._sets.publish_train_test())
        run_in_parallel(
            self._store.spark,
            lambda: self._once("test_errors", self._compare_models),
            self._explore,
        )

    @scratch_scope()
    def _explore(self) -> None:
        """Publish the profiles and user recommendations, reusing one fit of the movie effects."""
        if self._store.has("profiles") and self._store.has("user_recommendations"):
            return
        unregularized_model = fit(self._sets.train, Penalties(movie=0.0))
        run_in_parallel(
            self._store.spark,
            lambda: self._once("profiles", partial(self._profile, unregularized_model)),
            lambda: self._once(
                "user_recommendations", partial(self._recommend, unregularized_model)
            ),
        )

    def _claim_output_folder(self) -> None:
        """Record provenance on the first run; fail if a rerun uses other settings or archives."""
        provenance = self._sets.origin(
            TRAIN_TEST, penalties=self._penalties, user_id=self._user_id
        )
        if not self._store.has(_SETTINGS_DATASET):
            self._store.write_together(_SETTINGS_DATASET, {}, origin=provenance)
        if not provenance.made(settings_dir := self._store.current(_SETTINGS_DATASET)):
            raise ValueError(
                f"{self._store.folder} holds another study: {Provenance.load(settings_dir)}"
            )

    def _once(self, dataset: str, publish: Callable[[str], object]) -> None:
        if self._store.has(dataset):
            log.info("%s is already published", dataset)
            return
        with scratch_scope():
            publish(dataset)

    def _compare_models(self, dataset: str) -> None:
        variants = build_model_variants(self._penalties).values()
        errors = compute_holdout_errors(self._sets.flagged_dev, variants)
        rows = [
            ("test", model_no, *errors[model])
            for model_no, model in enumerate(variants, start=1)
        ]
        self._store.write(
            dataset, create_small_dataframe(self._store.spark, rows, _RESULTS_SCHEMA)
        )

    def _profile(self, unregularized_model: AdditiveModel, dataset: str) -> None:
        dev = self._sets.dev
        tables = {
            "movie_effect_histogram": effect_histogram(
                unregularized_model.effects["movie"].rows
            ),
            "movie_effect_summary": effect_summary(
                unregularized_model.effects["movie"].rows
            ),
            "years": year_means(dev, unregularized_model.mean),
            "genres": with_position(
                genre_means(dev), order_by_score_desc("genre_mean", "genres"), "rank"
            ),
        }
        self._store.write_together(dataset, tables)

    def _recommend(self, unregularized_model: AdditiveModel, dataset: str) -> None:
        """Publish the user's recommendations, with titles from the latest archive that has one."""
        dev = self._sets.dev
        movie_penalty, user_penalty, *_ = self._penalties.as_numbers()
        user_ratings = self._sets.train.where(F.col("user_id") == self._user_id)
        model = unregularized_model.shrunk(movie_penalty).with_users(
            user_ratings, user_penalty
        )
        top_movies = best_for_user(model, dev, self._user_id)
        titled_ratings = attach(
            dev.dropna(subset="title"),
            Lookup.over(top_movies, "movie_id"),
            how="left_semi",
        )
        titles = materialize(
            deduplicate_catalog(titled_ratings, ["movie_id"], ["archive_id"]).drop(
                "genres"
            )
        )
        self._store.write(dataset, with_titles(top_movies, titles))

    def _refit(self, dataset: str) -> None:
        stages = self._penalties.stages()
        provenance = self._sets.origin(HOLDOUT, stages=stages)
        fit(self._sets.dev, stages).publish(self._store, dataset, provenance)

    def _validate(self, dataset: str) -> None:
        model = AdditiveModel.load(self._store.current("final_model"))
        metrics = validate(model, self._sets.validation)
        row = ("validation", len(build_model_variants()), *metrics)
        validation_result = create_small_dataframe(
            self._store.spark, [row], _RESULTS_SCHEMA
        )
        self._store.write(
            dataset, self._store.read("test_errors").unionByName(validation_result)
        )

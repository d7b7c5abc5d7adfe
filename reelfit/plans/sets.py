"""Compute or load the development, validation, training and test sets for a job."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.ratings import RATING_COLUMNS
from reelfit.operators.catalog import deduplicate_catalog, with_release_year
from reelfit.operators.checks import require_known_ids
from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.sampling import SampleSpec, materialize_with_sample_keys
from reelfit.operators.splits import (
    TEST_SAMPLE,
    VALIDATION_SAMPLE,
    Experiment,
    Holdout,
    Split,
)
from reelfit.runtime.files import Location
from reelfit.runtime.parallel import run_in_parallel
from reelfit.runtime.scratch import materialize, scratch_folder, scratch_scope
from reelfit.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER, is_member, unpack
from reelfit.sources.inputs import InputTables
from reelfit.sources.origin import Provenance
from reelfit.sources.store import Store
from reelfit.sources.text import (
    get_valid_rows,
    get_quarantined_rows,
    validate_movie_lines,
    screen_ratings,
)

# The two source tables that can be split, and the two datasets that store the splits.
RATINGS_SOURCE = "ratings"
ARCHIVES_SOURCE = "rating_archives"
HOLDOUT = "holdout"
TRAIN_TEST = "train_test"

STUDY_FOLDER = "study"

_LINE_KEY_COLUMNS = ("archive_id", "member", "line_no")


@dataclass(frozen=True)
class Splits:
    """Configuration for the validation and test splits.

    Splits are computed from ``source`` (``ratings`` or ``rating_archives``) unless ``stored_in``
    names an output directory to load them from. Stored splits must have been built from the same
    source and sample specs; a mismatch raises an error.

    With ``working_copy``, splits computed from ``ratings`` are materialized in scratch storage.
    Otherwise only sample candidates are stored, at the cost of rehashing the rest on every pass.
    """

    validation_draw: SampleSpec = VALIDATION_SAMPLE
    test_draw: SampleSpec = TEST_SAMPLE
    stored_in: str | None = None
    source: str = RATINGS_SOURCE
    working_copy: bool = True

    def __post_init__(self):
        if self.source not in (RATINGS_SOURCE, ARCHIVES_SOURCE):
            raise ValueError(
                f"source must be {RATINGS_SOURCE!r} or {ARCHIVES_SOURCE!r}, got {self.source!r}"
            )

    def holdout(self, inputs: InputTables) -> Holdout | StoredSplits:
        self._require_log()
        if self.stored_in:
            return StoredSplits(inputs, self)
        if not self.working_copy:
            return Holdout(inputs.usable_ratings(), self.validation_draw)
        keyed_ratings, counts = materialize_with_sample_keys(
            inputs.usable_ratings(), self.validation_draw
        )
        return Holdout(keyed_ratings, self.validation_draw, counts)

    def experiment(self, inputs: InputTables) -> Experiment | StoredSplits:
        self._require_log()
        if self.stored_in:
            return StoredSplits(inputs, self)
        sample_specs = (self.validation_draw, self.test_draw)
        return Experiment(inputs.usable_ratings(), *sample_specs, self.working_copy)

    def of_any_source(self, inputs: InputTables) -> Experiment | StoredSplits:
        """Return splits like :meth:`experiment`, but for either source.

        Intended for jobs that get years and genres from :meth:`film_traits`.
        """
        if self.source == RATINGS_SOURCE:
            return self.experiment(inputs)
        if self.stored_in:
            return ArchiveSplits(inputs, self)
        scratch_splits = replace(self, stored_in=scratch_folder(inputs.spark).path)
        return ArchiveSplits(inputs, scratch_splits).completed()

    def film_traits(self, inputs: InputTables) -> DataFrame | None:
        """Return movie years and genres, or None for archive ratings, which already have them."""
        return inputs.film_traits() if self.source == RATINGS_SOURCE else None

    def draws(self, dataset: str) -> dict[str, SampleSpec]:
        """Return the sample specs that ``dataset`` depends on."""
        test_settings = {"test_draw": self.test_draw} if dataset == TRAIN_TEST else {}
        return {"validation_draw": self.validation_draw, **test_settings}

    def origin(self, inputs: InputTables, dataset: str) -> Provenance:
        return inputs.origin(self.source, **self.draws(dataset))

    def _require_log(self) -> None:
        if self.source != RATINGS_SOURCE:
            raise ValueError(
                f"this job needs the catalogue of the log and cannot use {ARCHIVES_SOURCE}"
            )


STANDARD_SPLITS = Splits()


class StoredSplits:
    """Published splits, exposed under the same attribute names as :class:`Experiment`."""

    _COLUMNS = RATING_COLUMNS

    def __init__(self, inputs: InputTables, splits: Splits):
        self._inputs = inputs
        self._splits = splits
        self._store = Store(inputs.spark, splits.stored_in)

    @property
    def dev(self) -> DataFrame:
        return self._read(HOLDOUT, "dev")

    @property
    def validation(self) -> DataFrame:
        return self._read(HOLDOUT, "validation")

    @property
    def train(self) -> DataFrame:
        return self._read(TRAIN_TEST, "train")

    @property
    def test(self) -> DataFrame:
        return self._read(TRAIN_TEST, "test")

    # Cold-start rows were dropped before publishing, so the stored sample is the test set.
    drawn = test

    @property
    def flagged_dev(self) -> DataFrame:
        flagged_train = self.train.withColumn("drawn", F.lit(False))
        return flagged_train.unionByName(self.test.withColumn("drawn", F.lit(True)))

    def origin(self, dataset: str, **settings: object) -> Provenance:
        """Return the provenance of ``dataset`` or, with ``settings``, of a derived dataset."""
        return replace(self._source, settings=self._splits.draws(dataset) | settings)

    @cached_property
    def _source(self) -> Provenance:
        return self._inputs.origin(self._splits.source)

    def _find(self, dataset: str) -> Location | None:
        stores = (self._store, self._store.within(STUDY_FOLDER))
        locations = (store.find(dataset, self.origin(dataset)) for store in stores)
        return next(filter(None, locations), None)

    def _read(self, dataset: str, table: str) -> DataFrame:
        dataset_dir = self._find(dataset) or self._store.require(
            dataset, self.origin(dataset)
        )
        return (dataset_dir / table).read_table().select(*self._COLUMNS)


class ArchiveSplits(StoredSplits):
    """Splits built from a batch of zip archives and shared by all jobs on that batch.

    Each rating keeps its ``archive_id`` and the movie's ``year`` and ``genres`` from that archive.
    The dev and validation sets also include ``title``.
    """

    _COLUMNS = ("*",)

    def completed(self) -> ArchiveSplits:
        """Publish any splits not yet stored for these archives and sample specs."""
        if not self._find(HOLDOUT):
            self.publish_holdout()
        if not self._find(TRAIN_TEST):
            self.publish_train_test()
        return self

    @scratch_scope()
    def publish_holdout(self) -> None:
        """Parse and split the archives, quarantining unreadable archives and invalid lines."""
        provenance = self.origin(HOLDOUT)
        lines, archive_errors = unpack(self._inputs.table(ARCHIVES_SOURCE))

        def split_ratings() -> tuple[DataFrame, Holdout]:
            validated = materialize(
                screen_ratings(lines.where(is_member(RATINGS_MEMBER)))
            )
            ratings = get_valid_rows(validated).select("archive_id", *RATING_COLUMNS)
            holdout = Holdout(ratings, self._splits.validation_draw)
            return get_quarantined_rows(validated, *_LINE_KEY_COLUMNS), holdout

        def build_movie_lookup() -> tuple[DataFrame, Lookup]:
            validated = validate_movie_lines(lines.where(is_member(MOVIES_MEMBER)))
            keys = ("archive_id", "movie_id")
            movies = deduplicate_catalog(
                get_valid_rows(validated), keys, ["member", "line_no"]
            )
            return get_quarantined_rows(validated, *_LINE_KEY_COLUMNS), Lookup.build(
                with_release_year(movies), *keys
            )

        (invalid_ratings, holdout), (invalid_movies, movie_lookup) = run_in_parallel(
            self._inputs.spark, split_ratings, build_movie_lookup
        )
        self._store.write_together(
            HOLDOUT,
            {
                "dev": attach(holdout.dev, movie_lookup),
                "validation": attach(holdout.validation, movie_lookup),
                "archive_quarantine": archive_errors,
                "line_quarantine": invalid_ratings.union(invalid_movies),
            },
            check=lambda tables: require_known_ids(tables["validation"], tables["dev"]),
            origin=provenance,
        )

    @scratch_scope()
    def publish_train_test(self) -> None:
        """Split the stored dev set into train and test without rereading the archives."""
        split = Split(self.dev.drop("title"), self._splits.test_draw)
        self._store.write_together(
            TRAIN_TEST,
            {"train": split.undrawn, "test": split.held_out},
            check=lambda tables: require_known_ids(tables["test"], tables["train"]),
            origin=self.origin(TRAIN_TEST),
        )

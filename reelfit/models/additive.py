"""The additive rating model: a global mean plus movie, user, year and genre effects.

Stages are fitted once, in order. A key's effect is the sum of its residuals from the earlier
stages, divided by ``count + penalty``. The penalty shrinks the effects of keys with few ratings
towards zero. Predictions are not clamped to the rating scale.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.numeric import sql_double
from reelfit.models.cells import FeatureGroups
from reelfit.operators.blocks import ROWS_PER_FIT_BLOCK, UserBlocks
from reelfit.operators.lookup import Lookup, attach
from reelfit.runtime.files import Location
from reelfit.runtime.parallel import run_in_parallel
from reelfit.runtime.scratch import materialize
from reelfit.sources.origin import Provenance
from reelfit.sources.store import Store

STAGE_KEYS = {
    "movie": "movie_id",
    "user": "user_id",
    "year": "year",
    "genres": "genres",
}
MOVIE_ATTRIBUTES = ("year", "genres")

# Tuned penalties: one shared by movies and users, none for years, and one for genres strings.
SHARED_PENALTY = 4.9
YEAR_PENALTY = 0.0
GENRE_PENALTY = 35.0


@dataclass(frozen=True)
class Stage:
    """An effect type and its regularization penalty."""

    name: str
    penalty: float = 0.0

    def __post_init__(self):
        if self.name not in STAGE_KEYS:
            raise ValueError(
                f"unknown stage {self.name!r}; choose from {list(STAGE_KEYS)}"
            )
        if not self.penalty >= 0:
            raise ValueError(
                f"the {self.name} penalty must not be negative, got {self.penalty}"
            )

    @property
    def key(self) -> str:
        return STAGE_KEYS[self.name]

    @property
    def count(self) -> str:
        return f"{self.name}_n"

    @property
    def effect(self) -> str:
        return f"{self.name}_effect"


@dataclass(frozen=True)
class Penalties:
    """Penalties for the four stages, in default fit order. ``None`` skips a stage."""

    movie: float | None = None
    user: float | None = None
    year: float | None = None
    genres: float | None = None

    def __post_init__(self):
        self.stages()

    def stages(self) -> tuple[Stage, ...]:
        penalties = asdict(self).items()
        return tuple(
            Stage(name, penalty) for name, penalty in penalties if penalty is not None
        )

    def as_numbers(self) -> tuple[float, ...]:
        """Return the penalties as floats. A skipped stage is equivalent to an infinite penalty."""
        return tuple(
            math.inf if penalty is None else float(penalty) for penalty in astuple(self)
        )


UNREGULARIZED = Penalties(movie=0.0, user=0.0)
REGULARIZED = Penalties(SHARED_PENALTY, SHARED_PENALTY)
FULL = Penalties(SHARED_PENALTY, SHARED_PENALTY, YEAR_PENALTY, GENRE_PENALTY)


def as_stages(stages: Penalties | Sequence[Stage]) -> tuple[Stage, ...]:
    return stages.stages() if isinstance(stages, Penalties) else tuple(stages)


def build_model_variants(full: Penalties = FULL) -> dict[str, Penalties]:
    """Return six variants of increasing complexity, up to ``full``, keyed by leaderboard name."""
    return {
        "Global Mean": Penalties(),
        "Movie Mean Model": Penalties(movie=0.0),
        "Movie Mean with User Effect Model": UNREGULARIZED,
        "Regularized Movie Mean and User Effects": replace(
            full, year=None, genres=None
        ),
        "Regularized Movie Mean and User Effects, with Year Effect": replace(
            full, genres=None
        ),
        "Regularized Movie Mean and User Effects, with Year and Genre Effects": full,
    }


@dataclass(frozen=True)
class AdditiveModel:
    """The global mean of ``n`` ratings (``None`` if there are none) and one table per stage.

    Each table holds the stage's key, ``<stage>_n`` and ``<stage>_effect``. When fitted with
    ``film_traits``, the movie table also holds each movie's year and genres.
    """

    mean: float | None
    n: int
    stages: tuple[Stage, ...] = ()
    effects: dict[str, Lookup] = field(default_factory=dict)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add each stage's effect column and ``prediction``, the mean plus all effects.

        The prediction is null for an unknown user or movie. An unknown year or genres string
        contributes zero.
        """
        return self._with_prediction(self._with_effects(df, self.stages))

    def predict_known(self, blocks: UserBlocks) -> DataFrame:
        """Like :meth:`predict`, but score rows within their user blocks and drop null predictions.

        Year and genre effects are looked up once per movie and joined along with the movie effect.
        """
        id_stages = [
            stage for stage in self.stages if stage.name not in MOVIE_ATTRIBUTES
        ]
        feature_stages = [
            stage for stage in self.stages if stage.name in MOVIE_ATTRIBUTES
        ]
        row_stages = [stage for stage in feature_stages if stage.key in blocks.columns]
        tables = {
            stage.name: self.effects[stage.name].select(stage.effect)
            for stage in id_stages
        }
        if movie_stages := [
            stage for stage in feature_stages if stage not in row_stages
        ]:
            movies = self._with_effects(self.effects["movie"].rows, movie_stages)
            effects = movies.select(
                "movie_id", "movie_effect", *(s.effect for s in movie_stages)
            )
            tables["movie"] = self.effects["movie"].part(effects)
        scored = self._with_effects(blocks.attach(*tables.values()), row_stages)
        return self._with_prediction(scored).where("prediction IS NOT NULL")

    def errors(self, ratings: DataFrame) -> DataFrame:
        """Like :meth:`predict`, but also add ``error``, the rating minus the prediction."""
        return self.predict(ratings).withColumn("error", F.expr("rating - prediction"))

    def film_scores(self) -> DataFrame:
        """Return ``movie_id, score``, where the score is the sum of all movie-level effects."""
        feature_stages = [
            stage for stage in self.stages if stage.name in MOVIE_ATTRIBUTES
        ]
        movies = self._with_effects(self.effects["movie"].rows, feature_stages)
        score = " + ".join(
            ["movie_effect", *(stage.effect for stage in feature_stages)]
        )
        return movies.selectExpr("movie_id", f"{score} AS score")

    def user_levels(self) -> Lookup:
        """Return each user's baseline (the mean plus the user effect) as ``user_id, level``."""
        baseline = F.expr(f"{sql_double(self.mean)} + user_effect")
        return self.effects["user"].select(baseline.alias("level"))

    def shrunk(self, penalty: float) -> AdditiveModel:
        """Rescale a movie-only model to a new penalty without rescanning the ratings."""
        [stage] = self.stages
        n = F.col(stage.count)
        effect = (F.col(stage.effect) * (n + stage.penalty) / (n + penalty)).alias(
            stage.effect
        )
        effects = {stage.name: self.effects[stage.name].select(stage.count, effect)}
        return replace(self, stages=(Stage(stage.name, penalty),), effects=effects)

    def with_users(
        self, ratings: DataFrame, penalty: float = SHARED_PENALTY
    ) -> AdditiveModel:
        """Add a user stage for the users in ``ratings``, which must hold all their training rows."""
        residuals = self._remove(self._rows(ratings), self.stages)
        return self._with_stage(Stage("user", penalty), residuals)

    def listing(self, key_name: str, key_type: str) -> DataFrame:
        """Union all effect tables into one with ``stage``, the key, ``n`` and ``effect``."""
        tables = [
            self.effects[stage.name].rows.selectExpr(
                f"'{stage.name}' AS stage",
                f"CAST({stage.key} AS {key_type}) AS {key_name}",
                f"{stage.count} AS n",
                f"{stage.effect} AS effect",
            )
            for stage in self.stages
        ]
        return reduce(DataFrame.unionByName, tables)

    def save(self, folder: Location) -> None:
        """Write the model metadata to ``model.json`` and the effect tables alongside it."""
        stages = [asdict(stage) for stage in self.stages]
        (folder / "model.json").write_json(
            {"mean": self.mean, "n": self.n, "stages": stages}
        )
        writes = [
            partial(table.save, folder / name) for name, table in self.effects.items()
        ]
        run_in_parallel(folder.spark, *writes)

    def publish(self, store: Store, name: str, provenance: Provenance) -> Location:
        """Replace the stored model ``name`` with a complete new version and return its location."""
        with store.new_version(name) as folder:
            self.save(folder)
            provenance.save(folder)
        return folder

    @classmethod
    def load(cls, folder: Location) -> AdditiveModel:
        metadata = (folder / "model.json").read_json()
        stages = tuple(Stage(**stage) for stage in metadata["stages"])
        effects = {stage.name: Lookup.load(folder / stage.name) for stage in stages}
        return cls(metadata["mean"], metadata["n"], stages, effects)

    def _with_effects(self, df: DataFrame, stages: Sequence[Stage]) -> DataFrame:
        """Join the effects of ``stages``. Features missing from ``df`` come from the movie table."""
        lookups = []
        for stage in stages:
            table = self.effects[stage.name]
            extra_cols = set(table.rows.columns) - {stage.key, *df.columns}
            features = [
                feature for feature in MOVIE_ATTRIBUTES if feature in extra_cols
            ]
            lookups.append(table.select(stage.effect, *features))
        defaults = {
            stage.effect: 0.0 for stage in stages if stage.name in MOVIE_ATTRIBUTES
        }
        joined = attach(df, *lookups)
        return joined.fillna(defaults) if defaults else joined

    def _with_prediction(self, scored: DataFrame) -> DataFrame:
        terms = [sql_double(self.mean), *(stage.effect for stage in self.stages)]
        return scored.withColumn("prediction", F.expr(" + ".join(terms)))

    def _rows(self, ratings: DataFrame) -> DataFrame:
        """Convert each rating to a partial aggregate: keys, count ``n`` and sum ``residual``."""
        keys = [key for key in STAGE_KEYS.values() if key in ratings.columns]
        return ratings.selectExpr(
            *keys, "1L AS n", f"rating - {sql_double(self.mean)} AS residual"
        )

    def _remove(self, groups: DataFrame, stages: Sequence[Stage]) -> DataFrame:
        """Subtract the effects of ``stages`` from each group's residual."""
        if not stages:
            return groups
        residual = F.expr(
            f"residual - n * ({' + '.join(stage.effect for stage in stages)})"
        )
        return self._with_effects(groups, stages).withColumn("residual", residual)

    def _on_own_ratings(self) -> AdditiveModel:
        """Return a copy that uses its counts to detect hot keys in joins with its training data."""
        effects = {s.name: self.effects[s.name].counting(s.count) for s in self.stages}
        return replace(self, effects=effects)

    def _with_stage(self, stage: Stage, groups: DataFrame) -> AdditiveModel:
        table = _merge_partial_aggregates(groups, [stage.key]).selectExpr(
            stage.key,
            f"n AS {stage.count}",
            f"residual / (n + {sql_double(stage.penalty)}) AS {stage.effect}",
        )
        effects = {**self.effects, stage.name: Lookup.build(table, stage.key)}
        return replace(self, stages=(*self.stages, stage), effects=effects)

    def _with_users_and_cells(
        self,
        user_stage: Stage,
        later_stages: Sequence[Stage],
        ratings: DataFrame,
        blocks: UserBlocks | None,
    ) -> tuple[AdditiveModel, DataFrame]:
        """Fit the user stage after the movie stage and sum residuals by the ``later_stages`` keys.

        The two passes share one shuffle of the ratings and one shuffle of the movies.
        """
        [movie_stage], features = self.stages, [stage.key for stage in later_stages]
        row_features = [feature for feature in features if feature in ratings.columns]
        movie_features = [
            feature for feature in features if feature not in row_features
        ]
        groups = FeatureGroups(
            self.effects["movie"].select(movie_stage.effect, *movie_features), features
        )
        projected = ratings.select("user_id", "movie_id", *row_features, "rating")

        def with_residual(df: DataFrame, *stages: Stage) -> DataFrame:
            terms = [
                "rating",
                sql_double(self.mean),
                *(stage.effect for stage in stages),
            ]
            return df.selectExpr("*", "1L AS n", f"{' - '.join(terms)} AS residual")

        with UserBlocks(projected, self.n, ROWS_PER_FIT_BLOCK) as default_blocks:
            blocks = blocks or default_blocks
            movies = blocks.stocked(groups.films)
            with_movies = blocks.attach(movies.select(movie_stage.effect))
            model = self._with_stage(
                user_stage, with_residual(with_movies, movie_stage)
            )
            with_effects = blocks.attach(
                model.effects["user"].select(user_stage.effect), movies
            )
            sums = _merge_partial_aggregates(
                with_residual(with_effects, movie_stage, user_stage), groups.keys
            )
            return model, materialize(groups.named(sums))

    def _with_stages(
        self, stages: Sequence[Stage], ratings: DataFrame, blocks: UserBlocks | None
    ) -> AdditiveModel:
        """Fit additional stages. ``pending`` tracks those not yet subtracted from the residuals."""
        model, groups, pending = self, self._rows(ratings), list(self.stages)
        if len(stages) > 1 and (self.stages[0].name, stages[0].name) == (
            "movie",
            "user",
        ):
            user_stage, *stages = stages
            model, groups = self._with_users_and_cells(
                user_stage, stages, ratings, blocks
            )
            pending = []
        for index, stage in enumerate(stages):
            subtract = model._on_own_ratings()._remove
            if pending and pending[-1].name == "user":
                # No later stage groups by user, so they can all share one pass over the ratings.
                movie_keys = [
                    key
                    for key in ("movie_id", *MOVIE_ATTRIBUTES)
                    if key in groups.columns
                ]
                movies = _merge_partial_aggregates(
                    subtract(groups, pending[-1:]), movie_keys
                )
                remaining_keys = [s.key for s in stages[index:]]
                groups = materialize(
                    _merge_partial_aggregates(
                        subtract(movies, pending[:-1]), remaining_keys
                    )
                )
                pending = []
            model = model._with_stage(stage, subtract(groups, pending))
            pending.append(stage)
        return model


def fit(
    ratings: DataFrame,
    stages: Penalties | Sequence[Stage],
    film_traits: DataFrame | None = None,
    blocks: UserBlocks | None = None,
) -> AdditiveModel:
    """Fit the stages in order on valid ratings.

    Year and genres come from ``film_traits`` (``movie_id, year, genres``) if provided, and from
    ``ratings`` otherwise. If the movie stage is first, these features are joined to the movie
    table and stored there, so the model can score rows that contain only user and movie IDs.

    Pass ``blocks`` built from the same ratings to reuse them instead of repartitioning.
    """
    stages = as_stages(stages)
    if len({stage.name for stage in stages}) < len(stages):
        raise ValueError("a stage can be fitted only once")
    if not stages:
        return AdditiveModel(*ratings.selectExpr("avg(rating)", "count(1)").first())
    if film_traits is not None and stages[0].name != "movie":
        ratings = attach(ratings, Lookup.over(film_traits, "movie_id"))
        film_traits = None
    initial_model = _fit_first_stage(ratings, stages[0], film_traits)
    return initial_model._with_stages(stages[1:], ratings, blocks)


def _fit_first_stage(
    ratings: DataFrame, stage: Stage, film_traits: DataFrame | None
) -> AdditiveModel:
    """Compute the global mean and the first stage's effects from the same aggregation."""
    sums = ratings.groupBy(stage.key).agg(
        F.count("*").alias("n"), F.sum("rating").alias("stars")
    )
    if film_traits is not None:
        sums = sums.join(film_traits, "movie_id", "left")
    table = Lookup.build(
        sums, stage.key, mean="sum(stars) / sum(n)", n="coalesce(sum(n), 0)"
    )
    mean = table.measured["mean"]
    n = table.measured["n"]
    effect = f"(stars - n * {sql_double(mean)}) / (n + {sql_double(stage.penalty)})"
    effects = table.select(
        F.col("n").alias(stage.count),
        F.expr(effect).alias(stage.effect),
        *(() if film_traits is None else MOVIE_ATTRIBUTES),
    )
    return AdditiveModel(mean, n, (stage,), {stage.name: effects})


def _merge_partial_aggregates(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    return groups.groupBy(*keys).agg(
        F.expr("sum(n) AS n"), F.expr("sum(residual) AS residual")
    )

"""Compute the holdout error of many additive models in three passes over the ratings.

Leaderboards, ablations, cross-validation and hyperparameter searches all refit the same model
repeatedly. This module shares the work across those fits:

1. Compute each movie's count and rating sum, which determine its effect under any penalty.
2. Compute each user's residual sum under every movie penalty.
3. Sum the residuals of both stages per (year, genres) group. Year and genre effects are constant
   within a group, so those stages need only the group aggregates for any penalty.

The movie and user tables hold arrays with one entry per fold, so each is joined to the ratings
once, regardless of the number of folds. The ratings stay partitioned in user blocks for the last
two passes. Movie arrays are replicated to the blocks once, and user arrays stay in the block that
aggregated them. Because each movie is replicated to many blocks, its row is kept small: scalars
replace the arrays when there is only one fold, and a single ID identifies its feature group.
"""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.numeric import sql_array, sql_double, sql_struct
from reelfit.functions.ratings import RATING_KEY_COLUMNS
from reelfit.models.additive import MOVIE_ATTRIBUTES, Penalties
from reelfit.models.cells import FeatureGroups
from reelfit.models.two_stage import (
    with_holdout_fold,
    evaluate_grid_on_blocks,
    evaluate_penalty_grid,
)
from reelfit.models.validation import HeldOutError, residual_sum_of_squares_sql
from reelfit.operators.blocks import UserBlocks
from reelfit.operators.lookup import Lookup, attach
from reelfit.runtime.scratch import materialize, scratch_scope


def compute_holdout_errors(
    ratings: DataFrame,
    settings: Iterable[Penalties],
    film_traits: DataFrame | None = None,
) -> dict[Penalties, HeldOutError]:
    """Return each setting's error on the ``drawn`` (holdout) ratings after training on the rest.

    Year and genres come from ``film_traits`` if provided, and from ``ratings`` otherwise. A holdout
    rating is evaluated only if both its user and its movie appear in the training set. An unknown
    year or genres string contributes zero.
    """
    settings = list(settings)
    if _has_no_feature_stages(settings):
        return evaluate_penalty_grid(ratings, settings)
    return fold_errors(with_holdout_fold(ratings), 1, settings, film_traits)[0]


@scratch_scope()
def fold_errors(
    rows: DataFrame,
    n_folds: int,
    settings: Iterable[Penalties],
    film_traits: DataFrame | None = None,
) -> list[dict[Penalties, HeldOutError]]:
    """Return each setting's error per zero-based ``fold``, training on all other rows."""
    settings = list(settings)
    sort_blocks = n_folds == 1 and _has_no_feature_stages(settings)
    return Folds(rows, n_folds, film_traits, in_order=sort_blocks).errors(settings)


class Folds:
    """Penalty-independent state: first-pass aggregates and the blocks that later passes read.

    Trial ``i`` is the fit that holds out fold ``i``. Sorted blocks (``in_order``) only benefit a
    single-fold search without year or genre stages, and sorting can spill all the ratings to disk.
    """

    def __init__(
        self,
        rows: DataFrame,
        n_folds: int,
        film_traits: DataFrame | None = None,
        in_order: bool = True,
    ):
        self.trials = range(n_folds)
        train = rows if n_folds > 1 else rows.where("fold != 0")
        self.movies, self.n_fit, self.means = self._sum_by_movie(train, film_traits)
        projected = rows.select(
            *RATING_KEY_COLUMNS,
            "rating",
            "fold",
            *(MOVIE_ATTRIBUTES if film_traits is None else ()),
        )
        self.blocks = UserBlocks(
            projected, max(self.n_fit, default=0), in_order=in_order
        )

    @cached_property
    def cells(self) -> FeatureGroups:
        return FeatureGroups(self.movies, MOVIE_ATTRIBUTES)

    @cached_property
    def movies_in_blocks(self) -> Lookup:
        return self.blocks.stocked(self.cells.films)

    def movie_sums(self, trial: int | str) -> tuple[str, str]:
        """Return SQL for the count and sum of a movie's training ratings in a trial."""
        subscript = "" if len(self.trials) == 1 else f"[{trial}]"
        return f"movie_n{subscript}", f"movie_stars{subscript}"

    def errors(
        self, settings: Iterable[Penalties]
    ) -> list[dict[Penalties, HeldOutError]]:
        """Return each setting's holdout error per fold."""
        settings = list(settings)
        if len(self.trials) != 1 or not _has_no_feature_stages(settings):
            return _GridEvaluator(self, settings).errors()
        [mean], [n_train] = self.means, self.n_fit
        sums = (
            "movie_n AS n",
            f"movie_stars - movie_n * {sql_double(mean)} AS film_sum",
        )
        movies = self.movies.select(*map(F.expr, sums))
        return [evaluate_grid_on_blocks(self.blocks, movies, mean, n_train, settings)]

    def _sum_by_movie(
        self, train: DataFrame, film_traits: DataFrame | None
    ) -> tuple[Lookup, list[int], list[float]]:
        """Return the per-movie aggregates and each trial's training row count and mean rating."""
        counts = _pack_fold_terms(
            [f"count_if(fold != {trial})" for trial in self.trials]
        )
        rating_sums = _pack_fold_terms(
            [f"sum(if(fold != {trial}, rating, 0))" for trial in self.trials]
        )
        movie_stats = train.groupBy("movie_id").agg(
            F.expr(f"{counts} AS movie_n"),
            F.expr(f"{rating_sums} AS movie_stars"),
        )
        if film_traits is not None:
            movie_stats = movie_stats.join(film_traits, "movie_id", "left")
        totals = {
            f"{name}_{trial}": f"coalesce(sum({sql}), 0)"
            for trial in self.trials
            for name, sql in zip(("n", "stars"), self.movie_sums(trial))
        }
        movies = Lookup.build(movie_stats, "movie_id", **totals)
        n_train = [movies.measured[f"n_{trial}"] for trial in self.trials]
        means = [
            movies.measured[f"stars_{trial}"] / max(n, 1)
            for trial, n in enumerate(n_train)
        ]
        features = () if film_traits is None else MOVIE_ATTRIBUTES
        return movies.select("movie_n", "movie_stars", *features), n_train, means


class _GridEvaluator:
    """Runs the second and third passes for a grid of penalty settings."""

    def __init__(self, folds: Folds, settings: Iterable[Penalties]):
        self._folds = folds
        self._trials = folds.trials
        self._settings = {setting: setting.as_numbers() for setting in settings}
        self._pairs = sorted({penalties[:2] for penalties in self._settings.values()})
        self._movie_penalties = sorted({movie for movie, _ in self._pairs})
        self._users = self._sum_by_user()

    def errors(self) -> list[dict[Penalties, HeldOutError]]:
        totals = {
            (trial, *self._pairs[pair], year, genres): (n, sse)
            for trial, pair, year, genres, n, sse in self._totals().collect()
        }
        return [
            {
                setting: HeldOutError.from_squares(
                    n_train, *totals.get((trial, *penalties), ())
                )
                for setting, penalties in self._settings.items()
            }
            for trial, n_train in enumerate(self._folds.n_fit)
        ]

    def _sum_by_user(self) -> Lookup:
        """Aggregate by user. ``user_sums`` is ordered by trial, then by movie penalty."""
        counts = [f"if(fold != {trial}, 1, 0)" for trial in self._trials]
        residuals = [
            f"if(fold != {trial}, {self._after_movie_stage(trial, penalty)}, 0)"
            for trial in self._trials
            for penalty in self._movie_penalties
        ]
        movies = self._folds.movies_in_blocks.select("movie_n", "movie_stars")
        return self._folds.blocks.sum_by_user(
            movies, user_n=counts, user_sums=residuals
        )

    def _sum_by_cell(self) -> DataFrame:
        """Aggregate training and holdout residuals by trial, penalty pair, year and genres."""
        residuals = [self._after_user_stage(*pair) for pair in self._pairs]
        sums = sql_array(
            sql_struct(
                pair=pair,
                total=f"sum({residual})",
                squares=f"sum({residual} * {residual})",
            )
            for pair, residual in enumerate(residuals)
        )
        movie_n, _ = self._folds.movie_sums("trial")
        group_stats = (
            self._folds.blocks.attach(self._users, self._folds.movies_in_blocks)
            .selectExpr("*", f"explode({sql_array(self._trials)}) AS trial")
            .where(f"{movie_n} > 0 AND user_n[trial] > 0")
            .groupBy("trial", F.expr("fold = trial AS held"), *self._folds.cells.keys)
            .agg(F.expr("count(1) AS n"), F.expr(f"{sums} AS sums"))
        )
        return (
            self._folds.cells.named(group_stats)
            .selectExpr("*", "inline(sums)")
            .selectExpr(
                "trial",
                "pair",
                *MOVIE_ATTRIBUTES,
                "if(held, 0, n) AS fit_n",
                "if(held, 0, total) AS fit_sum",
                "if(held, n, 0) AS held_n",
                "if(held, total, 0) AS held_sum",
                "if(held, squares, 0) AS held_squares",
            )
        )

    def _totals(self) -> DataFrame:
        """Return the holdout count and sum of squared errors per trial and penalty combination."""
        group_stats = materialize(self._sum_by_cell())
        year_stats = group_stats.groupBy("trial", "pair", "year").agg(
            F.expr("sum(fit_n) AS year_n"), F.expr("sum(fit_sum) AS year_sum")
        )
        return (
            attach(group_stats, Lookup.build(year_stats, "trial", "pair", "year"))
            .withColumn(
                "year_penalty",
                _explode_penalties(year for _, _, year, _ in self._settings.values()),
            )
            .groupBy("trial", "pair", "year_penalty", "genres")
            .agg(*_residual_aggregates("year_sum", "year_n + year_penalty"))
            .withColumn(
                "genre_penalty",
                _explode_penalties(genres for *_, genres in self._settings.values()),
            )
            .groupBy("trial", "pair", "year_penalty", "genre_penalty")
            .agg(*_residual_aggregates("fit_sum", "fit_n + genre_penalty"))
            .drop("fit_n", "fit_sum", "held_sum")
        )

    def _after_movie_stage(self, trial: int | str, penalty: float) -> str:
        mean = f"{sql_array(map(sql_double, self._folds.means))}[{trial}]"
        n, rating_sum = self._folds.movie_sums(trial)
        effect = f"({rating_sum} - {n} * {mean}) / ({n} + {sql_double(penalty)})"
        return f"rating - {mean} - {effect}"

    def _after_user_stage(self, movie_penalty: float, user_penalty: float) -> str:
        penalties = self._movie_penalties
        index = f"trial * {len(penalties)} + {penalties.index(movie_penalty)}"
        effect = f"user_sums[{index}] / (user_n[trial] + {sql_double(user_penalty)})"
        return f"({self._after_movie_stage('trial', movie_penalty)} - {effect})"


def _has_no_feature_stages(settings: Iterable[Penalties]) -> bool:
    return all(setting.year is None and setting.genres is None for setting in settings)


def _pack_fold_terms(terms: list[str]) -> str:
    """Return a SQL array, or a scalar for one term, where an array would use 4x the space."""
    return terms[0] if len(terms) == 1 else sql_array(terms)


def _explode_penalties(penalties: Iterable[float]) -> Column:
    return F.expr(f"explode({sql_array(map(sql_double, sorted(set(penalties))))})")


def _residual_aggregates(total: str, divisor: str) -> list[Column]:
    """Build aggregates of the group sums, net of the per-rating effect ``total / divisor``."""
    effect = f"coalesce(try_divide({total}, {divisor}), 0)"
    adjusted = {
        "fit_n": "fit_n",
        "fit_sum": f"fit_sum - fit_n * {effect}",
        "held_n": "held_n",
        "held_sum": f"held_sum - held_n * {effect}",
        "held_squares": residual_sum_of_squares_sql(
            effect, "held_n", "held_sum", "held_squares"
        ),
    }
    return [F.expr(f"sum({sql}) AS {name}") for name, sql in adjusted.items()]

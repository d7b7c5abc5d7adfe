"""Backfitting: iteratively refit each of the four stages on the residuals of the other three.

Each iteration scans the ratings three times without shuffling them: by user, by movie, and for the
train and test errors. Only one value per user and movie is transferred. The movie table stores the
count and sum of each movie's training ratings, net of the mean and the user effects, which is
sufficient to fit the other three stages.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.numeric import rmse
from reelfit.models.additive import FULL, MOVIE_ATTRIBUTES, Penalties
from reelfit.models.pairs import RatingPairs
from reelfit.operators.blocks import ROWS_PER_NARROW_BLOCK
from reelfit.operators.lookup import Lookup, attach
from reelfit.runtime.scratch import materialize

_MOVIE_STAGES = ("movie", *MOVIE_ATTRIBUTES)
_MOVIE_EFFECTS_SUM_SQL = "movie_effect + year_effect + genres_effect AS film_part"


class IterationErrors(NamedTuple):
    train_rmse: float | None
    test_rmse: float | None


def backfit(
    ratings: DataFrame, movie_features: DataFrame, penalties: Penalties = FULL
) -> Iterator[IterationErrors]:
    """Yield the errors after each iteration, indefinitely. The first matches a sequential fit.

    Ratings flagged ``drawn`` form the test set and the rest form the training set. Test ratings
    are evaluated only if both their user and their movie appear in the training set.
    """
    pairs = RatingPairs(ratings, "drawn", rows_per_block=ROWS_PER_NARROW_BLOCK)
    train = pairs.rows.where("NOT drawn")
    [mean] = train.selectExpr("avg(rating)").first()
    centred = F.col("rating") - mean

    aggregates = (F.count("*").alias("train_n"), F.sum(centred).alias("train_sum"))
    movie_stats = (
        train.groupBy("movie_id")
        .agg(*aggregates)
        .join(movie_features, "movie_id", "left")
    )
    initial_effects = {f"{feature}_effect": F.lit(0.0) for feature in MOVIE_ATTRIBUTES}
    movies = Lookup.build(movie_stats.withColumns(initial_effects), "movie_id")
    while True:
        movies, users = _run_backfit_iteration(pairs, centred, movies, penalties)
        scored = pairs.joined(users, movies.select(F.expr(_MOVIE_EFFECTS_SUM_SQL)))
        error, is_test = centred - F.col("user_effect") - F.col("film_part"), F.col(
            "drawn"
        )
        errors = (rmse(F.when(in_split, error)) for in_split in (~is_test, is_test))
        yield IterationErrors(*scored.agg(*errors).first())


def _run_backfit_iteration(
    pairs: RatingPairs, centred: Column, movies: Lookup, penalties: Penalties
) -> tuple[Lookup, Lookup]:
    movie_penalty, user_penalty, year_penalty, genre_penalty = penalties.as_numbers()
    movie_effect = (
        _partial_residual("movie") / (F.col("train_n") + movie_penalty)
    ).alias("movie_effect")
    movies = movies.select(
        *MOVIE_ATTRIBUTES, "train_n", movie_effect, "year_effect", "genres_effect"
    )

    users = _refit_user_effects(pairs, centred, movies, user_penalty)
    by_movie = pairs.joined(users).where("NOT drawn").groupBy("movie_id")
    sums = by_movie.agg(F.sum(centred - F.col("user_effect")).alias("train_sum"))
    movie_stats = materialize(sums.join(movies.rows, "movie_id"))
    movie_stats = _refit_feature_effects(movie_stats, "year", year_penalty)
    movie_stats = _refit_feature_effects(movie_stats, "genres", genre_penalty)
    return Lookup.build(movie_stats, "movie_id"), users


def _refit_user_effects(
    pairs: RatingPairs, centred: Column, movies: Lookup, penalty: float
) -> Lookup:
    by_user = (
        pairs.joined(movies.select(F.expr(_MOVIE_EFFECTS_SUM_SQL)))
        .where("NOT drawn")
        .groupBy("user_id")
    )
    effect = F.sum(centred - F.col("film_part")) / (F.count("*") + penalty)
    return Lookup.build(by_user.agg(effect.alias("user_effect")), "user_id")


def _refit_feature_effects(
    movie_stats: DataFrame, feature: str, penalty: float
) -> DataFrame:
    effect = (F.sum(_partial_residual(feature)) / (F.sum("train_n") + penalty)).alias(
        f"{feature}_effect"
    )
    effects = Lookup.build(movie_stats.groupBy(feature).agg(effect), feature)
    return attach(movie_stats.drop(f"{feature}_effect"), effects)


def _partial_residual(stage: str) -> Column:
    """Return a movie's training sum minus the effects of the other two movie-level stages."""
    other_effects = " + ".join(
        f"{other}_effect" for other in _MOVIE_STAGES if other != stage
    )
    return F.expr(f"train_sum - train_n * ({other_effects})")

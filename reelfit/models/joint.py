"""Fit movie and user effects jointly for the exact ridge solution that a sequential fit misses.

Given the movie effects, each user's effect has a closed form. That leaves a linear system in the
movie effects alone, which is solved by preconditioned conjugate gradients. An iteration costs the
same as one round of alternating least squares, but a few suffice where ALS can need over a
thousand, for example when one user has rated the same movie many times.

The solver's vectors are columns of one movie table: ``movie_effect`` is the current solution,
``residual`` is the residual of the linear system, and ``direction`` is the search direction.
"""

import math
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.models.additive import SHARED_PENALTY, AdditiveModel, Penalties, fit
from reelfit.models.convergence import Convergence
from reelfit.models.pairs import RatingPairs
from reelfit.operators.blocks import ROWS_PER_NARROW_BLOCK
from reelfit.operators.lookup import Lookup

TOLERANCE = 5e-5
MAX_ITERATIONS = 500


class JointFit(NamedTuple):
    """A fitted model and its convergence status.

    The last change is the largest update that one more refit would make to a movie effect.
    """

    model: AdditiveModel
    convergence: Convergence


def fit_jointly(
    ratings: DataFrame,
    penalty: float = SHARED_PENALTY,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> JointFit:
    """Minimize the squared error with an L2 ``penalty`` on the effects, holding the mean fixed."""
    movie_model = fit(ratings, Penalties(movie=penalty))
    pairs = RatingPairs(ratings, rows_per_block=ROWS_PER_NARROW_BLOCK)
    movies = _initialize_solver_state(movie_model, pairs, penalty)

    delta = F.col("residual") / (F.col("movie_n") + penalty)
    metrics = [
        F.sum(delta * F.col("residual")),
        F.coalesce(F.max(F.abs(delta)), F.lit(0.0)),
    ]
    iterations, prev_sq_norm = 0, math.inf
    while True:
        sq_norm, max_delta = movies.rows.agg(*metrics).first()
        if max_delta <= tolerance or iterations == max_iterations:
            break
        direction = (delta + sq_norm / prev_sq_norm * F.col("direction")).alias(
            "direction"
        )
        with_direction = movies.select("movie_n", "movie_effect", "residual", direction)
        movies = _take_line_search_step(with_direction, sq_norm, pairs, penalty)
        iterations, prev_sq_norm = iterations + 1, sq_norm

    movies = movies.select("movie_n", "movie_effect")
    effects = {
        "movie": movies,
        "user": _users(movies, movie_model.mean, pairs, penalty),
    }
    model = replace(
        movie_model, stages=Penalties(penalty, penalty).stages(), effects=effects
    )
    convergence = Convergence(iterations, max_delta, max_delta <= tolerance)
    convergence.report("joint fit")
    return JointFit(model, convergence)


def _initialize_solver_state(
    movie_model: AdditiveModel, pairs: RatingPairs, penalty: float
) -> Lookup:
    """Initialize movie effects to zero and compute the residual after fitting only user effects."""
    centred = pairs.rows.withColumn("value", F.col("rating") - movie_model.mean)
    movie_sum = F.col("movie_effect") * (F.col("movie_n") + penalty)
    movies = (
        movie_model.effects["movie"]
        .rows.join(_sum_user_effects_by_movie(centred, pairs, penalty), "movie_id")
        .select(
            "movie_id", "movie_n", (movie_sum - F.col("absorbed")).alias("residual")
        )
        .withColumns({"movie_effect": F.lit(0.0), "direction": F.lit(0.0)})
    )
    return Lookup.build(movies, "movie_id")


def _take_line_search_step(
    movies: Lookup, sq_norm: float, pairs: RatingPairs, penalty: float
) -> Lookup:
    """Update the effects with the step along ``direction`` that minimizes the objective."""
    values = pairs.joined(movies.select(F.col("direction").alias("value")))
    joined = movies.rows.join(
        _sum_user_effects_by_movie(values, pairs, penalty), "movie_id"
    )
    matvec = (F.col("movie_n") + penalty) * F.col("direction") - F.col("absorbed")
    state = Lookup.build(
        joined.withColumn("response", matvec),
        "movie_id",
        curvature="sum(direction * response)",
    )
    step_size = sq_norm / state.measured["curvature"]
    return state.select(
        "movie_n",
        (F.col("movie_effect") + step_size * F.col("direction")).alias("movie_effect"),
        (F.col("residual") - step_size * F.col("response")).alias("residual"),
        "direction",
    )


def _users(
    movies: Lookup, mean: float | None, pairs: RatingPairs, penalty: float
) -> Lookup:
    """Compute the closed-form user effects for the given movie effects."""
    residual = F.col("rating") - mean - F.col("movie_effect")
    effect = (F.sum(residual) / (F.count("*") + penalty)).alias("user_effect")
    by_user = pairs.joined(movies.select("movie_effect")).groupBy("user_id")
    return Lookup.build(by_user.agg(F.count("*").alias("user_n"), effect), "user_id")


def _sum_user_effects_by_movie(
    values: DataFrame, pairs: RatingPairs, penalty: float
) -> DataFrame:
    """Fit user effects to the ``value`` column and sum them over each movie's ratings."""
    effect = F.sum("value") / (F.count("*") + penalty)
    effects = Lookup.build(
        values.groupBy("user_id").agg(effect.alias("effect")), "user_id"
    )
    return (
        pairs.joined(effects).groupBy("movie_id").agg(F.expr("sum(effect) AS absorbed"))
    )

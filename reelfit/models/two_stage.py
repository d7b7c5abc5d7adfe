"""Compute held-out errors for many movie and user models without materializing user effects.

A user's held-out error under any user penalty follows from five sufficient statistics of the
movie-stage residuals: training count and sum, and held-out count, sum and sum of squares.
The narrow rating rows are shuffled by user once. Each task then evaluates all models in NumPy,
reduces its users locally and emits little more than one total per model. A Spark aggregation
would have to buffer, spill and shuffle hundreds of sums per user.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.numeric import sql_array, sql_double, sql_struct
from reelfit.functions.ratings import RATING_KEY_COLUMNS
from reelfit.models.additive import REGULARIZED, MOVIE_ATTRIBUTES, Penalties, fit
from reelfit.models.validation import HeldOutError, residual_sum_of_squares_sql
from reelfit.operators.blocks import UserBlocks, rows_per_hash_join_block
from reelfit.operators.lookup import Lookup
from reelfit.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Yields three arrays per model for a batch of ratings: the movie-stage residuals, the training
# mask (1 or 0) and the test mask.
MovieStage = Callable[
    [pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
]

_SUM_COLUMNS = ("fit_n", "fit_sum", "held_n", "held_sum", "held_squares")


def with_holdout_fold(flagged: DataFrame) -> DataFrame:
    """Assign ``drawn`` ratings to ``fold`` 0. The rest get -1 and are always used for training."""
    return flagged.withColumn("fold", F.col("drawn").cast("int") - 1)


def evaluate_penalty_grid(
    flagged: DataFrame, candidates: Iterable[Penalties]
) -> dict[Penalties, HeldOutError]:
    """Evaluate movie and user models on the ``drawn`` ratings after training on the rest."""
    unregularized = fit(flagged.where("NOT drawn"), Penalties(movie=0.0))
    sum_exprs = ("movie_n AS n", "movie_effect * movie_n AS film_sum")
    movies = unregularized.effects["movie"].select(*map(F.expr, sum_exprs))
    df = with_holdout_fold(flagged).select(*RATING_KEY_COLUMNS, "rating", "fold")
    with UserBlocks(df, unregularized.n, in_order=True) as blocks:
        return evaluate_grid_on_blocks(
            blocks, movies, unregularized.mean, unregularized.n, candidates
        )


def evaluate_grid_on_blocks(
    blocks: UserBlocks,
    movies: Lookup,
    mean: float | None,
    n_fit: int,
    candidates: Iterable[Penalties],
) -> dict[Penalties, HeldOutError]:
    """Like :func:`evaluate_penalty_grid`, but evaluate ``fold`` 0 of existing, reusable blocks.

    ``movies`` has the count ``n`` and the centred ``film_sum`` of each movie's training ratings.
    """
    candidates = list(candidates)
    movie_penalties, user_penalties, *_ = np.array(
        [candidate.as_numbers() for candidate in candidates]
    ).T

    def movie_stage(batch: pa.RecordBatch):
        rating, n, movie_sum, fold = _to_float_arrays(
            batch, "rating", "n", "film_sum", "fold"
        )
        centred = rating - mean
        train_mask = -fold
        test_mask = 1 + fold
        for penalty in movie_penalties:
            yield centred - movie_sum / (n + penalty), train_mask, test_mask

    totals = _totals(blocks, movies, movie_stage, user_penalties)
    return {
        candidate: HeldOutError.from_squares(n_fit, *totals.get(model_id, ()))
        for model_id, candidate in enumerate(candidates)
    }


def backtest(
    ratings: DataFrame, penalties: Penalties = REGULARIZED
) -> dict[int, tuple[int, HeldOutError]]:
    """Return the row count and error of each integer ``period``, training on all earlier periods.

    One value is stored per movie and period, so use at most a few hundred periods.
    """
    movie_penalty, user_penalty, *_ = penalties.as_numbers()
    period_stats = sorted(
        ratings.groupBy("period").agg(F.count("*"), F.sum("rating")).collect()
    )
    if not period_stats:
        return {}
    periods, n_rows, rating_sums = map(np.array, zip(*period_stats))
    n_fit = n_rows.cumsum() - n_rows
    means = np.append(0, rating_sums.cumsum()[:-1]) / np.maximum(n_fit, 1)

    def movie_stage(batch: pa.RecordBatch):
        rating, rating_period = _to_float_arrays(batch, "rating", "period")
        baselines = (
            batch["levels"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        for period, baseline in zip(periods, baselines.T):
            has_baseline = ~np.isnan(baseline)
            residual = np.where(has_baseline, rating - baseline, 0)
            yield residual, rating_period < period, has_baseline & (
                rating_period == period
            )

    movies = _movie_baselines_by_period(ratings, zip(periods, means), movie_penalty)
    df = ratings.select(*RATING_KEY_COLUMNS, "rating", "period")
    with UserBlocks(
        df, int(n_rows.sum()), rows_per_hash_join_block(movies), in_order=True
    ) as blocks:
        totals = _totals(
            blocks, movies, movie_stage, np.full(len(periods), user_penalty)
        )
    return {
        period: (
            n,
            HeldOutError.from_squares(int(n_fit[model_id]), *totals.get(model_id, ())),
        )
        for model_id, (period, n, _) in enumerate(period_stats)
    }


def _movie_baselines_by_period(
    ratings: DataFrame, means: Iterable[tuple[int, float]], penalty: float
) -> Lookup:
    """Compute the mean plus movie effect at each period's start; null until the movie is rated."""
    starts_sql = sql_array(
        sql_struct(period=period, mean=sql_double(mean)) for period, mean in means
    )
    baseline_sql = f"""aggregate(
        history,
        {sql_struct(n="0L", stars="0D")},
        (so_far, past) -> if(
            past.period < start.period,
            {sql_struct(n="so_far.n + past.n", stars="so_far.stars + past.stars")},
            so_far),
        total -> start.mean + (total.stars - total.n * start.mean)
                              / (nullif(total.n, 0) + {sql_double(penalty)}))"""
    movies = (
        ratings.groupBy("movie_id", "period")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
        .groupBy("movie_id")
        .agg(F.collect_list(F.struct("period", "n", "stars")).alias("history"))
        .selectExpr(
            "movie_id", f"transform({starts_sql}, start -> {baseline_sql}) AS levels"
        )
    )
    return Lookup.build(movies, "movie_id")


def _totals(
    blocks: UserBlocks,
    movies: Lookup,
    movie_stage: MovieStage,
    user_penalties: Sequence[float],
) -> dict[int, tuple[int, float]]:
    """Return each model's count and sum of squared errors on the held-out ratings it can score."""
    df = blocks.by_user(movies).drop("movie_id", *MOVIE_ATTRIBUTES)
    partial_sums = df.mapInArrow(
        partial(_sum_by_user, movie_stage=movie_stage, user_penalties=user_penalties),
        ", ".join(
            ["user_id long", "model int", *(f"{name} double" for name in _SUM_COLUMNS)]
        ),
    )
    effect_sql = (
        f"(fit_sum / (fit_n + {sql_array(map(sql_double, user_penalties))}[model]))"
    )
    sse = F.expr(
        residual_sum_of_squares_sql(effect_sql, "held_n", "held_sum", "held_squares")
    )
    totals = (
        partial_sums.groupBy("user_id", "model")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .where("fit_n > 0")
        .groupBy("model")
        .agg(F.sum("held_n").cast("long"), F.sum(sse))
    )
    return {model_id: (n, total_sse) for model_id, n, total_sse in totals.collect()}


def _sum_by_user(
    batches: Iterator[pa.RecordBatch],
    movie_stage: MovieStage,
    user_penalties: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield the five partial sums per model for each user whose ratings may span batches.

    All other users are reduced locally to one row per model, with a null ``user_id`` and a zero
    user effect.
    """
    for batch in batches:
        users, offsets = np.unique(batch["user_id"].to_numpy(), return_index=True)
        is_partial = batch["scattered"].to_numpy(zero_copy_only=False)[offsets]
        is_partial[[0, -1]] = True

        model_sums = []
        for (residual, train_mask, test_mask), penalty in zip(
            movie_stage(batch), user_penalties
        ):
            error = residual * test_mask
            terms = (train_mask, residual * train_mask, test_mask, error, error * error)
            sums = np.array(
                [np.add.reduceat(term, offsets, dtype=float) for term in terms]
            )
            local_totals = _compute_error_totals(
                *sums[:, ~is_partial & (sums[0] > 0)], penalty
            )
            model_sums.append(np.column_stack([sums[:, is_partial], local_totals]))

        ids = pa.array([*users[is_partial], None], pa.int64())
        keys = {
            "user_id": pa.concat_arrays([ids] * len(model_sums)),
            "model": np.arange(len(model_sums), dtype=np.int32).repeat(len(ids)),
        }
        yield pa.record_batch(keys | dict(zip(_SUM_COLUMNS, np.hstack(model_sums))))


def _compute_error_totals(
    train_n, train_sum, test_n, test_sum, test_sum_squares, penalty: float
) -> tuple[float, ...]:
    effect = train_sum / (train_n + penalty)
    sse = test_sum_squares - effect * (2 * test_sum - test_n * effect)
    return 1, 0, test_n.sum(), 0, sse.sum()


def _to_float_arrays(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy().astype(float) for name in names]

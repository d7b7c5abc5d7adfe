"""Evaluate a fitted model on held-out ratings."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.numeric import sql_array, sql_double
from reelfit.models.additive import AdditiveModel
from reelfit.operators.checks import DataCheckError


class HeldOutError(NamedTuple):
    """Training and evaluation row counts, and the RMSE (``None`` if no rows were evaluated)."""

    n_fit: int
    n_eval: int
    rmse: float | None

    @classmethod
    def from_squares(
        cls, n_fit: int, n_eval: int = 0, sse: float = 0.0
    ) -> HeldOutError:
        """Build from a sum of squared errors, clamped at zero as rounding can make it negative."""
        return cls(n_fit, n_eval, math.sqrt(max(sse, 0.0) / n_eval) if n_eval else None)


def residual_sum_of_squares_sql(
    effect: str, n: str, total: str, sum_squares: str
) -> str:
    """Return SQL for the sum of squares of ``n`` values after subtracting ``effect`` from each."""
    return f"({sum_squares} - {effect} * (2 * {total} - {n} * {effect}))"


def validate(model: AdditiveModel, held_out: DataFrame) -> HeldOutError:
    """Compute the model's error over all held-out ratings.

    Raises ``DataCheckError`` if a rating has no prediction, as dropping it would understate
    the error.
    """
    totals = model.errors(held_out).selectExpr(
        "count(1)", "count(error)", "sum(error * error)"
    )
    n_rows, n_scored, sse = totals.first()
    if n_scored < n_rows:
        raise DataCheckError(
            f"{n_rows - n_scored} of {n_rows} held-out ratings got no prediction"
        )
    return HeldOutError.from_squares(model.n, n_rows, sse)


def with_stage_errors(
    model: AdditiveModel, ratings: DataFrame, output_col: str
) -> DataFrame:
    """Add an array of residuals: after the global mean, then after each stage.

    Ratings without a prediction are dropped.
    """
    terms = [
        f"rating - {sql_double(model.mean)}",
        *(stage.effect for stage in model.stages),
    ]
    errors_sql = sql_array(
        " - ".join(terms[:count]) for count in range(1, len(terms) + 1)
    )
    predictions = model.predict(ratings).dropna(subset="prediction")
    return predictions.select(*ratings.columns, F.expr(errors_sql).alias(output_col))


def compute_stage_gains(ratings: DataFrame) -> DataFrame:
    """Compute the MSE reduction between consecutive entries of the ``errors`` array.

    A user's errors are not independent, so the standard error is clustered by user.
    """
    gain = "pow(errors[step], 2) - pow(error, 2)"
    user_gains = (
        ratings.selectExpr(
            "*", "posexplode(slice(errors, 2, size(errors))) AS (step, error)"
        )
        .groupBy("step", "user_id")
        .agg(F.expr("count(1) AS n"), F.expr(f"sum({gain}) AS gain"))
    )
    mean = "(sum(gain) / sum(n))"
    variance = (
        f"var_samp(gain) - {mean} * (2 * covar_samp(gain, n) - {mean} * var_samp(n))"
    )
    return user_gains.groupBy("step").agg(
        F.expr("sum(n) AS n_test"),
        F.expr(f"{mean} AS mse_gain"),
        F.expr(f"sqrt(count(1) * abs({variance})) / sum(n) AS standard_error"),
    )

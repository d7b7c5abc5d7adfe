"""Numeric helpers shared by the model and ranking code."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Round scores before comparing so floating-point summation order does not affect rankings.
SCORE_DECIMALS = 9


def rmse(error: Column) -> Column:
    """Return an aggregate expression for root mean squared error, ignoring nulls."""
    return F.sqrt(F.avg(error * error))


def order_by_score_desc(score_col: str, tiebreak_col: str = "movie_id") -> list[Column]:
    """Return sort keys for score descending, then ``tiebreak_col`` ascending, with nulls last."""
    return [F.round(score_col, SCORE_DECIMALS).desc(), F.asc_nulls_last(tiebreak_col)]


def order_by_score_asc(score_col: str, tiebreak_col: str = "movie_id") -> list[Column]:
    """Return sort keys for the exact reverse of :func:`order_by_score_desc`."""
    return [F.round(score_col, SCORE_DECIMALS).asc(), F.desc_nulls_first(tiebreak_col)]


def floor_power_of_two(count_col: str) -> Column:
    """Round a positive count down to the nearest power of two."""
    return F.expr(f"shiftleft(1L, length(bin({count_col})) - 1)")


def sql_double(value: float | None) -> str:
    """Format a value as a SQL double literal without losing precision."""
    if value is None:
        return "double(NULL)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def sql_array(items: Iterable[object]) -> str:
    """Format expressions as a SQL array. Large arrays are much faster to build as SQL strings."""
    return f"array({', '.join(map(str, items))})"


def sql_struct(**fields: object) -> str:
    """Format named expressions as a SQL struct."""
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )

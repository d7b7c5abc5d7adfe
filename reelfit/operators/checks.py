"""Data quality checks that jobs run on their output before publishing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataCheckError(RuntimeError):
    """Raised when a result violates a constraint that downstream consumers rely on."""


def require_known_ids(held_out: DataFrame, train: DataFrame) -> None:
    """Raise ``DataCheckError`` if any user or movie in ``held_out`` is missing from ``train``."""
    stack_ids_sql = "stack(2, true, user_id, false, movie_id) AS (is_user, id)"
    n_missing = (
        held_out.selectExpr(stack_ids_sql, "false AS known")
        .unionByName(train.selectExpr(stack_ids_sql, "true AS known"))
        .groupBy("is_user", "id")
        .agg(F.bool_or("known").alias("known"))
        .where("NOT known")
        .count()
    )
    if n_missing:
        raise DataCheckError(
            f"{n_missing} held-out users or films are missing from the fitted rows"
        )


def require_unique(df: DataFrame, *key_cols: str) -> None:
    n_duplicate_keys = df.groupBy(*key_cols).count().where("count > 1").count()
    if n_duplicate_keys:
        raise DataCheckError(
            f"{n_duplicate_keys} values of {', '.join(key_cols)} occur more than once"
        )

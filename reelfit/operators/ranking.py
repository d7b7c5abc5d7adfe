"""Ranks and running totals that avoid moving a whole table or group to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfit.functions.numeric import sql_array
from reelfit.runtime.scratch import materialize_with_metrics

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def with_position(
    df: DataFrame, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number. ``order_by`` must define a total order."""
    sorted_df, offset_sql = _materialize_sorted_ranges(df, order_by, weight="1")
    position = F.expr(f"{offset_sql} + (_row & {(1 << _ROW_BITS) - 1}) + 1")
    return sorted_df.withColumn(output_col, position).drop("_range", "_row")


def with_running_total(
    df: DataFrame, order_by: Order, count_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``count_col``, including the current row."""
    sorted_df, offset_sql = _materialize_sorted_ranges(df, order_by, weight=count_col)
    partition_cumsum = F.sum(count_col).over(
        Window.partitionBy("_range").orderBy("_row")
    )
    return sorted_df.withColumn(output_col, F.expr(offset_sql) + partition_cumsum).drop(
        "_range", "_row"
    )


def top_k(
    df: DataFrame, order_by: Order, k: int, output_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1."""
    return with_position(df.orderBy(*order_by).limit(max(k, 0)), order_by, output_col)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Only each partition's top ``k`` rows per group reach the final ranking. Spark applies this
    optimization automatically for a small ``k``; a larger one needs an explicit pre-filter.
    """

    def select_top_rows(
        candidates_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(output_col, row_number).where(
            F.col(output_col) <= k
        )

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        tagged_df = df.withColumn("_task", F.spark_partition_id())
        df = select_top_rows(tagged_df, [*group_cols, "_task"]).drop(
            "_task", output_col
        )
    return select_top_rows(df, group_cols).withColumn(
        output_col, F.col(output_col).cast("long")
    )


def _materialize_sorted_ranges(
    df: DataFrame, order_by: Order, weight: str
) -> tuple[DataFrame, str]:
    """Materialize ``df`` in sorted range partitions and return it with SQL for their offsets.

    An offset sums ``weight`` over all earlier partitions. Only one sum per partition is collected.
    """
    numbered_df = df.orderBy(*order_by).selectExpr(
        "*", "spark_partition_id() AS _range", "monotonically_increasing_id() AS _row"
    )
    sorted_df, metrics = materialize_with_metrics(numbered_df, last_range="max(_range)")
    if not metrics["last_range"]:
        return sorted_df, "0L"
    partition_totals = dict(
        sorted_df.groupBy("_range").agg(F.expr(f"sum({weight})")).collect()
    )
    weights = (
        partition_totals.get(partition_id, 0)
        for partition_id in range(metrics["last_range"])
    )
    offsets = sql_array(f"{offset}L" for offset in accumulate(weights, initial=0))
    return sorted_df, f"{offsets}[_range]"

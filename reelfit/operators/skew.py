"""Data skew mitigation: keep tasks balanced when a few keys account for much of the data."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reelfit.runtime.session import shuffle_partitions, create_small_dataframe

SAMPLE_FRACTION = 0.01

# A key is hot from 1/4 of the average partition size, and is salted into buckets of 1/16 of it.
_HOT_KEYS_PER_PARTITION = 4
_SALTS_PER_PARTITION = 16
_MIN_COUNT = 16

_RANGE_CHUNK_SIZE = 1024
_SKETCH_TASKS_PER_ROOT = 8
_ORDER_PRESERVING_NODES = {
    "Relation",
    "LocalRelation",
    "Range",
    "Project",
    "Filter",
    "Generate",
    "Union",
}


class HotKeys:
    """The keys with too many rows for one task, and the number of salt buckets for each.

    Hot keys affect only partitioning, never results. Thresholds are relative to the average
    partition size, so there are at most four hot keys per partition, and all of them are salted.
    They are computed lazily and cached.
    """

    def __init__(self, counts_df: DataFrame, key: Sequence[str], count: str):
        """``counts_df`` has one row per key, with its row count in the column named by ``count``."""
        self.key = tuple(key)
        self._hash = key_hash(counts_df, key)
        self._counts = counts_df.select(
            self._hash.alias("_key_hash"), F.col(count).alias("n")
        )

    @classmethod
    def sampled(cls, df: DataFrame, key: Sequence[str]) -> HotKeys:
        """Estimate hot keys from a sample when exact counts are unavailable. Costs one scan."""
        sample_df = df.select(*key).sample(SAMPLE_FRACTION, seed=0)
        return cls(sample_df.groupBy(*key).agg(F.count("*").alias("_n")), key, "_n")

    def __len__(self) -> int:
        return len(self._pieces)

    def salted(self, df: DataFrame, row_number_col: str | None = None) -> DataFrame:
        """Add ``_salt``: the row's salt bucket for hot keys, and 0 for all other keys.

        ``row_number_col`` names an existing column from :func:`with_row_number`, if there is one.
        """
        if row_number_col is None:
            df = with_row_number(df, "_salt")
            row_number_col = "_salt"
        with_buckets_df = self._with_pieces(df)
        return with_buckets_df.withColumn(
            "_salt", F.pmod(F.hash(row_number_col), "_n_pieces")
        ).drop("_n_pieces")

    def replicated(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's row for every ``_salt`` that :meth:`salted` can assign."""
        salts = F.explode(F.sequence(F.lit(0), F.col("_n_pieces") - 1))
        return self._with_pieces(df).withColumn("_salt", salts).drop("_n_pieces")

    def flagged(self, df: DataFrame, output_col: str) -> DataFrame:
        return (
            self._with_pieces(df)
            .withColumn(output_col, F.col("_n_pieces") > 1)
            .drop("_n_pieces")
        )

    @cached_property
    def _pieces(self) -> list:
        n_partitions = shuffle_partitions(self._counts.sparkSession)
        relative_size = (
            n_partitions * F.col("n") / self._counts.agg(F.sum("n")).scalar()
        )
        candidates_df = self._counts.where(F.col("n") >= _MIN_COUNT).withColumn(
            "shares", relative_size
        )
        n_buckets = F.ceil(F.col("shares") * _SALTS_PER_PARTITION)
        hot_keys_df = candidates_df.where(
            F.col("shares") * _HOT_KEYS_PER_PARTITION >= 1
        )
        return hot_keys_df.select("_key_hash", n_buckets).collect()

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        if not self._pieces:
            return df.withColumn("_n_pieces", F.lit(1))
        buckets_df = create_small_dataframe(
            df.sparkSession, self._pieces, "_key_hash long, _n_pieces int"
        )
        joined_df = df.join(
            F.broadcast(buckets_df), self._hash == F.col("_key_hash"), "left"
        )
        return joined_df.withColumn(
            "_n_pieces", F.coalesce("_n_pieces", F.lit(1))
        ).drop("_key_hash")


def key_hash(df: DataFrame, key: Sequence[str]) -> Column:
    """Hash the key after casting to its types in ``df``, so narrower types hash identically."""
    return F.xxhash64(*(F.col(name).try_cast(df.schema[name].dataType) for name in key))


def has_deterministic_order(df: DataFrame) -> bool:
    """Return whether row order is guaranteed to be the same on task retry, as in a plain scan."""
    plan = df._jdf.queryExecution().analyzed().toString()
    return (
        set(re.findall(r"^[ :+-]*(\w+)", plan, re.MULTILINE)) <= _ORDER_PRESERVING_NODES
    )


def with_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Assign every row, including exact duplicates, a unique number that is stable on task retry.

    Rows read directly from files have a deterministic order and are numbered as is. After a
    shuffle only a partition's contents are deterministic, so it is first sorted by content. The
    order of exact duplicates remains undefined, but this is harmless: any ordering of them
    produces the same numbered rows.
    """
    ordered_df = (
        df
        if has_deterministic_order(df)
        else df.sortWithinPartitions(*_content_order(df))
    )
    return ordered_df.withColumn(output_col, F.monotonically_increasing_id())


def cluster_by(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by key, salting hot keys and flagging their rows as ``scattered``.

    Useful before an aggregation whose state is much wider than its input rows: the narrow rows
    are shuffled, and the wide state is then almost fully aggregated on the map side.
    """
    hot_keys = HotKeys.sampled(df, key)
    return hot_keys.flagged(
        hot_keys.salted(df).repartition(*key, "_salt").drop("_salt"), "scattered"
    )


def repartition_for_parallelism(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a small materialized table across all cores before expensive per-row work.

    A table that already has more partitions than the cluster has cores is not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > n_cores:
        return df
    hashed_df = df.withColumn("_slot", F.hash(*columns, F.spark_partition_id()))
    return hashed_df.repartition(n_cores, "_slot").drop("_slot")


def coalesce_for_sketch(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Coalesce ``df`` into fewer, larger partitions than ``source_df`` has, without a shuffle.

    Every task sends its sketch to a single merge task. Scaling the task count with the square
    root of the input size balances read and merge costs. Parallelism is not reduced for a small
    input or on a cluster that is still waiting for its executors.
    """
    n_splits = max(source_df.rdd.getNumPartitions(), 1)
    return df.coalesce(math.ceil(_SKETCH_TASKS_PER_ROOT * math.sqrt(n_splits)))


def explode_range(
    df: DataFrame, start_sql: str, end_sql: str, output_col: str
) -> DataFrame:
    """Repeat each row for every integer from ``start_sql`` to ``end_sql``, inclusive.

    Ranges are split into chunks and shuffled, so a long range is expanded by many tasks and no
    array grows beyond the square root of its length.
    """
    chunk_size = (
        f"greatest({_RANGE_CHUNK_SIZE}L, ceil(sqrt(({end_sql}) - ({start_sql}))))"
    )
    chunks_df = df.where(f"{start_sql} <= {end_sql}").selectExpr(
        "*",
        f"explode(sequence(bigint({start_sql}), bigint({end_sql}), {chunk_size})) AS _start",
    )
    explode_sql = f"explode(sequence(_start, least(_start + {chunk_size} - 1, {end_sql}))) AS {output_col}"
    # Set the partition count explicitly, or AQE would coalesce the chunks before they are exploded.
    n_partitions = shuffle_partitions(df.sparkSession)
    repartitioned_df = chunks_df.repartition(
        n_partitions, *_integral_columns(chunks_df)
    )
    return repartitioned_df.selectExpr("*", explode_sql).drop("_start")


def _content_order(df: DataFrame) -> list[Column]:
    """Return sort keys that totally order distinct rows, almost always by the leading hash alone.

    Floating-point columns are compared, not hashed. A value recomputed with a different last bit
    then keeps its position, whereas a hash would move it and renumber all the rows in between.
    """
    exact_cols, float_cols = [], []
    for field in df.schema:
        column = F.col(f"`{field.name.replace('`', '``')}`")
        type_tokens = set(re.findall(r"\w+", field.dataType.json()))
        sortable_col = (
            F.to_json(F.struct(column)) if type_tokens & {"map", "variant"} else column
        )
        (float_cols if type_tokens & {"float", "double"} else exact_cols).append(
            sortable_col
        )
    # The hash skips nulls, so it cannot distinguish (1, null) from (null, 1).
    return [F.xxhash64(F.lit(0), *exact_cols), *exact_cols, *float_cols]


def _integral_columns(df: DataFrame) -> list[str]:
    """Return integral columns to partition by. Doubles can differ slightly when recomputed."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]

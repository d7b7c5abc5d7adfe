"""Join ratings with large movie and user tables while shuffling the ratings only once.

A standard join shuffles the ratings by movie, and a subsequent per-user aggregation shuffles
nearly every row again. Here the narrow rating rows are partitioned once into a few large user
blocks. Each user row is sent to its block, and each movie row is replicated once to every block
with a rating for it. Per-user sums then complete map-side, and each movie has one partial sum
per block.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.numeric import sql_array
from reelfit.operators.lookup import Lookup, attach, can_broadcast, join_on_key
from reelfit.operators.skew import HotKeys, cluster_by, key_hash
from reelfit.runtime.scratch import persist_on_disk

# Fewer blocks mean less replication of movie rows, but a task holds all movies of its block.
# These sizes suit about a dozen values per movie and user, and a single value, respectively.
ROWS_PER_BLOCK = 6_000_000
ROWS_PER_NARROW_BLOCK = 32_000_000
# An additive fit holds two values per movie and the user effects at the same time.
ROWS_PER_FIT_BLOCK = ROWS_PER_NARROW_BLOCK // 2

_MIN_ROWS_PER_BLOCK = 50_000

# Maximum table size per block for a hash join. Larger tables use sort-merge, which can spill.
_HASH_TABLE_BYTES = 300 << 20


def rows_per_hash_join_block(films: Lookup) -> int:
    """Return a block size small enough to hash join ``films``, which preserves row order."""
    if films.n_bytes <= _HASH_TABLE_BYTES:
        return ROWS_PER_BLOCK
    return min(
        ROWS_PER_BLOCK, math.ceil(films.n_rows * _HASH_TABLE_BYTES / films.n_bytes)
    )


class UserBlocks:
    """About ``n_rows`` rows with ``user_id`` and ``movie_id``, partitioned into blocks by user.

    A block is one partition. Its ID is the ``_salt`` of every join, so a hot movie is spread
    across the blocks of its users. A hot user's rows are split across several blocks. Blocks are
    materialized on first use and released when the scratch scope or ``with`` statement exits.

    ``in_order`` pre-sorts blocks by user, so :meth:`by_user` avoids sorting the wider joined rows.
    """

    def __init__(
        self,
        df: DataFrame,
        n_rows: int,
        rows_per_block: int = ROWS_PER_BLOCK,
        in_order: bool = False,
    ):
        cores = df.sparkSession.sparkContext.defaultParallelism
        target_blocks = cores * math.ceil((n_rows + 1) / (cores * rows_per_block))
        self._n_blocks = min(
            target_blocks, math.ceil((n_rows + 1) / _MIN_ROWS_PER_BLOCK)
        )
        self._source = df
        self._sizes = n_rows, rows_per_block
        self._kept: list[DataFrame] = []
        self._in_order = in_order
        self._is_small = can_broadcast(df, n_rows)

    def __enter__(self) -> UserBlocks:
        return self

    def __exit__(self, *_) -> None:
        while self._kept:
            self._kept.pop().unpersist()

    @property
    def columns(self) -> list[str]:
        return self._source.columns

    @cached_property
    def rows(self) -> DataFrame:
        """The partitioned rows, with the block ID in ``_salt``."""
        source, hot_keys = self._source, self._hot
        salted = (
            hot_keys.salted(source)
            if hot_keys
            else source.withColumn("_salt", F.lit(0))
        )
        partitioned = self._deal(salted)
        return self._keep(
            partitioned.sortWithinPartitions("user_id")
            if self._in_order
            else partitioned
        )[0]

    def where(self, condition: Column) -> UserBlocks:
        """Filter rows without repartitioning. Joins replicate only the movies the subset needs.

        Unless the input is small, blocks are materialized now so subsets can be used concurrently.
        """
        subset = UserBlocks(self._source.where(condition), *self._sizes, self._in_order)
        subset._kept = self._kept
        if not self._is_small:
            subset.rows, subset._hot = self.rows.where(condition), self._hot
        return subset

    def attach(self, *lookups: Lookup) -> DataFrame:
        """Inner join user or movie lookups, skipping partitioning if all inputs are small."""
        if self._is_small and all(lookup.is_small for lookup in lookups):
            return attach(self._source, *lookups, how="inner")
        return self.joined(*lookups).drop("_salt")

    def joined(self, *lookups: Lookup) -> DataFrame:
        """Like :meth:`attach`, but always partition into blocks and keep ``_salt``."""
        df = self.rows
        for lookup in lookups:
            if lookup.is_small and "_salt" not in lookup.key:
                df = attach(df, lookup, how="inner")
            else:
                df = join_on_key(
                    df, self._delivered(lookup), lookup, "inner", salted=True
                )
        return df

    def stocked(self, films: Lookup) -> Lookup:
        """Prepare a movie lookup for repeated joins, so a large one is replicated only once."""
        if self._is_small or films.is_small:
            return films
        return Lookup.over(self._keep(self._copies(films))[0], *films.key, "_salt")

    def sum_by_user(self, films: Lookup, **terms: Sequence[str]) -> Lookup:
        """Aggregate by user into a lookup that joins with these blocks without another shuffle.

        Each keyword names an array column of its SQL terms, summed over a user's rows joined
        with ``films``. Only the partial sums of users who span blocks are shuffled, then merged
        and broadcast back to their blocks.
        """
        if self._is_small:
            return Lookup.build(
                self.attach(films)
                .groupBy("user_id")
                .agg(*_array_sum_aggregates(terms)),
                "user_id",
            )
        user_sums, _ = self._keep(
            self.joined(films)
            .groupBy("user_id", "_salt")
            .agg(*_array_sum_aggregates(terms))
        )
        if self._hot:
            merge_terms = {
                f"_{name}": [f"{name}[{i}]" for i in range(len(terms[name]))]
                for name in terms
            }
            partial_sums = self._hot.flagged(user_sums, "scattered").where("scattered")
            totals = partial_sums.groupBy(F.col("user_id").alias("_user_id")).agg(
                *_array_sum_aggregates(merge_terms)
            )
            joined = user_sums.join(
                F.broadcast(totals), F.expr("user_id <=> _user_id"), "left"
            )
            total_exprs = (f"coalesce(_{name}, {name}) AS {name}" for name in terms)
            user_sums = joined.selectExpr("user_id", "_salt", *total_exprs)
        return Lookup.over(user_sums, "user_id", "_salt")

    def by_user(self, films: Lookup) -> DataFrame:
        """Join the rows with ``films`` and sort by user within each partition.

        The ``scattered`` column flags users who may span multiple partitions.
        """
        if self._is_small and films.is_small:
            df = attach(cluster_by(self._source, "user_id"), films, how="inner")
        else:
            df = self._hot.flagged(self.attach(films), "scattered")
        return df.sortWithinPartitions("user_id")

    def count_users(self, joined: DataFrame, group_col: str) -> DataFrame:
        """Compute the exact distinct ``n_users`` per ``group_col`` in the output of :meth:`joined`.

        Users are counted per block, so no task holds more than one block's users. Only the IDs
        of the few users who span blocks are shuffled.
        """
        users = self._hot.flagged(
            joined.select("_salt", group_col, "user_id").distinct(), "scattered"
        )
        local_count = F.expr("count(if(scattered, NULL, user_id))")
        salted_count = F.expr("count(DISTINCT if(scattered, user_id, NULL))")
        return users.groupBy(group_col).agg(
            (local_count + salted_count).alias("n_users")
        )

    @cached_property
    def _hot(self) -> HotKeys:
        return HotKeys.sampled(self._source, ["user_id"])

    @cached_property
    def _routes(self) -> tuple[DataFrame, int]:
        """The routing table of distinct (movie, block) pairs, and its row count."""
        routes = self.rows.select("movie_id", "_salt").distinct()
        partitioned = routes.repartition(self._n_blocks, "movie_id")
        # Sorting by ID improves shuffle compression.
        return self._keep(partitioned.sortWithinPartitions("movie_id"))

    def _delivered(self, lookup: Lookup) -> DataFrame:
        """Co-partition a lookup with the blocks, unless it is already keyed by ``_salt``."""
        if "_salt" in lookup.key:
            return self._hinted(lookup.rows, lookup, lookup.n_rows)
        if lookup.key == ("user_id",):
            replicated = self._hot.replicated(lookup.rows).where(
                F.col("_salt") < self._n_blocks
            )
            return self._hinted(self._deal(replicated), lookup, lookup.n_rows)
        return self._hinted(self._copies(lookup), lookup, self._routes[1])

    def _copies(self, lookup: Lookup) -> DataFrame:
        """Replicate each movie row to every block that has a rating for it."""
        routes, _ = self._routes
        movies = lookup.rows.repartition(self._n_blocks, "movie_id")
        replicated = join_on_key(
            routes, self._hinted(movies, lookup, lookup.n_rows), lookup, "inner"
        )
        return replicated.repartitionById(self._n_blocks, "_salt")

    def _deal(self, salted: DataFrame) -> DataFrame:
        """Partition by user hash plus salt, which spreads a hot user over consecutive blocks."""
        base_block = F.pmod(key_hash(self._source, ["user_id"]), F.lit(self._n_blocks))
        block = ((base_block + F.col("_salt")) % self._n_blocks).cast("int")
        return salted.withColumn("_salt", block).repartitionById(
            self._n_blocks, "_salt"
        )

    def _hinted(self, df: DataFrame, lookup: Lookup, n_rows: int) -> DataFrame:
        bytes_per_block = (
            lookup.n_bytes * n_rows / max(lookup.n_rows, 1) / self._n_blocks
        )
        return df.hint(
            "shuffle_hash" if bytes_per_block <= _HASH_TABLE_BYTES else "merge"
        )

    def _keep(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Persist and count ``df``. Spark only uses its partitioning once it is materialized."""
        self._kept.append(persist_on_disk(df))
        return self._kept[-1], self._kept[-1].count()


def _array_sum_aggregates(terms: Mapping[str, Sequence[str]]) -> list[Column]:
    """Build one array column per name, holding the sum of each of its SQL terms."""
    return [
        F.expr(sql_array(f"sum({term})" for term in terms[name])).alias(name)
        for name in terms
    ]

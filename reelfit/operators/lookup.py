"""Many-to-one joins that handle large lookup tables and skewed join keys.

A :class:`Lookup` tracks its measured size. Small lookups use a broadcast join. Large ones use a
shuffle join, with the rows of hot keys salted across all partitions.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from reelfit.operators.skew import (
    HotKeys,
    has_deterministic_order,
    key_hash,
    with_row_number,
)
from reelfit.runtime.files import Location
from reelfit.runtime.scratch import materialize_with_metrics
from reelfit.runtime.session import shuffle_partitions

BROADCAST_CONFIG_KEY = "spark.reelfit.broadcastBytes"

# Spark's own threshold applies to compressed files, whereas lookups are measured in memory.
_BROADCAST_THRESHOLD_FACTOR = 6
_HASH_TABLE_BYTES = 64 << 20
_KEYS_PER_WORD = 6
_MAX_KEYS_PER_WORD = 40
_SLOT_BYTES = 8
_SUMMARY_FILE = "_lookup.json"
_ROW_NUMBER = "_row_number"


class Lookup:
    """A materialized table with one row per key, plus size metrics. Null is a valid key."""

    def __init__(
        self,
        df: DataFrame,
        key: tuple[str, ...],
        measured: dict[str, Any],
        hot_keys: HotKeys | None = None,
    ):
        self.rows = df
        self.key = key
        self.measured = measured
        self.hot_keys = hot_keys

    @classmethod
    def build(cls, df: DataFrame, *key: str, **aggregates: str) -> Lookup:
        """Materialize ``df``, recording its size and any named SQL aggregates in ``measured``."""
        materialized_df, metrics = materialize_with_metrics(
            df, **_size_aggregates(df, key), **aggregates
        )
        return cls(materialized_df, key, metrics)

    @classmethod
    def over(cls, df: DataFrame, *key: str) -> Lookup:
        """Wrap an already materialized table, computing its size metrics without copying it."""
        aggregates = [
            f"{sql} AS `{name}`" for name, sql in _size_aggregates(df, key).items()
        ]
        return cls(df, key, df.selectExpr(*aggregates).first().asDict())

    @classmethod
    def load(cls, directory: Location) -> Lookup:
        summary = (directory / _SUMMARY_FILE).read_json()
        df = directory.spark.read.schema(summary["schema"]).parquet(directory.path)
        return cls(df, tuple(summary["key"]), summary["measured"])

    def save(self, directory: Location) -> None:
        """Write the table and its size metrics, so it can be loaded without a scan."""
        schema = directory.write_table(self.rows).schema.toDDL()
        summary = {"schema": schema, "key": self.key, "measured": self.measured}
        (directory / _SUMMARY_FILE).write_json(summary)

    @property
    def n_rows(self) -> int:
        return self.measured["_rows"]

    @property
    def n_bytes(self) -> int:
        columns = self.rows.columns
        variable_bytes = sum(
            self.measured.get(f"_bytes_{column}") or 0 for column in columns
        )
        return self.n_rows * _SLOT_BYTES * (len(columns) + 1) + variable_bytes

    @property
    def is_small(self) -> bool:
        """Whether the table can be broadcast. Always false if auto broadcast is disabled."""
        return self.n_bytes <= _broadcast_limit(self.rows.sparkSession)

    def select(self, *columns: str | Column) -> Lookup:
        """Project the key plus the given columns or numeric expressions derived from them."""
        return Lookup(
            self.rows.select(*self.key, *columns),
            self.key,
            self.measured,
            self.hot_keys,
        )

    def part(self, subset_df: DataFrame) -> Lookup:
        """Wrap a subset keyed by its first column, using the full size as an upper bound."""
        return Lookup(subset_df, (subset_df.columns[0],), self.measured)

    def counting(self, count_col: str) -> Lookup:
        """Derive hot keys without sampling, for joins with the rows that ``count_col`` counts."""
        return Lookup(
            self.rows, self.key, self.measured, HotKeys(self.rows, self.key, count_col)
        )

    def for_shuffle(self, hot_keys: HotKeys, sort: bool = False) -> DataFrame:
        """Prepare the lookup side of a shuffle join, adding ``_salt`` if any key is hot."""
        lookup_df = hot_keys.replicated(self.rows) if hot_keys else self.rows
        if sort:
            return lookup_df.hint("merge")
        fits_in_memory = self.n_bytes <= _HASH_TABLE_BYTES * shuffle_partitions(
            lookup_df.sparkSession
        )
        return lookup_df.hint("shuffle_hash") if fits_in_memory else lookup_df


def attach(
    fact_df: DataFrame, *lookups: Lookup, how: str = "left", sort: bool = False
) -> DataFrame:
    """Join each lookup to ``fact_df`` in turn; ``how`` is left, inner, left_semi or left_anti.

    Rows with a hot key are distributed evenly, even if they are exact duplicates in one partition.
    With ``sort``, shuffle joins use sort-merge and return rows in key order, so the lookup's
    columns compress very well when written.
    """
    joined_df = fact_df
    if not all(lookup.is_small for lookup in lookups) and has_deterministic_order(
        fact_df
    ):
        # Assign row numbers before the first join to avoid a sort.
        joined_df = with_row_number(fact_df, _ROW_NUMBER)
    for lookup in lookups:
        # Sample the original input where possible to avoid recomputing earlier joins.
        has_key = set(lookup.key) <= set(fact_df.columns)
        joined_df = _join(
            joined_df, lookup, how, sort, sample_from=fact_df if has_key else joined_df
        )
    return joined_df.drop(_ROW_NUMBER)


def apply_bloom_filter(fact_df: DataFrame, lookup: Lookup) -> DataFrame:
    """Drop most fact rows that have no match in a large lookup, before they are shuffled.

    Broadcasts a Bloom filter of four bytes per key as a table of 64-bit words. The filter is capped
    at the broadcast limit at the cost of more false positives, and skipped once it is ineffective.
    """
    return split_by_bloom_filter(fact_df, lookup)[0]


def split_by_bloom_filter(
    fact_df: DataFrame, lookup: Lookup
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that pass :func:`apply_bloom_filter` and those known to have no match."""
    max_words = _broadcast_limit(fact_df.sparkSession) // (3 * _SLOT_BYTES)
    n_words = min(lookup.n_rows // _KEYS_PER_WORD + 1, max_words)
    if lookup.is_small or lookup.n_rows > _MAX_KEYS_PER_WORD * n_words:
        return fact_df, fact_df.limit(0)
    hashed_key = key_hash(lookup.rows, lookup.key)
    word_index = F.pmod(F.shiftright(hashed_key, 18), F.lit(n_words))
    bit_positions = (
        F.shiftright(hashed_key, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = lookup.rows.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    candidates_df, unmatched_df = (
        fact_df.join(F.broadcast(bloom_df), might_contain, how)
        for how in ("semi", "anti")
    )
    return candidates_df, unmatched_df


def join_on_key(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    lookup: Lookup,
    how: str,
    salted: bool = False,
) -> DataFrame:
    """Join a caller-prepared ``lookup_df`` on the lookup's key, plus ``_salt`` if ``salted``."""
    operators = dict.fromkeys(
        lookup.key, "<=>" if lookup.measured["_null_keys"] else "="
    )
    if salted:
        operators["_salt"] = "="
    aliases = {column: f"_lookup_{column}" for column in operators}
    condition = F.expr(
        " AND ".join(
            f"{column} {op} {aliases[column]}" for column, op in operators.items()
        )
    )
    return fact_df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def can_broadcast(df: DataFrame, n_rows: int) -> bool:
    """Return whether ``n_rows`` rows of ``df`` can be broadcast, assuming numeric columns."""
    return n_rows * _SLOT_BYTES * (len(df.columns) + 1) <= _broadcast_limit(
        df.sparkSession
    )


def _broadcast_limit(spark: SparkSession) -> int:
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    default = _BROADCAST_THRESHOLD_FACTOR * threshold
    return (
        default
        if threshold < 0
        else int(spark.conf.get(BROADCAST_CONFIG_KEY, str(default)))
    )


def _join(
    fact_df: DataFrame, lookup: Lookup, how: str, sort: bool, sample_from: DataFrame
) -> DataFrame:
    key, hot_keys = lookup.key, lookup.hot_keys
    if lookup.is_small:
        lookup_df = F.broadcast(lookup.rows)
    else:
        hot_keys = HotKeys.sampled(sample_from, key) if hot_keys is None else hot_keys
        lookup_df = lookup.for_shuffle(hot_keys, sort)
        if hot_keys:
            if _ROW_NUMBER not in fact_df.columns:
                fact_df = with_row_number(fact_df, _ROW_NUMBER)
            salted_df = hot_keys.salted(fact_df, _ROW_NUMBER)
            return join_on_key(salted_df, lookup_df, lookup, how, salted=True).drop(
                "_salt"
            )
    return join_on_key(fact_df, lookup_df, lookup, how)


def _size_aggregates(df: DataFrame, key: tuple[str, ...]) -> dict[str, str]:
    has_null_key = " OR ".join(f"{column} IS NULL" for column in key)
    aggregates = {
        "_rows": "count(1)",
        "_null_keys": f"count(CASE WHEN {has_null_key} THEN 1 END)",
    }
    for field in df.schema:
        size_sql = _variable_bytes(f"`{field.name}`", field.dataType)
        if size_sql:
            aggregates[f"_bytes_{field.name}"] = f"sum({size_sql})"
    return aggregates


def _variable_bytes(column: str, data_type: DataType) -> str | None:
    """Return SQL for the variable-length bytes of a string, binary or flat array value."""
    if isinstance(data_type, StringType | BinaryType):
        return f"octet_length({column})"
    if not isinstance(data_type, ArrayType):
        return None
    element_type = data_type.elementType
    slots_per_element = (
        len(element_type) + 2 if isinstance(element_type, StructType) else 1
    )
    size_sql = f"{_SLOT_BYTES}L * (2 + {slots_per_element} * array_size({column}))"
    if isinstance(element_type, StringType):
        size_sql += f" + octet_length(array_join({column}, ''))"
    return size_sql

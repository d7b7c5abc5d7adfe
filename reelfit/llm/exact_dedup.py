"""Sort-based exact deduplication using native Spark expressions.

Normalised texts are range-partitioned on sampled boundaries into partitions of roughly equal row
count. Each partition is sorted by full content, spilling to disk if needed, and every row is
compared byte for byte with the previous one. Equality is never decided by a hash.

A boundary may fall inside a duplicate group, so even a heavily skewed group is spread across many
tasks. Groups that span partitions are merged afterwards, again by full content.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfit.llm.columns import ascii_lower, nest_columns, text_or_empty, unnest_columns
from reelfit.operators.lookup import Lookup, attach
from reelfit.runtime.scratch import materialize
from reelfit.runtime.session import shuffle_partitions

_SAMPLES_PER_RANGE = 40
_PREFIX_BYTES = 24
_CONTENT_KEY_CHARS = 2 * _PREFIX_BYTES + 16
_ID_ORDERS = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}


def mark_exact_duplicates(
    docs_df: DataFrame,
    keep: str = "smallest",
    normalize: Callable[[Column], Column] = ascii_lower,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and the normalised ``text_sha256`` to every row.

    Among rows whose texts are equal after ``normalize``, the one with the smallest or largest
    ``doc_id`` is marked as kept. ``columns`` selects the input columns to return (all by default).
    Result columns replace input columns of the same name.

    Null text is treated as empty, and texts are compared in full regardless of length. Null ids
    sort last. Ties on both text and id still keep exactly one row. Empty input gives empty output.
    """
    passthrough_cols = docs_df.columns if columns is None else columns
    runs_df = materialize(
        _build_sorted_runs(docs_df, keep, normalize, passthrough_cols)
    )
    marked_df = attach(runs_df, _merge_cross_partition_groups(runs_df, keep)).select(
        "row",
        F.coalesce("group_id", "run_id").alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        F.expr("starts_run AND leads_group IS NOT FALSE AS kept"),
        "text_sha256",
    )
    return unnest_columns(marked_df, "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs_df: DataFrame,
    keep: str = "smallest",
    normalize: Callable[[Column], Column] = ascii_lower,
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with their columns unchanged."""
    run_starts_df = _build_sorted_runs(docs_df, keep, normalize, docs_df.columns).where(
        "starts_run"
    )
    runs_df = materialize(
        run_starts_df.drop("text_sha256").withColumn("run_size", F.lit(1))
    )
    joined_df = attach(runs_df, _merge_cross_partition_groups(runs_df, keep))
    return joined_df.where("leads_group IS NOT FALSE").select("row.*")


def _build_sorted_runs(
    docs_df: DataFrame,
    keep: str,
    normalize: Callable[[Column], Column],
    columns: Sequence[str],
) -> DataFrame:
    if keep not in _ID_ORDERS:
        raise ValueError(f"keep must be one of {list(_ID_ORDERS)}, not {keep!r}")
    content = normalize(text_or_empty("row.text")).cast("binary").alias("content")
    row_struct = F.struct(*(F.col("row")[name].alias(name) for name in columns)).alias(
        "row"
    )
    # Recompute the content after the shuffle to avoid shuffling two copies of each text.
    partitioned_df = range_partition(nest_columns(docs_df), content).select(
        row_struct, "row.doc_id", content, "range", "at_splitter"
    )
    return _label_duplicate_runs(partitioned_df, keep)


def range_partition(df: DataFrame, content: Column) -> DataFrame:
    """Range-partition rows by ``content``, with one numbered range per partition.

    ``at_splitter`` is true for rows whose content may also appear in another partition.
    """
    keyed_df = df.withColumn("content", content).withColumn("key", _range_key())
    bounds = _sample_range_bounds(df, content, shuffle_partitions(df.sparkSession))
    bounds_array = F.array_remove(F.split(F.lit(",".join(bounds)), ","), "")
    steps = [1 << bit for bit in range(len(bounds).bit_length(), -1, -1)]

    def binary_search_step(acc: Column, step: Column) -> Column:
        should_advance = F.get(bounds_array, acc + step - 1) <= F.col("key")
        return F.when(should_advance, acc + step).otherwise(acc)

    def matches_bound(index: Column) -> Column:
        has_same_prefix = F.get(bounds_array, index).startswith(
            F.substring("key", 1, _CONTENT_KEY_CHARS)
        )
        return F.coalesce(has_same_prefix, F.lit(False))

    return (
        keyed_df.withColumn(
            "range", F.aggregate(F.lit(steps), F.lit(0), binary_search_step)
        )
        .withColumn(
            "at_splitter",
            matches_bound(F.col("range") - 1) | matches_bound(F.col("range")),
        )
        .drop("content", "key")
        .repartitionById(len(bounds) + 1, "range")
    )


def _range_key() -> Column:
    """Build a compact partition key from a content prefix and two tie-breakers.

    The first separates different texts with the same prefix. The second is a salt that spreads out
    duplicates of one text.
    """
    prefix = F.rpad(
        F.hex(F.substring("content", 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, " "
    )
    tie_breakers = (
        F.xxhash64("content"),
        F.xxhash64("row.doc_id", F.spark_partition_id()),
    )
    return F.concat(prefix, *(F.lpad(F.hex(value), 16, "0") for value in tie_breakers))


def _sample_range_bounds(df: DataFrame, content: Column, n_ranges: int) -> list[str]:
    """Return evenly spaced keys from a sample that scales with ``n_ranges``, not the row count."""
    fraction = min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(df.count(), 1))
    sample_df = (
        df.sample(fraction, seed=0).withColumn("content", content).select(_range_key())
    )
    keys = sorted(key for (key,) in sample_df.collect())
    return sorted({keys[len(keys) * i // n_ranges] for i in range(1, n_ranges) if keys})


def _label_duplicate_runs(partitioned_df: DataFrame, keep: str) -> DataFrame:
    """Number the runs of equal content in each partition and add each run's size and first id."""
    ordered_window = Window.partitionBy("range").orderBy(
        "content", _ID_ORDERS[keep]("doc_id")
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    starts_run = F.col("starts_run")
    return (
        partitioned_df.withColumn(
            "starts_run",
            ~F.equal_null("content", F.lag("content").over(ordered_window)),
        )
        .select(
            "row",
            "range",
            "starts_run",
            F.count_if(starts_run).over(running_window).alias("run"),
            F.last(F.when(starts_run, F.struct("doc_id")), True)
            .over(running_window)
            .alias("first"),
            F.sha2("content", 256).alias("text_sha256"),
            F.when(starts_run & F.col("at_splitter"), F.col("content")).alias(
                "split_content"
            ),
        )
        .withColumn("run_id", F.col("first.doc_id"))
        .drop("first")
        .withColumn("run_size", F.count("*").over(Window.partitionBy("range", "run")))
    )


def _merge_cross_partition_groups(runs_df: DataFrame, keep: str) -> Lookup:
    """Build a per-run lookup of totals for groups spanning partitions (about two rows per range)."""
    group_window = Window.partitionBy("split_content").orderBy(
        _ID_ORDERS[keep]("run_id"), "range"
    )
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_runs_df = runs_df.where("split_content IS NOT NULL").select(
        "range",
        "run",
        F.first("run_id").over(unbounded_window).alias("group_id"),
        F.sum("run_size").over(unbounded_window).alias("group_size"),
        (F.row_number().over(group_window) == 1).alias("leads_group"),
    )
    return Lookup.build(boundary_runs_df, "range", "run")

"""Change detection for upserting an incoming batch into a target table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.ratings import RATING_KEY_COLUMNS
from reelfit.operators.lookup import Lookup, attach, apply_bloom_filter


def get_latest_ratings(ratings: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per user and movie according to ``order_by``, with nulls lowest.

    Uses an aggregate, so it combines on the map side, supports streaming and ignores duplicates.
    """
    latest = F.max(F.struct(*order_by)).alias("latest")
    return (
        ratings.groupBy(*RATING_KEY_COLUMNS)
        .agg(latest)
        .select(*RATING_KEY_COLUMNS, "latest.*")
    )


def mark_unchanged(df: DataFrame) -> DataFrame:
    """Initialize the ``action`` column, which tracks changes made by upserts, to ``unchanged``."""
    return df.withColumn("action", F.lit("unchanged"))


def get_rows_to_upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    should_update: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the source rows that have a new key or should replace a target row.

    Both tables must be unique by key. ``should_update`` receives the source and target values as
    structs, in source column order. A row previously marked ``inserted`` keeps that action, so
    the result does not depend on how the source rows were batched.
    """
    values = F.struct(*(column for column in source_df.columns if column not in key))
    source_lookup = Lookup.build(source_df, *key)
    source_keys = source_lookup.select()
    # The join below is exact, so an approximate pre-filter is sufficient for a large batch.
    candidates_df = (
        attach(target_df, source_keys, how="left_semi")
        if source_keys.is_small
        else apply_bloom_filter(target_df, source_keys)
    )
    existing_df = candidates_df.select(*key, values.alias("earlier"), "action")
    is_new = F.isnull("action")
    action = F.when(is_new | (F.col("action") == "inserted"), "inserted").otherwise(
        "updated"
    )
    return (
        source_lookup.rows.join(existing_df, list(key), "left")
        .where(is_new | should_update(values, F.col("earlier")))
        .select(*source_df.columns, action.alias("action"))
    )

"""Test that block-partitioned ratings join large user and movie tables without being reshuffled."""

import pytest

from reelfit.operators import blocks as blocks_module
from reelfit.operators.blocks import UserBlocks
from reelfit.operators.lookup import Lookup
from reelfit.runtime.scratch import scratch_scope
from tests.compare import assert_same_rows, max_partition_fraction, get_physical_plan

N_ROWS = 20_000


@pytest.fixture
def ratings(spark, no_broadcasts, small_blocks):
    """Yield skewed ratings: half are duplicates of one row, and some others have null join keys."""
    with scratch_scope():
        yield spark.range(N_ROWS).selectExpr(
            "if(id % 2 = 0, 7, nullif(pmod(xxhash64(id, 1), 900), 0)) AS user_id",
            "if(id % 2 = 0, 42, nullif(pmod(xxhash64(id, 2), 200), 0)) AS movie_id",
        )


@pytest.mark.parametrize("hash_table_bytes", [1 << 30, 0], ids=["hashed", "sorted"])
def test_block_join_matches_regular_join(spark, ratings, monkeypatch, hash_table_bytes):
    monkeypatch.setattr(blocks_module, "_HASH_TABLE_BYTES", hash_table_bytes)
    users_df = spark.range(800).selectExpr(
        "int(nullif(id, 0)) AS user_id", "id AS of_user"
    )
    movies_df = spark.range(150).selectExpr(
        "nullif(id, 0) AS movie_id", "id AS of_film"
    )
    lookups = (Lookup.build(users_df, "user_id"), Lookup.build(movies_df, "movie_id"))
    joined_df = UserBlocks(ratings, N_ROWS).attach(*lookups)

    reference_df = ratings.selectExpr(
        "*", "nvl(user_id, 0) AS of_user", "nvl(movie_id, 0) AS of_film"
    )
    assert_same_rows(joined_df, reference_df.where("of_user < 800 AND of_film < 150"))
    assert (
        "Exchange" not in get_physical_plan(joined_df).partition("InMemoryTableScan")[0]
    )
    assert max_partition_fraction(joined_df) < 2 / spark.sparkContext.defaultParallelism


def test_blocks_of_same_input_are_unpersisted_independently(ratings):
    persisted_df = UserBlocks(ratings, N_ROWS).rows
    with UserBlocks(ratings, N_ROWS) as scoped_blocks:
        unpersisted_df = scoped_blocks.rows
    assert persisted_df.storageLevel.useDisk and not unpersisted_df.storageLevel.useDisk

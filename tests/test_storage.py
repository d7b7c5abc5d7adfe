"""Tests for scratch tables, dataset versioning and incremental tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reelfit.operators.checks import DataCheckError, require_known_ids, require_unique
from reelfit.operators.lookup import Lookup
from reelfit.runtime.parallel import run_in_parallel
from reelfit.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_step,
    scratch_scope,
    shared_folder,
)
from reelfit.runtime.session import create_small_dataframe
from reelfit.sources import incremental
from reelfit.sources.incremental import AppendTable, KeyedTable
from reelfit.sources.store import Store
from tests.compare import tuples
from tests.stops import stop_at


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


@pytest.fixture
def ten_buckets(spark, store, monkeypatch) -> KeyedTable:
    """Return a ten-bucket table of ids 0-99 with value 0 that compacts after every upsert."""
    monkeypatch.setattr(incremental, "ROWS_PER_BUCKET", 10)
    table = KeyedTable(store, "table", "id", compact_after=1)
    table.upsert(create_constant_value_df(spark, range(100), 0))
    return table


def get_input_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def create_constant_value_df(spark, ids, value: int):
    return create_small_dataframe(
        spark, [(key, value) for key in ids], "id long, value long"
    )


def n_buckets_written(store: Store) -> int:
    return sum(
        name.startswith("_bucket=")
        for name in store.current("table/snapshots").children()
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        outer_dir = get_input_dir(materialize(spark.range(3)))
        with pytest.raises(ZeroDivisionError), scratch_scope():
            [inner_dir] = run_in_parallel(
                spark, lambda: get_input_dir(materialize(spark.range(3)))
            )
            assert inner_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
            raise ZeroDivisionError
        assert outer_dir.exists() and not inner_dir.exists()
    assert not outer_dir.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_materialize_with_metrics_handles_empty_dataframe(spark):
    empty_df = spark.range(9).where("id < 0").groupBy("id").count()
    df, metrics = materialize_with_metrics(empty_df, n="count(1)", most="max(count)")
    assert df.isEmpty() and metrics == {"n": 0, "most": None}


def test_write_publishes_new_version_without_modifying_previous(spark, store):
    previous_df = store.write("numbers", spark.range(2))
    store.write("numbers", spark.range(5))
    assert (previous_df.count(), store.read("numbers").count()) == (2, 5)


def test_tables_that_fail_validation_are_not_published(spark, store):
    def check_unique_ids(tables):
        require_unique(tables["b"], "id")

    store.write_together(
        "pair", {"a": spark.range(1), "b": spark.range(2)}, check_unique_ids
    )
    duplicates_df = spark.range(2).union(spark.range(1))
    with pytest.raises(DataCheckError):
        store.write_together(
            "pair", {"a": spark.range(7), "b": duplicates_df}, check_unique_ids
        )
    assert (store.read("pair", "a").count(), store.read("pair", "b").count()) == (1, 2)
    with pytest.raises(FileNotFoundError):
        store.read("other")


def test_require_known_ids_checks_users_and_movies_separately(spark):
    def create_pairs_df(*rows):
        return create_small_dataframe(spark, rows, "user_id long, movie_id long")

    require_known_ids(create_pairs_df((1, 20)), create_pairs_df((1, 10), (2, 20)))
    with pytest.raises(DataCheckError):
        require_known_ids(create_pairs_df((10, 1)), create_pairs_df((1, 10)))


def test_append_is_idempotent_per_commit(spark, store):
    for commit_id in (1, 1, 2):
        AppendTable(store, "log").append(spark.range(3), commit_id)
    assert AppendTable(store, "log").read().count() == 6


def test_upserts_survive_replay_reopening_and_compaction(spark, store):
    commits = [
        {"a": 1, None: 1},
        {"a": 2, "b": 2},
        {None: 3},
        {},
        {"b": None},
        {"b": 6, "c": 6},
    ]
    expected = {}
    for commit_id, rows in enumerate(commits):
        for updates in (rows, {"replayed": 0}):
            table = KeyedTable(store, "table", "key", compact_after=3)
            table.upsert(
                create_small_dataframe(
                    spark, updates.items(), "key string, value long"
                ),
                commit_id,
            )
        expected |= rows
        assert tuples(table.read()) == dict.fromkeys(expected.items(), 1)
    assert list(store.versions("table/snapshots")) == [0, 3]


def test_upsert_that_fails_validation_leaves_table_unchanged(spark, store):
    table = KeyedTable(store, "table", "id")
    table.upsert(spark.range(2))
    with pytest.raises(DataCheckError):
        table.upsert(
            spark.range(5).union(spark.range(1)),
            check=lambda df: require_unique(df, "id"),
        )
    assert KeyedTable(store, "table", "id").read().count() == 2


def test_compaction_deletes_only_expired_snapshots_from_same_writer(spark, store):
    KeyedTable(store, "table", "id").upsert(spark.range(1))
    table = KeyedTable(store, "table", "id", compact_after=1)
    for key in (1, 2, 3):
        table.upsert(spark.range(key, key + 1))
    snapshots = store.versions("table/snapshots")
    assert [version for version, folder in snapshots.items() if folder.exists()] == [
        0,
        2,
        3,
    ]
    assert KeyedTable(store, "table", "id").read().count() == 4


def test_compaction_rewrites_only_changed_buckets(spark, store, ten_buckets):
    expected = dict.fromkeys(range(100), 0)
    for value, key in enumerate([7, None, 7, 1000], start=1):
        ten_buckets.upsert(create_constant_value_df(spark, [key], value))
        expected[key] = value
        assert n_buckets_written(store) == 1
    reopened_table = KeyedTable(store, "table", "id")
    assert tuples(reopened_table.read()) == dict.fromkeys(expected.items(), 1)
    key_filter = Lookup.over(create_constant_value_df(spark, [7, 8, None], 0), "id")
    assert tuples(reopened_table.read(only=key_filter)) == {
        (7, 3): 1,
        (8, 0): 1,
        (None, 2): 1,
    }
    assert not store.versions("table/snapshots")[1].exists()


def test_compaction_rewrites_remaining_buckets_of_mostly_stale_snapshot(
    spark, store, ten_buckets
):
    updated_ids = [
        key for (key,) in spark.range(100).where("pmod(xxhash64(id), 10) < 8").collect()
    ]
    ten_buckets.upsert(create_constant_value_df(spark, updated_ids, 1))
    assert n_buckets_written(store) == 10
    ten_buckets.upsert(create_constant_value_df(spark, [], 2))
    assert (
        n_buckets_written(store) == 0
        and not store.versions("table/snapshots")[0].exists()
    )
    assert tuples(ten_buckets.read()) == {
        (key, int(key in updated_ids)): 1 for key in range(100)
    }


def test_doubled_table_is_rebucketed_after_interrupted_compaction(
    spark, store, monkeypatch
):
    def open_table() -> KeyedTable:
        return KeyedTable(store, "table", "user", "id", compact_after=1)

    monkeypatch.setattr(incremental, "ROWS_PER_BUCKET", 10)
    df = spark.range(240).selectExpr("if(id < 100, id, 7) AS user", "id")
    open_table().upsert(df.where("id < 100"))
    with stop_at("table/snapshots"):
        open_table().upsert(df.where("id BETWEEN 100 AND 238"))
    open_table().upsert(df.where("id = 239"))
    assert n_buckets_written(store) > 20
    assert tuples(open_table().read()) == tuples(df)
    key_filter = Lookup.over(df.where("id IN (7, 8)"), "user")
    assert tuples(open_table().read(only=key_filter)) == tuples(
        df.where("user IN (7, 8)")
    )


def test_materialize_step_keeps_outputs_and_deletes_intermediates_immediately(spark):
    intermediate_files = []

    def step():
        numbers_df = materialize(spark.range(10))
        intermediate_files.extend(
            Path(urlparse(file).path) for file in numbers_df.inputFiles()
        )
        return [numbers_df.where("id < 3"), numbers_df.where("id >= 3")]

    with scratch_scope():
        low_df, high_df = materialize_step(spark, step)
        assert intermediate_files and not any(
            file.exists() for file in intermediate_files
        )
        assert (low_df.count(), high_df.count()) == (3, 7)
    assert not Path(urlparse(low_df.inputFiles()[0]).path).exists()

"""Incremental tables that are updated through small, versioned commits instead of full rewrites.

Streams derive the commit version from the batch id. Versions that are already committed are
skipped, so a batch replayed after a restart is applied exactly once.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.operators.lookup import Lookup, attach, split_by_bloom_filter
from reelfit.runtime.files import Location, ManagedFolder
from reelfit.runtime.scratch import materialize_with_metrics, scratch_scope
from reelfit.runtime.session import create_small_dataframe
from reelfit.sources.store import Store

COMPACTION_THRESHOLD = 16
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 1 << 16

_LAYOUT_FILE = "_layout.json"


class AppendTable:
    """An append-only table, read as the union of all its commits."""

    def __init__(self, store: Store, name: str):
        self._store = store
        self._name = name
        self._parts = store.versions(name)

    def exists(self) -> bool:
        return bool(self._parts)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        if version is None:
            version = max(self._parts, default=-1) + 1
        if version not in self._parts:
            with self._store.new_version(self._name, version) as folder:
                folder.write_table(df)
            self._parts[version] = folder

    def read(self) -> DataFrame:
        if not self._parts:
            raise FileNotFoundError(
                f"{self._name!r} has no commit in {self._store.folder}"
            )
        return self._store.spark.read.parquet(*map(str, self._parts.values()))


class _Bucket(NamedTuple):
    """A non-empty bucket, the snapshot whose folder stores it, and that folder's row count."""

    number: int
    n_rows: int
    snapshot: int
    n_folder_rows: int


class _SnapshotLayout(NamedTuple):
    """The manifest of a snapshot's buckets, with at most ``MAX_BUCKETS`` entries."""

    schema: str
    n_buckets: int
    filled: list[_Bucket]

    def staying(self, changed_ids: set[int]) -> list[_Bucket]:
        """Return the unchanged buckets to reuse, excluding those in mostly stale folders."""
        unchanged = [
            bucket for bucket in self.filled if bucket.number not in changed_ids
        ]
        live_row_counts = Counter()
        for bucket in unchanged:
            live_row_counts[bucket.snapshot] += bucket.n_rows
        return [
            b for b in unchanged if 2 * live_row_counts[b.snapshot] >= b.n_folder_rows
        ]


class KeyedTable:
    """A merge-on-read table with one row per key: a snapshot plus any later upserts.

    Snapshots are bucketed by the first key column, so a lookup of a few keys reads only a few
    buckets regardless of table size. An upsert writes only the changed rows. After
    ``compact_after`` upserts, the changes are compacted into the affected buckets, and the new
    snapshot references the other buckets in place. The full table is rebucketed only when it has
    doubled in size.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        *key: str,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self.key = key
        self._store = store
        self._name = name
        self._compact_after = compact_after
        self._snapshots = store.versions(f"{name}/snapshots")
        self._changes = store.versions(f"{name}/changes")

    def exists(self) -> bool:
        return bool(self._snapshots)

    def start(self, df: DataFrame, at_most: int) -> None:
        """Write the first snapshot, sized for ``at_most`` rows to avoid materializing to count."""
        if self.exists():
            raise FileExistsError(
                f"{self._name!r} already has a commit in {self._store.folder}"
            )
        self._commit_snapshot(df, 0, _n_buckets_for(at_most))

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Insert or replace the rows in ``df``, which must be unique by key.

        ``check`` validates the resulting table; if it raises, nothing is committed.
        """
        latest_version = max([*self._snapshots, *self._changes], default=-1)
        if version is None:
            version = latest_version + 1
        if version <= latest_version:
            return
        if not self.exists():
            self._create(df, version, check)
            return

        with self._store.new_version(f"{self._name}/changes", version) as folder:
            folder.write_table(df.withColumn("_commit", F.lit(version).cast("long")))
            if check:
                check(self._overridden(self._snapshot(), [*self._unfolded(), folder]))
        self._changes[version] = folder
        if len(self._unfolded()) >= self._compact_after:
            self._remove_own_superseded_parts()
            self._compact(version)

    def read(self, only: Lookup | None = None) -> DataFrame:
        """Read all rows, or those matching ``only``, which must share the first key column."""
        if not self._snapshots:
            raise FileNotFoundError(
                f"{self._name!r} has no commit in {self._store.folder}"
            )
        return self._overridden(self._snapshot(only), self._unfolded(), only)

    def _overridden(
        self,
        snapshot: DataFrame,
        change_folders: list[Location],
        only: Lookup | None = None,
    ) -> DataFrame:
        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df if only is None else attach(df, only.select(), how="left_semi")

        snapshot = filter_by_keys(snapshot)
        if not change_folders:
            return snapshot
        schema = snapshot.withColumn("_commit", F.lit(0).cast("long")).schema
        changes = filter_by_keys(
            self._store.spark.read.schema(schema).parquet(*map(str, change_folders))
        )
        unaffected = snapshot.limit(0)
        if only is None:
            # Most rows are unchanged; a Bloom filter lets them skip the anti-join shuffle.
            changed_keys = Lookup.over(changes.select(*self.key), *self.key)
            snapshot, unaffected = split_by_bloom_filter(snapshot, changed_keys)
        if len(change_folders) > 1:
            latest_row = F.max_by(F.struct(*snapshot.columns), "_commit").alias(
                "newest"
            )
            changes = changes.groupBy(*self.key).agg(latest_row).select("newest.*")
        join_condition = [
            snapshot[column].eqNullSafe(changes[column]) for column in self.key
        ]
        retained = snapshot.join(changes, join_condition, "left_anti").unionByName(
            unaffected
        )
        return retained.unionByName(changes.drop("_commit"))

    def _unfolded(self) -> list[Location]:
        snapshot_version = max(self._snapshots)
        return [
            folder
            for version, folder in self._changes.items()
            if version > snapshot_version
        ]

    def _layout(self) -> _SnapshotLayout:
        layout = _SnapshotLayout(
            **(self._snapshots[max(self._snapshots)] / _LAYOUT_FILE).read_json()
        )
        return layout._replace(filled=[_Bucket(*bucket) for bucket in layout.filled])

    def _snapshot(self, only: Lookup | None = None) -> DataFrame:
        """Read the latest snapshot, pruning buckets that cannot contain the requested keys."""
        schema, n_buckets, buckets = self._layout()
        if only is not None and len(buckets) > 1:
            matching_buckets = self._rows_by_bucket(only.rows, n_buckets)
            buckets = [
                bucket for bucket in buckets if bucket.number in matching_buckets
            ]
        return self._read_buckets(buckets, schema)

    def _read_buckets(self, buckets: Iterable[_Bucket], schema: str) -> DataFrame:
        spark = self._store.spark
        paths = sorted(
            f"{self._snapshots[b.snapshot]}/_bucket={b.number}" for b in buckets
        )
        if not paths:
            return create_small_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(*paths)

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key[0]), F.lit(n_buckets))

    def _rows_by_bucket(self, df: DataFrame, n_buckets: int) -> dict[int, int]:
        return dict(df.groupBy(self._bucket(n_buckets)).count().collect())

    @scratch_scope()
    def _create(
        self, df: DataFrame, version: int, check: Callable[[DataFrame], None] | None
    ) -> None:
        materialized, metrics = materialize_with_metrics(df, n_rows="count(1)")
        if check:
            check(materialized)
        self._commit_snapshot(materialized, version, _n_buckets_for(metrics["n_rows"]))

    @scratch_scope()
    def _compact(self, version: int) -> None:
        layout = self._layout()
        change_folders = self._unfolded()
        changes = self._store.spark.read.schema(layout.schema).parquet(
            *map(str, change_folders)
        )
        reused_buckets = layout.staying(
            set(self._rows_by_bucket(changes, layout.n_buckets))
        )
        to_rewrite = self._read_buckets(
            set(layout.filled) - set(reused_buckets), layout.schema
        )
        compacted, metrics = materialize_with_metrics(
            self._overridden(to_rewrite, change_folders), n_rows="count(1)"
        )

        n_required_buckets = _n_buckets_for(
            metrics["n_rows"] + sum(bucket.n_rows for bucket in reused_buckets)
        )
        if n_required_buckets < 2 * layout.n_buckets:
            self._commit_snapshot(compacted, version, layout.n_buckets, reused_buckets)
        else:
            all_rows = compacted.unionByName(
                self._read_buckets(reused_buckets, layout.schema)
            )
            self._commit_snapshot(all_rows, version, n_required_buckets)

    def _commit_snapshot(
        self,
        df: DataFrame,
        version: int,
        n_buckets: int,
        reused_buckets: Sequence[_Bucket] = (),
    ) -> None:
        bucketed = df.withColumn("_bucket", self._bucket(n_buckets))
        with self._store.new_version(f"{self._name}/snapshots", version) as folder:
            bucketed.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(
                folder.path
            )
            written = self._store.spark.read.schema(bucketed.schema).parquet(
                folder.path
            )
            row_counts = dict(written.groupBy("_bucket").count().collect())
            n_written = sum(row_counts.values())
            new_buckets = [
                _Bucket(bucket_id, n, version, n_written)
                for bucket_id, n in row_counts.items()
            ]
            schema = written.drop("_bucket").schema.toDDL()
            layout = _SnapshotLayout(
                schema, n_buckets, sorted([*reused_buckets, *new_buckets])
            )
            (folder / _LAYOUT_FILE).write_json(layout._asdict())
        self._snapshots[version] = folder

    def _remove_own_superseded_parts(self) -> None:
        """Delete superseded versions so they do not accumulate in a long-running stream.

        Only versions written by this instance are deleted, and only one full compaction cycle
        after they were superseded, which gives in-flight readers time to finish.
        """
        latest_version = max(self._snapshots)
        referenced = {b.snapshot for b in self._layout().filled}
        for folders, retained in ((self._snapshots, referenced), (self._changes, ())):
            for version, folder in list(folders.items()):
                if (
                    version < latest_version
                    and version not in retained
                    and isinstance(folder, ManagedFolder)
                ):
                    folders.pop(version).remove()


def _n_buckets_for(n_rows: int) -> int:
    return min(math.ceil(max(n_rows, 1) / ROWS_PER_BUCKET), MAX_BUCKETS)

"""Versioned datasets, published atomically to an output folder.

Each write goes to a new folder and becomes visible only once its commit marker exists::

    <output>/<dataset>/v000002-<token>/...       one or more Parquet tables
    <output>/<dataset>/_commits/v000002-<token>  written last

Readers therefore never see partial results, an interrupted job leaves the previous version
current, and existing data is never overwritten. Each dataset supports one writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelfit.runtime.files import Location, ManagedFolder
from reelfit.runtime.parallel import run_in_parallel
from reelfit.runtime.scratch import shared_folder
from reelfit.sources.origin import Provenance

log = logging.getLogger(__name__)

_COMMITS_DIR = "_commits"


class Store:
    """Manages datasets under ``output_dir``, defaulting to a new folder in shared storage."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        if output_dir is None:
            self.folder = ManagedFolder(shared_folder(spark), "reelfit-output")
        else:
            self.folder = Location(spark, output_dir)

    def within(self, name: str) -> Store:
        """Return a store rooted at the given subfolder."""
        return Store(self.spark, (self.folder / name).path)

    def versions(self, name: str) -> dict[int, Location]:
        """Return a dataset's committed folders keyed by version, oldest first."""
        dataset = self.folder / name
        commits = {
            int(entry[1:].split("-")[0]): entry
            for entry in (dataset / _COMMITS_DIR).children()
        }
        return {version: dataset / commits[version] for version in sorted(commits)}

    def has(self, name: str) -> bool:
        return bool(self.versions(name))

    def current(self, name: str) -> Location:
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(
                f"nothing is published as {name!r} in {self.folder}"
            )
        return versions[max(versions)]

    def find(self, name: str, origin: Provenance) -> Location | None:
        """Return the latest version of a dataset with matching provenance, if any."""
        return next(filter(origin.made, reversed(self.versions(name).values())), None)

    def require(self, name: str, origin: Provenance) -> Location:
        folder = self.find(name, origin)
        if folder is None:
            raise FileNotFoundError(
                f"{self.folder} has no {name!r} that was made from {origin}"
            )
        return folder

    @contextmanager
    def new_version(
        self, name: str, version: int | None = None
    ) -> Iterator[ManagedFolder]:
        """Yield a new folder and commit it as the current version if the block succeeds."""
        if version is None:
            version = max(self.versions(name), default=0) + 1
        folder = ManagedFolder(self.folder / name, f"v{version:06d}")
        yield folder
        marker = self.folder / name / _COMMITS_DIR / folder.name
        marker.write_json({"application": self.spark.sparkContext.applicationId})
        log.info("published %s", folder)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Publish one table and return a DataFrame backed by the written files."""
        with self.new_version(name) as folder:
            return folder.write_table(df)

    def write_together(
        self,
        name: str,
        tables: Mapping[str, DataFrame],
        check: Callable[[dict[str, DataFrame]], None] | None = None,
        origin: Provenance | None = None,
    ) -> dict[str, DataFrame]:
        """Publish several tables as one version, unless ``check`` raises on the written data."""
        with self.new_version(name) as folder:
            write_tasks = [
                partial((folder / table).write_table, df)
                for table, df in tables.items()
            ]
            written = dict(zip(tables, run_in_parallel(self.spark, *write_tasks)))
            if check:
                check(written)
            if origin:
                origin.save(folder)
            return written

    def read(self, name: str, table: str | None = None) -> DataFrame:
        """Read the current version of a dataset, or one ``table`` of a multi-table dataset."""
        folder = self.current(name)
        return (folder / table if table else folder).read_table()

    def first_value(self, name: str, value: Any) -> Any:
        """Persist a small JSON value if none exists yet, and return the stored value."""
        if not self.has(name):
            with self.new_version(name) as folder:
                (folder / "value.json").write_json(value)
        return (self.current(name) / "value.json").read_json()

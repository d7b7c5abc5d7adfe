"""Intermediate tables in the cluster's shared folder.

Materializing an intermediate result truncates its lineage, allows column pruning in later steps
and, unlike caching, survives executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelfit.runtime.files import Location, ManagedFolder
from reelfit.runtime.session import session_settings

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

# Scratch tables are read back immediately, so optimize for fast writes and many read splits.
# Each task writes a single file, which keeps its rows together and in order.
_WRITE_OPTIONS = {
    "maxRecordsPerFile": "0",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_cleanup_stack: ContextVar[ExitStack] = ContextVar("clean_up")


def shared_folder(spark: SparkSession) -> Location:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelfit-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in a block or decorated function when it exits.

    Results needed afterwards must be published or collected first. Tables created outside
    any scope are not cleaned up, like Spark's own checkpoints.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


class IterationCheckpointer:
    """Manages scratch tables for a loop, keeping at most two iterations on disk.

    Each iteration must materialize its results and read only those of the previous iteration.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._earlier = ExitStack()

    @contextmanager
    def step(self) -> Iterator[None]:
        """Run an iteration with shuffle cleanup, then delete the previous iteration's tables."""
        iteration_stack = _cleanup_stack.get(ExitStack()).enter_context(ExitStack())
        with shuffle_cleanup(self._spark), ExitStack() as reset_stack:
            reset_stack.callback(
                _cleanup_stack.reset, _cleanup_stack.set(iteration_stack)
            )
            yield
        self._earlier.close()
        self._earlier = iteration_stack


def scratch_folder(spark: SparkSession) -> Location:
    """Return a new path in the shared folder, registered for cleanup with the current scope."""
    folder = ManagedFolder(shared_folder(spark), "reelfit-scratch")
    _cleanup_stack.get(ExitStack()).callback(folder.remove)
    return folder


def persist_on_disk(df: DataFrame) -> DataFrame:
    """Persist ``df`` on executor disks, preserving its partitioning, until the scope exits.

    Intended for a repartitioned materialized table, from which Spark can recompute lost partitions.
    """
    # Identical plans share a cache entry. Make this plan unique so no other job can unpersist it.
    df = df.where(F.lit(uuid.uuid4().hex).isNotNull())
    _cleanup_stack.get(ExitStack()).callback(df.unpersist)
    return df.persist(StorageLevel.DISK_ONLY)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable per-query shuffle file cleanup for a block in which every step is materialized."""
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    return session_settings(spark, settings)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a plain scan of that table."""
    return scratch_folder(df.sparkSession).write_table(df, **_WRITE_OPTIONS)


def materialize_compactly(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but use zstd for tables where size matters more than speed."""
    return scratch_folder(df.sparkSession).write_table(
        df, **_WRITE_OPTIONS, compression="zstd"
    )


def materialize_step(
    spark: SparkSession, step: Callable[[], Sequence[DataFrame]]
) -> list[DataFrame]:
    """Materialize the outputs of ``step`` and immediately delete its intermediate tables."""
    folder = scratch_folder(spark)
    with scratch_scope():
        outputs = enumerate(step())
        return [
            (folder / str(i)).write_table(df, **_WRITE_OPTIONS) for i, df in outputs
        ]


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also evaluate named SQL aggregates in the same pass."""
    observed_df, observation = observe_metrics(df, **aggregates)
    return materialize(observed_df), observation.get


def observe_metrics(df: DataFrame, **aggregates: str) -> tuple[DataFrame, Observation]:
    """Return ``df`` with an observation of named SQL aggregates, evaluated by its first action."""
    observation = Observation()
    metrics = [F.expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()]
    return df.observe(observation, *metrics), observation

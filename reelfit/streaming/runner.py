"""Shared streaming utilities: file sources, deduplication and restartable micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.ratings import is_valid_rating
from reelfit.models.additive import AdditiveModel
from reelfit.plans.fitting import get_or_publish_model
from reelfit.runtime.scratch import scratch_folder, scratch_scope
from reelfit.runtime.session import session_settings, create_small_dataframe
from reelfit.sources.inputs import SCHEMAS, InputTables
from reelfit.sources.store import Store
from reelfit.sources.text import with_file_metadata

# There is no watermark, so state is unbounded. RocksDB keeps it on disk instead of the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    Without an ``interval``, the query processes the available files and stops. With one, such
    as ``"1 minute"``, it keeps polling. ``batch_bytes`` limits the input size per micro-batch.
    """

    interval: str | None = None
    batch_bytes: int = 16 << 30


AVAILABLE_NOW = Pace()


class StreamJob:
    """A named stream that reads ``data_dir`` and writes data and checkpoints to ``output_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None,
        trigger_config: Pace,
    ):
        self.inputs = InputTables(spark, data_dir)
        self.store = Store(spark, output_dir)
        self._spark = spark
        self._pace = trigger_config
        self._progress = f"_streams/{name}"

    def source(self, name: str) -> DataFrame:
        """Read an input as a streaming file source."""
        reader = self._spark.readStream.option(
            "maxBytesPerTrigger", self._pace.batch_bytes
        )
        location = self.inputs.location(name)
        if self.inputs.is_raw(name):
            return with_file_metadata(reader.text(location.path))
        path = location.path
        if location.is_file():
            # The file source rejects a single file path, but accepts a glob that matches it.
            folder, _, file_name = path.rpartition("/")
            path = f"{folder}/{{{file_name}}}"
        return reader.schema(SCHEMAS[name]).parquet(path)

    def usable_events(self) -> DataFrame:
        """Return the feed events with a valid rating, including duplicates."""
        return self.source("rating_feed").where(is_valid_rating())

    def distinct_events(self) -> DataFrame:
        """Return valid events deduplicated by ``event_id``, however late a duplicate arrives.

        An aggregation combines duplicates map-side, whereas streaming ``dropDuplicates`` would
        shuffle every copy to one task. An event is new if its earliest and latest batch timestamps
        are equal. The timestamp is constant within a batch and is preserved on replay.
        """
        events = self.usable_events()
        first_values = [
            F.first(name).alias(name) for name in events.columns if name != "event_id"
        ]
        return (
            events.withColumn("batch_time", F.current_timestamp())
            .groupBy("event_id")
            .agg(
                *first_values,
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
            .where("is_new")
            .drop("is_new")
        )

    def model(self, name: str) -> AdditiveModel:
        """Load the model fitted on historical ratings, pinned to the stream's initial version."""
        pin_dataset = f"{self._progress}/model_version"
        version = None
        if not self.store.has(pin_dataset):
            with scratch_scope():
                version = get_or_publish_model(
                    self.inputs, self.store, name
                ).path.rpartition("/")[2]
        pinned_version = self.store.first_value(pin_dataset, version)
        return AdditiveModel.load(self.store.folder / name / pinned_version)

    def run(
        self, stream_df: DataFrame, commit_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each micro-batch and its version to ``commit_batch``, which must skip replays.

        Each batch is materialized first. This updates the streaming state exactly once, however
        often ``commit_batch`` reads the rows, and lets the callback use adaptive query execution.
        """
        has_processed_batch = False

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal has_processed_batch
            with scratch_scope():
                materialized = scratch_folder(self._spark).write_table(
                    batch_df, maxRecordsPerFile="0"
                )
                commit_batch(materialized, batch_id + 1)
            has_processed_batch = True

        interval = self._pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode("update")
            .trigger(**trigger)
        )
        checkpoint = self.store.folder / self._progress / "checkpoint"
        with session_settings(self._spark, _STATE_STORE_CONFIG):
            query = writer.start(checkpointLocation=checkpoint.path)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not has_processed_batch:
            # Commit an empty batch so the output tables exist even before any file has arrived.
            process_batch(
                create_small_dataframe(self._spark, [], stream_df.schema.toDDL()), -1
            )

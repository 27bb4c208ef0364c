"""Base class for streaming jobs: query startup, checkpoint recovery and idempotent writes."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortflow.session import is_local

# State grows with users or events, so it is kept in RocksDB rather than on the heap. Sessions are
# merged before the shuffle, so a hot user key shuffles one row per task instead of one per event.
_DEFAULT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_settings_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming job that writes its tables and checkpoint under ``target``.

    An interrupted micro-batch is replayed with the same label, and tables skip labels they have
    already committed, which gives exactly-once semantics.
    """

    output_mode = "append"
    # Whether ``prepare`` uses Spark's state store.
    stateful = True
    # Whether advancing time alone can produce output, which requires no-data micro-batches.
    emits_when_idle = False

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark = spark
        self.target = target
        self.checkpoint_path = f"{target}/checkpoints/{type(self).__name__}"

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``write_batch``."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently committed output."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._plan(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
        )
        with self._settings():
            return writer.start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream).awaitTermination()

    def _plan(self, stream: DataFrame) -> DataFrame:
        return self.prepare(stream)

    def _apply(self, batch: DataFrame, label: str) -> None:
        self.write_batch(batch, label)

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        label = f"{type(self).__name__}-{batch_id}"
        if not self.stateful:
            self._apply(batch, label)
            return
        # Spark commits state only when the batch is evaluated. Fully materialize it exactly once,
        # even if it is read twice or never read because its writes were already committed.
        batch.persist()
        try:
            batch.count()
            self._apply(batch, label)
        finally:
            batch.unpersist()

    def _settings(self) -> AbstractContextManager[None]:
        settings = _DEFAULT_SETTINGS | {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                self.emits_when_idle
            ).lower()
        }
        if is_local(self.spark):
            # The default of 200 shuffle partitions would open 200 state stores on a few cores.
            num_cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(num_cores)
        return _temporary_defaults(self.spark, settings)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings the user has not set. A streaming query copies them at startup."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)

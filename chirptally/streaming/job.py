"""Base classes for streaming jobs: query lifecycle and one directory for checkpoint and output."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chirptally.plans.staging import staging_scope
from chirptally.sources.folders import list_folder
from chirptally.sources.stored import StoredTable

_CHECKPOINT = "checkpoint"
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StreamJob(ABC):
    """A streaming job that can be stopped at any time and restarted from the same ``folder``."""

    keeps_state = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._query: StreamingQuery | None = None
        self._storing = threading.Lock()

    def start(
        self, stream: DataFrame, interval_seconds: float | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval_seconds``, or ``availableNow`` if unset."""
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/{_CHECKPOINT}"
        )
        if interval_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{round(interval_seconds * 1000)} milliseconds"
            )
        defaults = _state_store_defaults(self.spark) if self.keeps_state else {}
        with _temporary_conf_defaults(stream.sparkSession, defaults):
            self._query = writer.start()
        return self._query

    def stop(self) -> None:
        """Stop gracefully after any in-flight batch is written. A forced stop is also safe."""
        with self._storing:
            query, self._query = self._query, None
        if query is not None:
            query.stop()

    def run(self, stream: DataFrame) -> Self:
        """Process all pending input, then stop."""
        try:
            self.start(stream).awaitTermination()
        finally:
            self.stop()
        return self

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Transform ``stream`` and return a writer configured with the job's sink."""


class MicroBatchJob(StreamJob):
    """A job that writes each micro-batch's partial results under its batch ID.

    Partial results are merged by key on read, so arbitrarily late rows are counted without
    keeping window state in memory.
    """

    output_mode = "append"

    def start(
        self, stream: DataFrame, interval_seconds: float | None = None
    ) -> StreamingQuery:
        # Without the checkpoint, batch IDs restart at 0 and would be skipped as already written.
        if (
            _CHECKPOINT not in list_folder(self.spark, self.folder)
            and self.has_output()
        ):
            raise ValueError(
                f"{self.folder} has tables but no checkpoint; choose a new folder"
            )
        return super().start(stream, interval_seconds)

    def has_output(self) -> bool:
        """Return whether any batch has been written to this job's tables."""
        return any(
            attr.loads()
            for attr in vars(self).values()
            if isinstance(attr, StoredTable)
        )

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan. Select only needed columns, as Spark prunes none after it."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one prepared batch. After a failure it is retried with the same rows."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with self._storing, staging_scope():
                self.store(batch, batch_id)

        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(process_batch)


def _state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return settings for one RocksDB state store per core, keeping state on disk, off the heap.

    Neither the provider nor the partition count can change once a checkpoint exists.
    """
    return {
        f"{_STATE_STORE}.providerClass": _ROCKSDB,
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset config keys so a starting query can copy them."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

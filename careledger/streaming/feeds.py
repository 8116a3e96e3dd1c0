"""Streaming reader for change logs and base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from careledger.sources.schemas import SCHEMAS

# Without a watermark, state outgrows the heap. RocksDB keeps it on disk and checkpoints only each batch's changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession,
    source_dir: str,
    log_name: str,
    max_bytes_per_trigger: int = 64 * 2**30,
) -> DataFrame:
    """Stream the change log `<log_name>.parquet` with its declared schema. New files are read as new changes."""
    reader = spark.readStream.schema(SCHEMAS[log_name]).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    # Spark requires a directory unless the path is a glob. The braces make it one, so single-file logs work too.
    return reader.parquet(f"{source_dir}/{{{log_name}.parquet}}")


class FeedJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one shared directory.

    Restarting a job with the same directory resumes from its checkpoint.
    """

    # Spark settings for this job's streaming query. Values already set on the session take precedence.
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.folder = state_dir

    def start(self, *feeds: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval `every` (e.g. '1 hour'), or with `availableNow` by default."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(*feeds).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _temporary_settings(self.spark, self.settings):
            return writer.trigger(**trigger).start()

    def catch_up(self, *feeds: DataFrame) -> DataFrame:
        """Process all data currently available in the feeds and return the result."""
        self.start(*feeds).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the persisted result as of the last completed batch."""

    @abstractmethod
    def _writer(self, *feeds: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer with its sink configured."""


class MergingFeedJob(FeedJob):
    """Base class for jobs that merge each micro-batch into stored tables using `foreachBatch`."""

    @abstractmethod
    def prepare(self, *feeds: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `merge`."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent, since the last batch can be replayed after a restart.

        Spark recomputes the batch on each use, so materialise it if it is needed more than once.
        """

    def _writer(self, *feeds: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(*feeds)
            .writeStream.outputMode("update")
            .foreachBatch(self.merge)
        )


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set. A streaming query copies the session config on start."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)

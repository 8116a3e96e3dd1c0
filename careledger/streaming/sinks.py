"""Idempotent sinks that commit each micro-batch exactly once, even if it is replayed after a restart."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from careledger.operators.lookups import filter_by_keys
from careledger.storage.tables import COMPACTION_THRESHOLD, StoredTable


class BatchTable:
    """A table that appends micro-batches, committing each batch id together with its rows.

    `transform` is applied before each write. Once there are more than `compact_after` data directories,
    the recent ones are compacted, with `transform` applied again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self._storage = StoredTable(spark, path)
        self._arrange = transform
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return self._storage.exists()

    def load(self, rows: DataFrame) -> None:
        """Initialise the table with rows that precede the stream's first batch."""
        self._storage.replace(self._arrange(rows))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping it if `batch_id` matches the last committed batch."""
        metadata = {"batch": batch_id}
        if self._storage.version().note == metadata:
            return
        self._storage.append(self._arrange(rows), metadata)
        self._storage.merge_recent(
            self._compact_after,
            lambda recent: self._arrange(self._storage.read(recent)),
        )

    def read(self) -> DataFrame:
        """Return all stored rows."""
        return self._storage.read()


class RunningTotals(BatchTable):
    """Running `count` and `value` totals per group. Batches append deltas for both, which may be negative.

    Each batch writes only its own partial sums, so its cost is independent of the total number of groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group_columns: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, path, self._summed, compact_after)
        self._groups = group_columns

    def read(self) -> DataFrame:
        """Return one row per group, excluding groups with a net count of 0."""
        return self._summed(super().read()).filter(col("count") != 0)

    def _summed(self, deltas: DataFrame) -> DataFrame:
        totals = deltas.groupBy(*self._groups).agg(
            F.sum("count").alias("count"), F.sum("value").alias("value")
        )
        return totals.filter("count != 0 OR value != 0")


class SnapshotLookup:
    """A lookup table with one row per `key`, derived from the snapshot that precedes a stream.

    It is materialised on first use and sorted by key, so later batches read only Parquet pages near their keys.
    """

    def __init__(self, path: str, rows: DataFrame, key: str):
        self._storage = StoredTable(rows.sparkSession, path)
        self._rows = rows
        self._key = key

    def read(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in `keys_df`."""
        if not self._storage.exists():
            self._storage.replace(self._rows.orderBy(self._key))
        return filter_by_keys(self._storage.read(), keys_df, self._key)

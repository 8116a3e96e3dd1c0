"""A stored table that supports upserts and deletes by key."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from careledger.checkpoints import briefly_materialized
from careledger.operators.lookups import filter_by_keys
from careledger.operators.skew import repartition_by_bounded_ranges, salted_join
from careledger.storage.tables import COMPACTION_THRESHOLD, StoredTable, Version

REVISION_COLUMN = "revision"
DELETED_COLUMN = "deleted"


class UpsertTable:
    """A merge-on-read table in which each key's highest revision supersedes its earlier rows.

    Updates can affect records of any age, so copy-on-write would rewrite nearly the whole table for
    each batch. Instead, a merge appends only newer revisions and reads filter out the superseded
    rows. Recent folders are compacted once the folder count exceeds `compact_after`.
    Deletes are kept as tombstones so that a late-arriving older change cannot restore the row.

    The key is a single column. Use a struct for composite or null-safe keys. Each file is sorted
    by `order`, which defaults to the key, so that a batch reads only the Parquet pages near its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        order: Sequence[str] = (),
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self.storage = StoredTable(spark, path)
        self.key = key
        self.order = order or [key]
        self.compact_after = compact_after

    def load(self, snapshot_df: DataFrame, bounded: bool = False) -> None:
        """Replace the table with a snapshot. Its rows get a null revision, so any change supersedes them.

        A large snapshot is range-partitioned to limit each task's sort, unless its partitions are already `bounded`.
        """
        if not bounded:
            snapshot_df = repartition_by_bounded_ranges(snapshot_df, self.order)
        df = snapshot_df.withColumns(
            {REVISION_COLUMN: lit(None).cast("bigint"), DELETED_COLUMN: lit(False)}
        )
        self.storage.replace(self._sorted(df))

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows with their revisions, optionally filtered to the keys in `keys_df`."""
        return (
            self._current(self.storage.version(), keys_df)
            .filter(~col(DELETED_COLUMN))
            .drop(DELETED_COLUMN)
        )

    def winners(self, batch_df: DataFrame) -> DataFrame:
        """Filter a batch with one row per key to the rows newer than any stored revision of their key."""
        if not self.storage.exists():
            return batch_df
        stored_df = filter_by_keys(self.storage.read(), batch_df, self.key)
        joined_df = batch_df.join(self._latest_revisions(stored_df), self.key, "left")
        return joined_df.filter(
            f"latest IS NULL OR {REVISION_COLUMN} > latest"
        ).selectExpr(*batch_df.columns)

    def merge(self, batch_df: DataFrame) -> None:
        """Apply a batch of changes with `revision` and `deleted` columns. Keys must be unique and non-null.

        Merges are idempotent and batches may arrive in any order.
        """
        with briefly_materialized(self.storage.spark, batch_df) as materialized_df:
            self.store(self.winners(materialized_df))

    def store(
        self, changes_df: DataFrame, note: Mapping[str, Any] | None = None
    ) -> None:
        """Append changes already filtered by `winners` and compact if needed. This is the write step of `merge`."""
        self.storage.append(self._sorted(changes_df), note)
        self.storage.merge_recent(
            self.compact_after, lambda version: self._sorted(self._current(version))
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.order)

    def _current(self, version: Version, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest rows for each key in the version's folders, including tombstones."""

        def read_folders(folders: list[str]) -> DataFrame:
            df = self.storage.read(replace(version, folders=folders))
            return (
                df
                if keys_df is None
                else filter_by_keys(df, keys_df, self.key).selectExpr(*df.columns)
            )

        base_df = read_folders(version.folders[:1])
        if len(version.folders) == 1:
            return base_df

        changes_df = read_folders(version.folders[1:])
        latest_revisions_df = self._latest_revisions(changes_df).withColumnRenamed(
            "latest", REVISION_COLUMN
        )
        unchanged_df = salted_join(
            base_df,
            latest_revisions_df.select(self.key),
            self.key,
            "left_anti",
            bounded=True,
        )
        if len(version.folders) > 2:
            changes_df = salted_join(
                changes_df,
                latest_revisions_df,
                [self.key, REVISION_COLUMN],
                "left_semi",
                bounded=True,
            )
        return unchanged_df.unionByName(changes_df).selectExpr(*base_df.columns)

    def _latest_revisions(self, stored_df: DataFrame) -> DataFrame:
        changes_df = stored_df.filter(col(REVISION_COLUMN).isNotNull())
        return changes_df.groupBy(self.key).agg(F.max(REVISION_COLUMN).alias("latest"))

"""Versioned Parquet tables with atomic commits, so readers never see partial writes."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from careledger import session
from careledger.storage.files import Folder, Journal

# Tables that grow by appending compact their recent folders once the folder count exceeds this.
COMPACTION_THRESHOLD = 24


@dataclass(frozen=True)
class Version:
    """A table version: its Parquet folders, its schema and the writer's commit metadata (`note`)."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict[str, Any] | None = None
    note: dict[str, Any] = field(default_factory=dict)


class StoredTable:
    """A table that commits each change atomically, after the new data is fully written.

    Spark's overwrite mode deletes before it writes, so a failed job loses the table. Instead, each
    write goes to a new folder under `data/`, and a small manifest under `versions/` then lists the
    folders that make up the table. The manifest includes the job's metadata (`note`), so job progress
    and data are committed together. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._data = Folder(spark, f"{path}/data")
        self._versions = Journal(Folder(spark, f"{path}/versions"))

    def version(self) -> Version:
        """Return the current version, or version 0 if nothing has been committed."""
        version_number = self._versions.last_number()
        return (
            Version(version_number, **self._versions.read(version_number))
            if version_number
            else Version()
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._versions.last_number() > 0

    def locations(self) -> list[str]:
        """Return the paths of the current version's Parquet folders. There is exactly one after `replace`."""
        return self._locations(self.version().folders)

    def schema(self, version: Version | None = None) -> StructType:
        """Return the schema of a version, by default the current one."""
        version = version or self.version()
        if version.schema is None:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return StructType.fromJson(version.schema).toNullable()

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the current one. It stays readable until `vacuum` deletes its files."""
        version = version or self.version()
        return self.spark.read.schema(self.schema(version)).parquet(
            *self._locations(version.folders)
        )

    def replace(self, df: DataFrame, note: Mapping[str, Any] | None = None) -> None:
        """Commit a new version that contains only `df`."""
        self._publish(df, self.version().number, [], note)

    def append(self, df: DataFrame, note: Mapping[str, Any] | None = None) -> None:
        """Append `df` to the table. Its schema must match the table's."""
        current = self.version()
        if (
            current.schema
            and self.schema(current).simpleString() != df.schema.simpleString()
        ):
            raise TypeError(
                f"The table at {self.path} does not have the columns {df.schema.simpleString()}"
            )
        self._publish(df, current.number, current.folders, note)

    def overwrite(
        self, df: DataFrame, note: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Replace the table's data, vacuum obsolete folders and return the stored rows."""
        self.replace(df, note)
        self.vacuum()
        return self.read()

    def merge_recent(
        self, max_folders: int, compact_fn: Callable[[Version], DataFrame]
    ) -> None:
        """Compact the most recent folders with `compact_fn` if the table has more than `max_folders`.

        An older folder is included only if it is at most twice the combined size of the newer ones. This
        skips a large base folder and rewrites each row only a logarithmic number of times as the table grows.
        """
        current = self.version()
        if len(current.folders) <= max_folders:
            return
        sizes = [self._data.size(name) for name in current.folders]
        start_index = max_folders - 1
        while start_index and sizes[start_index - 1] <= 2 * sum(sizes[start_index:]):
            start_index -= 1
        to_compact = Version(
            current.number, current.folders[start_index:], current.schema
        )
        self._publish(
            compact_fn(to_compact),
            current.number,
            current.folders[:start_index],
            current.note,
        )
        self.vacuum()

    def write_unpublished(self, df: DataFrame) -> str:
        """Stage `df` in a new folder invisible to readers and return its name. Every write starts here."""
        name = self._data.new_name()
        with session.small_scans(df.sparkSession):
            # Limit the row group size, since a scan cannot split a row group across tasks.
            df.write.option("parquet.block.size", session.SCAN_BYTES).parquet(
                f"{self._data.path}/{name}"
            )
        return name

    def obsolete_locations(self) -> list[str]:
        """Return the folders the current version does not reference: superseded data and failed writes."""
        current_folders = self.version().folders
        return self._locations(
            [name for name in self._data.names() if name not in current_folders]
        )

    def vacuum(self) -> None:
        """Delete the obsolete folders that this process wrote.

        Folders written by other processes remain in `obsolete_locations`, left to the storage retention policy.
        """
        for name in self._data.own_names().difference(self.version().folders):
            self._data.discard(name)

    def _publish(
        self,
        df: DataFrame,
        base_version: int,
        retained_folders: list[str],
        note: Mapping[str, Any] | None,
    ) -> None:
        name = self.write_unpublished(df)
        manifest = {
            "folders": [*retained_folders, name],
            "schema": df.schema.jsonValue(),
            "note": dict(note or {}),
        }
        self._versions.write(base_version + 1, manifest)

    def _locations(self, folders: list[str]) -> list[str]:
        return [f"{self._data.path}/{name}" for name in folders]

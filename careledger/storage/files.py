"""Manage folders and small metadata files on any file system that Spark can write to."""

import json
import uuid
from typing import Any, Self

from pyspark.sql import SparkSession

# Output subfolder names allocated by this process, keyed by parent path. No others are ever deleted.
_own_names: dict[str, set[str]] = {}


class Folder:
    """A folder on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    def full_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._location).toString()

    def names(self) -> list[str]:
        """List the names of the folder's entries in sorted order."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._files.exists(self._entry(name))

    def size(self, name: str) -> int:
        """Return the total size of an entry in bytes, including nested files."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file in the folder."""
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Serialize `content` as JSON and write it atomically with `create_file`."""
        self.create_file(name, json.dumps(content).encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._entry(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._entry(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def create_until_exit(self) -> None:
        """Create the folder, which must not already exist, and mark it for deletion on application exit."""
        if self._files.exists(self._location):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def new_name(self) -> str:
        """Allocate a unique name for a subfolder that the caller will write and may later `discard`."""
        name = uuid.uuid4().hex
        _own_names.setdefault(self.path, set()).add(name)
        return name

    def own_names(self) -> set[str]:
        """Return the subfolder names that this process allocated with `new_name` and has not discarded."""
        return set(_own_names.get(self.path, ()))

    def discard(self, name: str) -> None:
        """Delete a subfolder, which must be one of `own_names`."""
        _own_names[self.path].remove(name)
        self._files.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._location.suffix(f"/{name}")


class Journal:
    """An append-only log of JSON records in a folder, numbered consecutively from 1. Only the latest is needed."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if empty, using binary search instead of a directory listing."""
        low, high = 0, 1
        while self._folder.has(self._name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._folder.has(self._name(mid)) else (low, mid)
        return low

    def read(self, sequence_number: int) -> dict[str, Any]:
        """Read the record with the given sequence number."""
        return self._folder.read_json(self._name(sequence_number))

    def write(self, sequence_number: int, record: dict[str, Any]) -> None:
        """Write a record. Raise `FileExistsError` if another job has already used the sequence number."""
        self._folder.create_json(self._name(sequence_number), record)

    @staticmethod
    def _name(sequence_number: int) -> str:
        return f"{sequence_number:010d}.json"

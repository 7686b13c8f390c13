"""Read and write small control files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file. Local disks and some object stores allow it, so on
# those, conflict detection is only guaranteed between writers in one process, such as its streams.
_PUBLISH_LOCK = threading.Lock()


class Folder:
    """A folder on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(location).toString()

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching the glob ``pattern``, if any."""
        statuses = self._files.globStatus(self._child(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        with _PUBLISH_LOCK:
            published = not self.holds(name) and self._files.rename(
                temp_path, target_path
            )
        if not published:
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def new_scratch(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when Spark exits."""
        scratch_path = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(scratch_path)
        self._files.deleteOnExit(scratch_path)
        return Folder(self._spark, scratch_path.toString())

    @contextmanager
    def short_lived(self, prefix: str) -> Iterator[Folder]:
        """Yield a new scratch folder and delete it when the ``with`` block exits."""
        scratch_folder = self.new_scratch(prefix)
        try:
            yield scratch_folder
        finally:
            self._files.delete(self._hadoop_path(scratch_folder.path), True)
            self._files.cancelDeleteOnExit(self._hadoop_path(scratch_folder.path))

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has appended to a journal since this writer last read it."""


class Journal:
    """An append-only log of numbered JSON files; the latest entry is the current state.

    Entries are never modified or deleted, so readers always see a consistent state. If two writers
    start from the same state, the second to commit fails (optimistic concurrency control).
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        latest_file = self._folder.last_name("[0-9]*.json")
        self.length = int(latest_file.removesuffix(".json")) if latest_file else 0
        self.current = self.entry(self.length) if latest_file else None

    def reload(self) -> None:
        """Load any entries appended by other writers."""
        while self._folder.holds(self._name(self.length + 1)):
            self.length += 1
            self.current = self.entry(self.length)

    def entry(self, version: int) -> dict:
        """Read the entry at the given 1-based version."""
        if not 1 <= version <= self.length:
            raise LookupError(f"{self.path} has no entry {version}")
        return json.loads(self._folder.read_text(self._name(version)))

    def append(self, entry: dict) -> None:
        try:
            self._folder.create_text(
                self._name(self.length + 1), json.dumps(entry) + "\n"
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(f"{exc} was written by another run") from exc
        self.length += 1
        self.current = entry

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:012d}.json"

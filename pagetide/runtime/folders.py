"""Folder operations for any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def qualified_path(self) -> str:
        """Return the path with its scheme and authority, so it resolves the same on every node."""
        return self._files.makeQualified(self._location).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def data_sizes(self) -> dict[str, tuple[int, int]]:
        """Return the data file count and total bytes for each partition directory.

        Unpartitioned files are reported under the key ''.
        """
        sizes = {}
        for status in self._matches("[^_.]*"):
            if status.isDirectory():
                summary = self._files.getContentSummary(path := status.getPath())
                sizes[path.getName()] = summary.getFileCount(), summary.getLength()
            else:
                file_count, total_bytes = sizes.get("", (0, 0))
                sizes[""] = file_count + 1, total_bytes + status.getLen()
        return sizes

    def version(self) -> str:
        """Return a token that changes when the file is rewritten or files are added or removed."""
        summary = self._files.getContentSummary(self._location)
        modified_at = self._files.getFileStatus(self._location).getModificationTime()
        return f"{modified_at}-{summary.getFileCount()}-{summary.getLength()}"

    def publish(
        self, name: str, write_fn: Callable[["Folder"], object]
    ) -> "OwnFolder | None":
        """Atomically create and return the entry ``name``, or return None if it already exists.

        ``write_fn`` writes to a staging path that Spark readers ignore, which is then renamed.
        Like a streaming checkpoint, this requires atomic renames and a single writer.
        """
        target = self / name
        if target.exists():
            return None
        staging = self / f"_drafts/{uuid.uuid4().hex}"
        try:
            write_fn(staging)
            if target.exists() or not self._files.rename(
                staging._location, target._location
            ):
                raise OSError(
                    f"could not publish {target.path}; is another job writing there?"
                )
        finally:
            self._files.delete(staging._location, True)
        return OwnFolder(self.spark, target.path)

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file at this path. Fails if the file already exists."""
        stream = self._files.create(self._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Return the contents of the small UTF-8 file at this path."""
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _matches(self, pattern: str):
        """Return the ``FileStatus`` entries matching a glob pattern. Hadoop sorts them by name."""
        return self._files.globStatus((self / pattern)._location) or []


class OwnFolder(Folder):
    """A folder created by the current run, and therefore safe for it to delete."""

    def remove(self, relative_path: str = "") -> None:
        """Recursively delete this folder, or only the entry at ``relative_path`` if given."""
        self._files.delete((self / relative_path)._location, True)


class TemporaryFolder(OwnFolder):
    """A new, uniquely named folder under ``parent``, deleted on Spark exit if not removed first."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/{uuid.uuid4().hex}")
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self, relative_path: str = "") -> None:
        if not relative_path:
            self._files.cancelDeleteOnExit(self._location)
        super().remove(relative_path)

"""Folder and small-file operations on any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """A folder identified by a path or URI. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(self.location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, for use outside Spark."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden ('_' or '.' prefix)."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each non-hidden file, keyed by name."""
        sizes = {
            entry.getPath().getName(): entry.getLen()
            for entry in self._files.listStatus(self._path)
        }
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith(_HIDDEN_PREFIXES)
        }

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
        temp_path = self._hadoop_path(self._path, f"_{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._hadoop_path(self._path, name)
        ):
            raise FileExistsError(f"{self.location}/{name} was written by another job")


class OwnedFolder(Folder):
    """A uniquely named folder created by this process. Only owned folders can be removed."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = uuid.uuid4().hex
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def publish_as(self, location: str) -> None:
        """Rename the completed folder to its final location, which must not already exist."""
        target = self._hadoop_path(location)
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise FileExistsError(f"{location} was written by another job")

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)

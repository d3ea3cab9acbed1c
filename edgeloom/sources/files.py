"""Small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every node."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in ``subdir``, or an empty list if it does not exist."""
        if not self._files.exists(self._at(subdir)):
            return []
        entries = self._files.listStatus(self._at(subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Return the contents of a UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a UTF-8 file."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a file by writing to a temporary path and renaming it."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._at(name)):
            raise OSError(f"could not publish {self.path}/{name}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or subdirectory."""
        self._files.delete(self._at(name), True)

    def remove_at_exit(self, name: str) -> None:
        """Mark a file or subdirectory for deletion when the application exits."""
        self._files.deleteOnExit(self._at(name))

    def _at(self, name: str) -> object:
        return self._hadoop_path(f"{self.path}/{name}")

"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. Methods take paths relative to the folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_hadoop(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._to_hadoop(f"{self.path}/{name}")

    def resolve(self, path: str) -> str:
        """Return the fully qualified URI of a relative or absolute ``path``."""
        base = self._files.makeQualified(self._to_hadoop(self.path))
        return self._to_hadoop(base, path).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def make(self, name: str) -> None:
        self._files.mkdirs(self._at(name))

    def subfolders(self, name: str, pattern: str) -> list[str]:
        """List the names of a folder's entries that match a glob pattern."""
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name), glob_filter)
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, name: str, content: str | bytes) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if the destination exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()
        return self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> bool:
        """Rename a file or folder. Return False without overwriting if the destination exists."""
        return not self.exists(new_name) and self._files.rename(
            self._at(name), self._at(new_name)
        )


class TemporaryFolder(Folder):
    """A new, randomly named folder that is deleted when the application exits. No other path is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.make("")
        self._files.deleteOnExit(self._at(""))

    def remove(self) -> None:
        self._files.delete(self._at(""), True)
        self._files.cancelDeleteOnExit(self._at(""))

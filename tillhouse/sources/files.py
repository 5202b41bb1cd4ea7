"""Helpers for small metadata files on any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def filter_visible_names(names: list[str]) -> list[str]:
    """Exclude hidden names that Spark readers skip, such as marker files and partial uploads."""
    return [name for name in names if not name.startswith((".", "_"))]


class Folder:
    """A folder accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._fs, self._location = resolve_hadoop_path(spark, path)

    def _at(self, name: str) -> JavaObject:
        return self._location.suffix(f"/{name}")

    def has(self, name: str = "") -> bool:
        """Return whether the path exists. Permission and file system errors propagate."""
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List the sorted entry names in this folder or a subfolder; empty if it is missing."""
        if not self.has(name):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(name))
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. The target must not exist yet."""
        temp_path = self._at(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._at(name)):
            raise FileExistsError(f"another writer has published {self.path}/{name}")

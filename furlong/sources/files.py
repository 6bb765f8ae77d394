"""Hadoop file system operations that Spark's readers don't provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, relative_path: str):
        return self._hadoop_path(f"{self.location}/{relative_path}")

    def exists(self, relative_path: str = "") -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(relative_path))

    def size(self, relative_path: str = "") -> int:
        """Return the total size in bytes of the files under the path."""
        return self._system.getContentSummary(self._path(relative_path)).getLength()

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def read_text(self, relative_path: str) -> str:
        """Read a small text file into memory."""
        stream = self._system.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self) -> str:
        """Create the directory and return its full URI. Raise if it exists and is not empty."""
        if self.matches("*"):
            raise FileExistsError(f"{self.location} is not empty.")
        self._system.mkdirs(self._path(""))
        return self.uri()

    def uri(self) -> str:
        """Return the fully qualified URI (with scheme and host), which is valid on every node."""
        return self._system.makeQualified(self._path("")).toString()

    def publish_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small text file. See `publish`."""
        self.publish(relative_path, text.encode())

    def publish(self, relative_path: str, content: bytes) -> None:
        """Atomically create a small file. Never overwrite an existing one."""
        temp_path = self._path(f"_drafts/{uuid.uuid4().hex}")
        target_path = self._path(relative_path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"Another writer created {self.location}/{relative_path} first."
            )

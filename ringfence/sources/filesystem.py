"""Small-file operations on any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._created_here = False

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and authority."""
        return self._fs.makeQualified(self._to_path(self.path)).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._to_path(self.path))

    def rename(self, path: str) -> None:
        """Rename the folder to ``path``, which must not already exist."""
        target = self._to_path(path)
        if self._fs.exists(target) or not self._fs.rename(
            self._to_path(self.path), target
        ):
            raise FileExistsError(path)

    def ensure(self) -> None:
        self._fs.mkdirs(self._to_path(self.path))

    def create(self) -> None:
        """Create the folder, which must not already exist. Only folders created this way can be removed."""
        if self.exists():
            raise FileExistsError(self.path)
        self.ensure()
        self._created_here = True

    def remove(self) -> None:
        self._require_ownership()
        self._fs.delete(self._to_path(self.path), True)

    def remove_on_exit(self) -> None:
        self._require_ownership()
        self._fs.deleteOnExit(self._to_path(self.path))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._fs.globStatus(self._to_path(self.child(pattern))) or ())

    def is_file(self, name: str) -> bool:
        return self._fs.getFileStatus(self._to_path(self.child(name))).isFile()

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of an entry, or of the whole folder by default."""
        return self._fs.getContentSummary(self._to_path(self.child(name))).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._to_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file by renaming a staging file. An existing file is never overwritten."""
        target = self._to_path(self.child(name))
        staging = self._to_path(f"{self.child(name)}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(staging, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(staging, target):
            raise FileExistsError(self.child(name))

    def _require_ownership(self) -> None:
        if not self._created_here:
            raise PermissionError(
                f"Refusing to remove {self.path}, which this run did not create"
            )

"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage. Names passed to its methods are relative to its fully qualified ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._fs = raw_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._fs.makeQualified(raw_path).toString()

    def _locate(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(name))
        )

    def size(self, name: str) -> int:
        """Return the total size of a subfolder in bytes."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def stamp(self, name: str) -> str:
        """Return a file or folder fingerprint (file count, size and modification time) for change detection."""
        if not self.exists(name):
            return "missing"
        path = self._locate(name)
        summary = self._fs.getContentSummary(path)
        modified_at = self._fs.getFileStatus(path).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified {modified_at}"

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        self.create(name, content.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        staging_path = self._locate(f"_pending/{uuid.uuid4().hex}")
        destination = self._locate(name)
        stream = self._fs.create(staging_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._fs.mkdirs(destination.getParent())
        try:
            created = not self._fs.exists(destination) and self._fs.rename(
                staging_path, destination
            )
        except Py4JJavaError as error:
            raise OSError(f"could not create {self.path}/{name}") from error
        if not created:
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A uniquely named subfolder that is deleted by :meth:`discard` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/temporary-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._locate())
        self._fs.deleteOnExit(self._locate())

    def discard(self) -> None:
        self._fs.delete(self._locate(), True)
        self._fs.cancelDeleteOnExit(self._locate())

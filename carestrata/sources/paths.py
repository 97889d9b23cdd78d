"""Access small control files and folders using the same file systems and credentials as Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

_WRITE_CHUNK_BYTES = 1 << 20


class SharedPath:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, address: str):
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(address)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so that every node interprets it the same way."""
        return self._system.makeQualified(self._path).toString()

    def physical(self) -> str:
        """Resolve an existing path through any Hadoop mount table, for tools that cannot do so themselves."""
        return self._system.resolvePath(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._path).isFile()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def children(self) -> list[str]:
        """List the names of the files and subfolders in this folder."""
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, chunks: Iterable[str]) -> None:
        """Create this file atomically, so readers never see a partial write. It must not already exist."""
        temp_path = self._path_class(
            self._path.getParent(), f".{uuid.uuid4().hex}.partial"
        )
        stream = self._system.create(temp_path, False)
        buffer = bytearray()
        try:
            for chunk in chunks:
                buffer += chunk.encode()
                if len(buffer) >= _WRITE_CHUNK_BYTES:
                    stream.write(buffer)
                    buffer.clear()
            stream.write(buffer)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(
                f"{self.qualified()} exists already; is another run writing here?"
            )

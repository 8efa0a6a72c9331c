"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def scheme(self) -> str:
        """The file system's URI scheme, such as 'file', 'hdfs' or 's3a'."""
        return self._system.getUri().getScheme()

    def folders_with(self, parent: str, file_name: str, prefix: str = "") -> list[str]:
        """List the names of the subdirectories of ``parent`` that start with ``prefix`` and contain ``file_name``."""
        escaped = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", parent)
        matches = (
            self._system.globStatus(self._path(f"{escaped}/{prefix}*/{file_name}"))
            or []
        )
        return sorted(match.getPath().getParent().getName() for match in matches)

    def size(self, path: str) -> int:
        """Return the total size in bytes of the file or directory at ``path``."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a directory. The path must exist."""
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def write_text(self, path: str, text: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a binary file, failing if it already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(content)

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        """Read a whole file as bytes. The file must fit in memory."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def create_temporary(self, directory: str) -> None:
        """Create a directory that is deleted on application exit, failing if it already exists."""
        path = self._path(directory)
        if self._system.exists(path):
            raise FileExistsError(directory)
        self._system.mkdirs(path)
        self._system.deleteOnExit(path)

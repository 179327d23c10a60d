"""File operations that jobs need beyond Spark's readers and writers, for any Hadoop file system.

Output is *published* without renames, since object stores have no atomic rename. Data is written to a directory
``<name>-<random>``, then committed by creating an empty marker file ``_<name>-<random>.done`` next to it. A directory
without its marker is incomplete, and readers skip it.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)


def literal_path(path: str) -> str:
    """Escape glob characters such as ``[`` and ``*`` so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A file or directory, accessed with the Spark session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._hadoop_path).toUri().getPath()

    def uri(self) -> str:
        return self._fs.makeQualified(self._hadoop_path).toUri().toString()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            f"{literal_path(prefix)}*"
        )
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path, glob_filter)
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match a glob pattern."""
        glob_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{literal_path(self.path)}/{pattern}"
        )
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(glob_path) or []
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._fs.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def published(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the published subdirectories that start with ``prefix``."""
        return [
            marker[1:].removesuffix(".done")
            for marker in self.names(f"_{prefix}")
            if marker.endswith(".done")
        ]

    @contextmanager
    def publishing(self, name: str) -> Iterator[ManagedFolder]:
        """Yield a new subdirectory to write to, and publish it under ``name`` on success.

        Existing output is never overwritten: ``FileExistsError`` is raised if the name is already published.
        """
        folder = ManagedFolder(self, name)
        try:
            yield folder
            if self.published(f"{name}-"):
                raise FileExistsError(f"{self.path}/{name}")
        except Exception:
            folder.remove()
            raise
        # The marker may have been written even if this call fails, so the directory is not cleaned up.
        folder.mark_complete()
        _log.info("published %s", folder.path)


class ManagedFolder(Location):
    """A new, randomly named directory owned by this process. Only managed directories are ever deleted."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")
        self._parent = parent
        self._marker: Location | None = None

    def mark_complete(self) -> None:
        self._marker = self._parent / f"_{self.name}.done"
        self._marker.write_bytes(b"")

    def remove(self, subdir: str = "") -> None:
        """Delete the directory and its marker, or only ``subdir`` if given."""
        if self._marker and not subdir:
            self._fs.delete(self._marker._hadoop_path, False)
        self._fs.delete((self / subdir)._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self.make_folder()
        self._fs.deleteOnExit(self._hadoop_path)

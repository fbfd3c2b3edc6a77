"""File and directory operations on any Hadoop file system. These are metadata-only and never read or write rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def base_name(path: str) -> str:
    """Return the last segment of a path."""
    return path.rstrip("/").rpartition("/")[2]


class Storage:
    """Wrapper around the file system for ``uri``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(uri).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is an existing file rather than a directory or glob pattern."""
        return self._files.isFile(self._path(path))

    def is_empty_folder(self, path: str) -> bool:
        """Return whether ``path`` is a directory with no entries visible to Spark."""
        return not self.is_file(path) and not any(self._visible(f"{path}/*"))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted matching paths, excluding names that Spark treats as hidden (``_`` or ``.`` prefix)."""
        return sorted(self._visible(pattern))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._files.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def _visible(self, pattern: str) -> Iterator[str]:
        paths = (
            status.getPath().toString()
            for status in self._files.globStatus(self._path(pattern)) or ()
        )
        return (path for path in paths if not base_name(path).startswith(("_", ".")))


class ScratchFolder(Storage):
    """A uniquely named temporary directory in ``parent``. It is the only kind of path that this package ever deletes.

    It is deleted at the end of a ``with`` block, or else on application exit. ``outlives_failure`` disables the cleanup
    on application exit, so the directory remains until it is discarded.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: str,
        prefix: str,
        outlives_failure: bool = False,
    ) -> None:
        super().__init__(spark, parent)
        self.name = f"{prefix}_{uuid.uuid4().hex}"
        self.root = self.qualified(f"{parent}/{self.name}")
        self.make_folder(self.root)
        if not outlives_failure:
            self._files.deleteOnExit(self._path(self.root))

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path(self.root), True)

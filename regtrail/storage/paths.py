"""Basic file operations for any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def arrow_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a ``StoragePath.absolute`` URI with Arrow, since tasks have no Spark session."""
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe="/:@")
    )


@dataclass(frozen=True)
class StoragePath:
    """A file, directory or glob, resolved with the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def child_names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def absolute(self) -> str:
        """Return the fully qualified URI, independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def last_match(self) -> StoragePath | None:
        """Return the last glob match in sort order, or ``None`` if nothing matches."""
        matches = self._fs.globStatus(self._path)
        return (
            StoragePath(self.spark, matches[-1].getPath().toString())
            if matches
            else None
        )

    def data_files(self) -> Iterator[tuple[str, int]]:
        """Recursively list the location and size of each non-hidden file.

        Spark's readers silently skip zero-byte files, so detecting them requires a listing.
        """
        return (
            (file.getPath().toString(), file.getLen()) for file in self._file_statuses()
        )

    def dated_files(self) -> Iterator[tuple[str, int, int]]:
        """List files like ``data_files``, adding each file's modification time in milliseconds."""
        for file in self._file_statuses():
            yield file.getPath().toString(), file.getLen(), file.getModificationTime()

    def total_bytes(self) -> int:
        """Sum file sizes recursively in one request; return 0 if the path does not exist."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def file_count(self) -> int:
        """Count files recursively in one request, including hidden files."""
        return self._fs.getContentSummary(self._path).getFileCount()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"{self.uri} could not be moved to {target.uri}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Write a temporary file and rename it into place; return ``False`` if this path exists."""
        temp_path = StoragePath(
            self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft"
        )._path
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._fs.exists(self._path) and self._fs.rename(
            temp_path, self._path
        )

    def _file_statuses(self) -> Iterator:
        stack = list(self._fs.globStatus(self._path) or [])
        while stack:
            status = stack.pop()
            if status.isFile():
                yield status
            else:
                children = self._fs.listStatus(status.getPath())
                stack += [
                    c
                    for c in children
                    if not c.getPath().getName().startswith(("_", "."))
                ]

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryFolder:
    """A temporary directory under ``parent``, deleted by ``discard`` or on application exit."""

    def __init__(self, parent: StoragePath) -> None:
        self._own = parent / uuid.uuid4().hex
        self._own._fs.mkdirs(self._own._path)
        self._own._fs.deleteOnExit(self._own._path)

    @property
    def uri(self) -> str:
        return self._own.uri

    def discard(self) -> None:
        self._own._fs.delete(self._own._path, True)
        self._own._fs.cancelDeleteOnExit(self._own._path)

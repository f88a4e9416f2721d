"""File operations that Spark's readers and writers don't provide, for any Hadoop file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def fingerprint_files(spark: SparkSession, roots: list[str], suffix: str = "") -> str:
    """Fingerprint files with `suffix` under `roots` from metadata alone, to detect additions, deletions and rewrites."""
    files = spark.read.format("binaryFile").load(
        roots, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
    )
    count, digest = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{count}:{digest}"


class Folder:
    """A folder on local disk, HDFS or an object store. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(path)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(root)

    def _child(self, name: str):
        return self._new_path(self._root, name)

    def uri(self) -> str:
        """Return the folder's fully qualified URI."""
        return self._root.toUri().toASCIIString()

    def uri_path(self) -> str:
        """Return the folder's URI-encoded absolute path, without scheme or host."""
        return self._root.toUri().getRawPath()

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        return [
            entry.getPath().getName()
            for entry in self._fs.globStatus(self._child(pattern)) or ()
        ]

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._fs.exists(self._child(name))

    def hidden_entries(self) -> tuple[list[str], list[str]]:
        """Recursively find entries whose names start with `_` or `.`, and return full paths as (folders, files)."""
        folders, files, glob_prefix = [], [], ""
        while self._fs.globStatus(self._child(f"{glob_prefix}*")):
            for entry in self._fs.globStatus(self._child(f"{glob_prefix}[_.]*")):
                (folders if entry.isDirectory() else files).append(
                    entry.getPath().toString()
                )
            glob_prefix += "*/"
        return folders, files

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_name = f"draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Move a file, creating parent folders as needed. Never overwrites an existing file."""
        destination = self._child(target)
        if self._fs.exists(destination):
            raise FileExistsError(destination.toString())
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._child(source), destination):
            raise OSError(f"could not move {source} to {destination.toString()}")

    def create_subfolder(self, name: str) -> None:
        """Create a subfolder if it doesn't exist."""
        self._fs.mkdirs(self._child(name))

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(folder)
        self._fs.deleteOnExit(folder)
        return folder.toString()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it when the context exits."""
        temp_path = self.create_temporary(prefix)
        try:
            yield temp_path
        finally:
            self._fs.delete(self._new_path(temp_path), True)
            self._fs.cancelDeleteOnExit(self._new_path(temp_path))

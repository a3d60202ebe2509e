"""Small-file I/O and directory listings on any file system configured for Spark."""

from __future__ import annotations

import json
from typing import Any

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Names are paths relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        sc = spark.sparkContext
        self._new_path = JavaClass(
            "org.apache.hadoop.fs.Path", sc._gateway._gateway_client
        )
        self._system = self._path().getFileSystem(sc._jsc.hadoopConfiguration())

    def _path(self, name: str = "") -> Any:
        return self._new_path(f"{self.root}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI; paths without a scheme resolve to the default file system."""
        return self._system.makeQualified(self._path()).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._path(name))

    def is_folder(self) -> bool:
        """Return True if the root path is a directory, or False if it is a file."""
        return self._system.getFileStatus(self._path()).isDirectory()

    def create(self, name: str = "") -> None:
        self._system.mkdirs(self._path(name))

    def create_temporary(self) -> None:
        """Create this directory, which must not already exist, and mark it for deletion on exit."""
        if self.exists():
            raise FileExistsError(self.root)
        self.create()
        self._system.deleteOnExit(self._path())

    def remove_temporary(self) -> None:
        """Delete this directory now if ``create_temporary`` created it; otherwise do nothing."""
        if self._system.cancelDeleteOnExit(self._path()):
            self._system.delete(self._path(), True)

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(name)).getLength()

    def children(self, name: str = "") -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._system.listStatus(self._path(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def any_child(self, name: str) -> str | None:
        """Return one entry's root-relative path without a full listing, or None if none exists."""
        if not self.exists(name):
            return None
        entries = self._system.listStatusIterator(self._path(name))
        return (
            f"{name}/{entries.next().getPath().getName()}"
            if entries.hasNext()
            else None
        )

    def move(self, name: str, new_name: str) -> None:
        if not self._system.rename(self._path(name), self._path(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.root}")

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._system.create(self._path(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        self.write_bytes(name, json.dumps(value).encode())

    def read_json(self, name: str) -> Any:
        """Read a JSON file, returning None if it is missing or invalid (e.g. a partial write)."""
        if not self.exists(name):
            return None
        stream = self._system.open(self._path(name))
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

"""Directory listing and small JSON file I/O on any file system Spark is configured for."""

from __future__ import annotations

import copy
import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._make_path(path)
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._file_system.makeQualified(hadoop_path).toString()

    def _child(self, name: str) -> Any:
        return self._make_path(f"{self.path}/{name}")

    def subfolder(self, name: str) -> Folder:
        """Return the folder at the given relative path."""
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def holds(self, name: str = ".") -> bool:
        """Return whether the named file or subfolder exists. Defaults to checking this path."""
        return self._file_system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, excluding hidden entries."""
        if not self.holds():
            return []
        entries = self._file_system.listStatus(self._child("."))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def is_file(self) -> bool:
        """Return whether this path is a file. The path must exist."""
        return self._file_system.getFileStatus(self._child(".")).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._file_system.getContentSummary(self._child(".")).getLength()

    def modified(self) -> int:
        """Return this path's modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._child(".")).getModificationTime()

    def starts_with(self, prefix: bytes) -> bool:
        """Return whether the file's content starts with ``prefix``."""
        stream = self._file_system.open(self._child("."))
        try:
            return bytes(stream.readNBytes(len(prefix))) == prefix
        finally:
            stream.close()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._child("."))

    def rename(self, name: str, new_name: str) -> None:
        """Move an entry within the folder; raise if the destination exists."""
        if self.holds(new_name) or not self._file_system.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"Cannot move {name} to {self.path}/{new_name}")

    def read_json(self, name: str) -> Any:
        """Parse a small JSON file."""
        stream = self._file_system.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_json(self, name: str, record: Any) -> None:
        """Create a JSON file atomically; raise if it already exists."""
        self.add_file(name, json.dumps(record, indent=1).encode())

    def add_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically; raise if it already exists."""
        temp_name = f"_{uuid.uuid4().hex}.tmp"
        stream = self._file_system.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

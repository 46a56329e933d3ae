"""Small-file I/O through the Hadoop FileSystem API, supporting any storage Spark can read."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Names are relative to it unless they are full URIs."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._to_path(path)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(root).toString()

    def resolve(self, name: str) -> str:
        return name if ":/" in name else f"{self.uri}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def list(self, name: str = "") -> list[str]:
        """Return a subdirectory's non-hidden entries, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def partitions(self, name: str, depth: int) -> list[str]:
        """List ``column=value`` partition paths ``depth`` levels below ``name`` with one glob."""
        statuses = self._fs.globStatus(self._path(name + "/*=*" * depth))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(re.findall(re.escape(name) + "/[^/,}]+" * depth, listing))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temp file. Return False if the target exists."""
        target_path = self._path(name)
        temp_path = self._to_path(target_path.getParent(), f"_{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._fs.exists(target_path) and self._fs.rename(
            temp_path, target_path
        )

    def _path(self, name: str):
        return self._to_path(self.resolve(name))

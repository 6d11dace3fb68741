"""Utilities for small control files and directory listings on Hadoop-compatible file systems."""

from __future__ import annotations

import os
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Spark config key declaring that no two jobs write to the same table concurrently.
SINGLE_WRITER_SETTING = "spark.tillworks.singleWriter"

# File systems where a rename is atomic and fails if the destination exists.
EXCLUSIVE_RENAME_SCHEMES = {"abfs", "abfss", "hdfs", "swebhdfs", "webhdfs"}


class Folder:
    """A directory on a Hadoop file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the full path of `name`."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Check whether the file or directory `name` exists."""
        return self._system.exists(self._locate(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match `pattern`."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus(self._locate(pattern)) or []
        paths = (matches[index].getPath().toString() for index in range(len(matches)))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def modified_at(self, name: str) -> datetime:
        """Return the last modification time of `name` in UTC."""
        millis = self._system.getFileStatus(self._locate(name)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small file. Raises `FileExistsError` if it already exists.

        Exactly one concurrent writer succeeds. File systems without this guarantee are
        rejected unless the session is configured for single-writer mode.
        """
        target_path = self._locate(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self._claim(temp_path, target_path)
        finally:
            self._system.delete(temp_path, False)

    def _claim(self, source, target) -> None:
        uri = self._system.resolvePath(source).toUri()
        is_single_writer = (
            self._spark.conf.get(SINGLE_WRITER_SETTING, "false").lower() == "true"
        )
        if uri.getScheme() == "file" and not is_single_writer:
            # A local rename would overwrite an existing target, whereas a hard link fails.
            os.link(
                uri.getPath(),
                os.path.join(os.path.dirname(uri.getPath()), target.getName()),
            )
        elif uri.getScheme() not in EXCLUSIVE_RENAME_SCHEMES and not is_single_writer:
            raise RuntimeError(
                f"{self.path} cannot tell two writers apart; "
                f"set {SINGLE_WRITER_SETTING}=true if only one job writes there at a time"
            )
        elif self._system.exists(target) or not self._system.rename(source, target):
            raise FileExistsError(target.toString())

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))


class ManagedFolders(Folder):
    """A directory that allocates unique subdirectories and restricts deletion to them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._handed_out: set[str] = set()

    def new_name(self, prefix: str) -> str:
        """Allocate a unique subdirectory name."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._handed_out.add(name)
        return name

    def owns(self, name: str) -> bool:
        """Check whether `name` is, or is inside, a subdirectory allocated by this instance."""
        parts = name.split("/")
        return parts[0] in self._handed_out and ".." not in parts

    def remove(self, name: str) -> None:
        """Delete a file or directory owned by this instance."""
        if not self.owns(name):
            raise PermissionError(f"{self.child(name)} was not made by this run")
        self._system.delete(self._locate(name), True)

"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, with scheme and authority, so it resolves the same way on every host."""
        return self._file_system.makeQualified(self._path).toString()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def contains(self, name: str) -> bool:
        """Return whether a file or directory exists at the relative path ``name``."""
        return self._file_system.exists(self._new_path(self._path, name))

    def find(self, pattern: str) -> list[str]:
        """Return the full paths that match a relative glob pattern."""
        matches = (
            self._file_system.globStatus(self._new_path(self._path, pattern)) or []
        )
        return [match.getPath().toString() for match in matches]

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        entries = self._file_system.listStatus(self._path)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def hand_over(self, name: str, target: Folder) -> None:
        """Move the entry ``name`` into ``target`` with a single rename."""
        source = self._new_path(self._path, name)
        if not self._file_system.rename(source, self._new_path(target._path, name)):
            raise OSError(f"Could not move {source} into {target._path}.")

    def remove(self) -> None:
        """Delete the directory recursively. Callers only use this on directories they created in the same run."""
        self._file_system.delete(self._path, True)

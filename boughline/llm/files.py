"""Task-side file I/O on shared storage, for formats that Spark has no writer for."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from boughline.sources.folders import Folder

# Map Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its full path. Raise if it is not empty; existing files are never deleted."""
    folder = Folder(spark, path)
    if folder.find("*"):
        raise FileExistsError(f"{path} is not empty. Choose a new output folder.")
    folder.create()
    return folder.full_path()


def make_part_file_name(file_index: int, suffix: str) -> str:
    """Return a part file name for the current task that is stable across retries and sorts in partition order."""
    return f"part-{TaskContext.get().partitionId():07d}-{file_index:06d}{suffix}"


@contextmanager
def publish(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task leaves no partial file at ``path``.

    Callers write identical bytes on every attempt, so overwriting an earlier attempt's file is safe.
    """
    fs, target_path = _resolve_filesystem(path)
    folder, _, name = target_path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as file:
        yield file
    fs.move(temp_path, target_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading, transparently decompressing ``.gz`` files."""
    fs, source_path = _resolve_filesystem(path)
    return fs.open_input_stream(source_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, authority, uri_path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(/.*)", path, re.DOTALL
    ).groups("")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(uri_path)}"
    )

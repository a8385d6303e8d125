"""Small-file I/O and directory metadata, using the Hadoop FileSystem that Spark resolves for each path."""

import json
import uuid
from collections.abc import Iterable
from typing import Any
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Bypass local checksum files, which would make a feature list or metrics file unreadable after a manual edit.
    return (fs.getRawFileSystem() if fs.getScheme() == "file" else fs), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path`` if it exists, or raise ``FileNotFoundError`` with ``description`` in the message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Cannot find {description}: {path} does not exist")
    return path


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and directories that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last file name, in sort order, that matches a glob pattern, or ``None`` if none does."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def contains_any_file(spark: SparkSession, directory: str, uris: Iterable[str]) -> bool:
    """Return whether any of ``uris`` is under ``directory``, at any depth."""
    fs, hadoop_path = _resolve_path(spark, directory)
    root = urlsplit(fs.makeQualified(hadoop_path).toUri().toString())
    return any(
        uri[:2] == root[:2] and uri.path.startswith(f"{root.path}/")
        for uri in map(urlsplit, uris)
    )


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, require_path(spark, path, "the file"))
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path))


def write_json(
    spark: SparkSession, path: str, content: Any, indent: int | None = 2
) -> None:
    """Write a small JSON file."""
    write_text(spark, path, json.dumps(content, indent=indent) + "\n")


def create_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a JSON file, raising ``FileExistsError`` if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, content)
    rename(spark, temp_path, path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` if ``new_path`` already exists."""
    fs, destination = _resolve_path(spark, new_path)
    if fs.exists(destination) or not fs.rename(
        _resolve_path(spark, path)[1], destination
    ):
        raise FileExistsError(f"{new_path} was written by another job")


class OwnFolder:
    """A temporary directory with a unique random name. The library only deletes directories created this way."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

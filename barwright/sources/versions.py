"""Atomic, versioned commits on plain files.

A writer writes its data to a new folder, then adds a numbered commit record that points to it. Readers use
the latest record, so partial writes are never visible. Concurrent writers are not supported.
"""

import uuid
from typing import Any

from pyspark.sql import SparkSession

from barwright.sources import files


class VersionLog:
    """A log of numbered commit records stored under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def latest(self) -> int:
        """Return the latest version number (1-based), or 0 if the log is empty."""
        file_name = files.find_last_match(self.spark, f"{self.path}/versions/*.json")
        return int(file_name.removesuffix(".json")) if file_name else 0

    def record(self, version: int | None = None) -> dict[str, Any]:
        """Return the commit record for ``version`` (default: latest), or an empty dict if the log is empty."""
        version = self.latest() if version is None else version
        return (
            files.read_json(self.spark, self._record_path(version)) if version else {}
        )

    def publish(self, version: int, record: dict[str, Any]) -> None:
        """Atomically write the commit record, making the version visible to readers."""
        files.create_json_atomic(self.spark, self._record_path(version), record)

    @staticmethod
    def folder_name(version: int) -> str:
        """Generate a unique data folder name for a version, so retries do not collide with earlier attempts."""
        return f"v{version}-{uuid.uuid4().hex[:12]}"

    def _record_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

"""Staging and caching utilities for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwright.sources.files import OwnFolder

SHARED_FOLDER_KEY = "spark.checkpoint.dir"

_scope: ContextVar[list[OwnFolder] | None] = ContextVar("staging_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temporary folder if it is unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barwright-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new path under the shared folder."""
    return output or OwnFolder(spark, get_shared_folder(spark), "output").path


def create_staging_folder(spark: SparkSession) -> OwnFolder:
    """Create a staging folder under the shared folder.

    It is deleted when the enclosing ``staging_scope`` exits, or at application exit if there is no active scope.
    """
    folder = OwnFolder(spark, get_shared_folder(spark), "stage")
    scope = _scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder


def materialize(table: DataFrame, folder: OwnFolder | None = None) -> DataFrame:
    """Write a DataFrame to an empty staging folder and read it back to avoid recomputing it in later actions."""
    return _write_and_read(table, folder or create_staging_folder(table.sparkSession))


@contextmanager
def staging_scope() -> Iterator[None]:
    """Track the staging folders created inside the block and delete them on exit."""
    folders: list[OwnFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


class StagingSlot:
    """Materializes and caches the current DataFrame of an iterative job, cleaning up the previous one each time."""

    def __init__(self, write_options: Mapping[str, int] | None = None) -> None:
        self.table: DataFrame | None = None
        self._write_options = write_options or {}
        self._cleanup = ExitStack()

    def put(self, table: DataFrame) -> None:
        """Materialize and cache ``table``, which may be derived from the DataFrame it replaces."""
        with self._cleanup.pop_all():
            folder = OwnFolder(
                table.sparkSession, get_shared_folder(table.sparkSession), "stage"
            )
            self._cleanup.callback(folder.remove)
            self.table = self._cleanup.enter_context(
                cached(_write_and_read(table, folder, **self._write_options))
            )

    def __enter__(self) -> "StagingSlot":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cleanup.close()


@contextmanager
def cached(
    table: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame until the block exits. Lineage is preserved, so lost partitions are recomputed."""
    table.persist(level)
    try:
        yield table
    finally:
        table.unpersist()


def create_summary_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any] | Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as model metrics. Fields missing from a mapping are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(struct_type.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _write_and_read(table: DataFrame, folder: OwnFolder, **options: int) -> DataFrame:
    table.write.mode("append").options(**options).parquet(folder.path)
    return table.sparkSession.read.schema(table.schema).parquet(folder.path)

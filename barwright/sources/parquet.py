"""Reading and writing Parquet tables and the price bar archive."""

import datetime
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, month, year

from barwright.functions.values import in_date_range
from barwright.schema import STORED_BAR_SCHEMA
from barwright.sources import files

BUILT_IN_CODECS = ("none", "snappy", "gzip", "zstd", "lz4", "lz4_raw")

# Codecs that are available only if their class is on the cluster's classpath.
PLUG_IN_CODECS = {
    "brotli": "org.apache.hadoop.io.compress.BrotliCodec",
    "lzo": "com.hadoop.compression.lzo.LzoCodec",
}


def require_codec(spark: SparkSession, codec: str) -> str:
    """Return ``codec``, or raise ``ValueError`` before anything is written if Spark cannot use it."""
    if codec in BUILT_IN_CODECS:
        return codec
    if codec in PLUG_IN_CODECS and isinstance(
        getattr(spark._jvm, PLUG_IN_CODECS[codec]), JavaClass
    ):
        return codec
    raise ValueError(
        f"Parquet codec {codec!r} is not available; choose from {', '.join(BUILT_IN_CODECS)}"
    )


@contextmanager
def table_writer(table: DataFrame, path: str) -> Iterator[DataFrameWriter]:
    """Yield a writer whose ``save()`` writes to ``path``, which must be new or a previous output of this library.

    Overwrites go to a sibling staging directory, so a failed job leaves the existing table readable. On success
    the new table is swapped in and the old one is kept as ``.<name>.superseded-<id>``. The first write creates a
    hidden marker file next to the directory, which later writes use to recognize it as this library's output.
    """
    spark = table.sparkSession
    parent, name = posixpath.split(path.rstrip("/"))
    hidden_prefix = posixpath.join(parent, f".{name}")
    if not (files.exists(spark, path) and files.size_bytes(spark, path)):
        files.write_text(spark, f"{hidden_prefix}.barwright", "")
        yield table.write.mode("append").option("path", path)
        return

    written_by_spark = files.exists(spark, f"{path}/_SUCCESS") or files.exists(
        spark, f"{path}/_temporary"
    )
    if not (written_by_spark and files.exists(spark, f"{hidden_prefix}.barwright")):
        raise FileExistsError(
            f"{path} holds files that are not an earlier output; choose another folder"
        )
    if files.contains_any_file(spark, path, table.inputFiles()):
        raise ValueError(
            f"{path} cannot be replaced, as the job reads from it; choose another folder"
        )
    with files.OwnFolder(spark, parent or ".", f".{name}.draft") as staging_dir:
        yield table.write.option("path", f"{staging_dir.path}/{name}")
        files.rename(spark, path, f"{hidden_prefix}.superseded-{uuid.uuid4().hex}")
        files.rename(spark, f"{staging_dir.path}/{name}", path)
    spark.catalog.refreshByPath(path)


def write_parquet(
    table: DataFrame, path: str, codec: str = "snappy", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table as Parquet, overwriting any previous output, and return a DataFrame that reads it back."""
    spark = table.sparkSession
    require_codec(spark, codec)
    with table_writer(table, path) as writer:
        writer.partitionBy(*partition_by).save(format="parquet", compression=codec)
    return spark.read.schema(table.schema).parquet(path)


def write_archive(bars: DataFrame, path: str, codec: str = "gzip") -> None:
    """Archive bars unchanged, partitioned by year, clustered by month and sorted by date within each file."""
    df = bars.withColumns({"year": year("date"), "month": month("date")})
    # Rebalancing coalesces small monthly partitions and splits skewed ones, so output files are evenly sized.
    clustered_df = (
        df.hint("rebalance", "year", "month")
        .drop("month")
        .sortWithinPartitions("year", "date")
    )
    write_parquet(clustered_df, path, codec, partition_by=["year"])


def read_archive(
    spark: SparkSession,
    path: str,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
) -> DataFrame:
    """Read the archived bars from ``start`` to ``end``, or all bars if either bound is omitted."""
    files.require_path(spark, path, "the archive")
    archive = spark.read.schema(f"{STORED_BAR_SCHEMA}, year int").parquet(path)
    if start and end:
        archive = archive.where(col("year").between(start.year, end.year))
    return archive.where(in_date_range(start, end)).drop("year")

"""CSV price files: typed reading and writing, and raw lines for validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    replace,
    substring_index,
    url_decode,
    url_encode,
    when,
)

from barwright.functions.values import finite_or_null
from barwright.schema import BAR_COLUMNS, BAR_SCHEMA, PRICE_COLUMNS
from barwright.sources import files
from barwright.sources.parquet import table_writer

# RFC 4180: embedded quotes are doubled, backslashes are literal, and whitespace is part of the field.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A multipart file is stored as a partition directory named `file=<URL-encoded name>`.
_FILE_PARTITION_COLUMN = "file"


def write_csv(bars: DataFrame, path: str) -> None:
    """Write the seven bar columns. Nulls, non-finite prices and empty names become empty fields."""
    output_df = bars.select(*BAR_COLUMNS).withColumns(
        {column: finite_or_null(column) for column in PRICE_COLUMNS}
    )
    with table_writer(output_df, path) as writer:
        writer.save(format="csv", emptyValue="", **CSV_OPTIONS)


def read_csv(
    spark: SparkSession, path: str, schema: str | None = BAR_SCHEMA
) -> DataFrame:
    """Read CSV files, failing on a malformed line or on a header that does not match ``schema``.

    With ``schema=None`` the types are inferred, at the cost of a second scan.
    """
    reader = spark.read.options(**CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
    return reader.csv(
        files.require_path(spark, path, "the CSV input"),
        schema,
        inferSchema=schema is None,
    )


def read_csv_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the CSV header."""
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``file_name, line_no, line_text`` rows as text files. Large files are split into part files."""
    text = col("line_text")
    # Readers strip a leading byte order mark (BOM), so a line that starts with one must never be first in a part file.
    bom_safe_text = when(
        text.startswith("\N{BYTE ORDER MARK}"), concat(lit("\n"), text)
    ).otherwise(text)
    partitioned_df = (
        lines.withColumn(_FILE_PARTITION_COLUMN, url_encode("file_name"))
        .repartitionByRange(_FILE_PARTITION_COLUMN, "line_no")
        .sortWithinPartitions(_FILE_PARTITION_COLUMN, "line_no")
        .select(_FILE_PARTITION_COLUMN, bom_safe_text.alias("line_text"))
    )
    with table_writer(partitioned_df, path) as writer:
        writer.partitionBy(_FILE_PARTITION_COLUMN).save(format="text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under ``path`` as ``file_name, line_text`` rows."""
    return add_file_name(
        spark.read.text(
            files.require_path(spark, path, "the CSV input"), recursiveFileLookup=True
        )
    )


def add_file_name(text_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming text scan to ``file_name, line_text`` rows."""
    path_suffix = substring_index("_metadata.file_path", "/", -2)
    is_multipart = col("in_parts")
    name = col("name")
    parsed_df = text_df.select("value", path_suffix.alias("path")).select(
        "value",
        col("path").startswith(f"{_FILE_PARTITION_COLUMN}=").alias("in_parts"),
        when(is_multipart, substring_index(substring_index("path", "/", 1), "=", -1))
        .otherwise(substring_index("path", "/", -1))
        .alias("name"),
    )
    # Names are percent-encoded in the URI. Multipart names are also encoded as partition values and by `write_lines`.
    decoded = when(
        is_multipart, url_decode(_percent_decode(_percent_decode(name)))
    ).otherwise(_percent_decode(name))
    file_name = when(name.contains("%") | name.contains("+"), decoded).otherwise(name)
    return parsed_df.select(
        file_name.alias("file_name"), col("value").alias("line_text")
    )


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))

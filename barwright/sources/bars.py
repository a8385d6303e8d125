"""Loading a price history from CSV or Parquet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
)

from barwright.functions.csv_fields import parse_date
from barwright.schema import BAR_COLUMNS, BAR_TYPES, require_columns
from barwright.sources import files
from barwright.sources.csv import read_csv_columns, read_csv
from barwright.sources.scratch import materialize, create_summary_df

_BLOCK_OFFSET_SCHEMA = "_file string, _block bigint, _shift bigint"


def load_bars(
    spark: SparkSession, path: str, date_format: str | None = None
) -> DataFrame:
    """Read a CSV or Parquet file or folder as ``bar_id`` and the seven typed bar columns.

    Columns are matched by name. Dates stored as timestamps or strings (ISO unless ``date_format`` is given)
    are converted. A value that cannot be cast safely, such as a fractional volume, fails the job. If the files
    have no ``bar_id``, IDs are assigned in file order, preserving the order of duplicates of a ticker and date.
    """
    files.require_path(spark, path, "the price bars")
    source_df = (
        _read_by_header(spark, path, date_format)
        if _is_csv(spark, path)
        else spark.read.parquet(path)
    )
    require_columns(source_df, BAR_COLUMNS, f"the price bars at {path}")
    source_types = dict(source_df.dtypes)
    typed_columns = [
        _cast_or_raise(column, source_types[column], dtype, date_format)
        for column, dtype in BAR_TYPES.items()
    ]
    if "bar_id" in source_types:
        return source_df.select(
            _cast_or_raise("bar_id", source_types["bar_id"], "bigint"), *typed_columns
        )
    return _assign_bar_ids(source_df, typed_columns)


def _cast_or_raise(
    column: str, source_type: str, target_type: str, date_format: str | None = None
) -> Column:
    value = col(column)
    if source_type == target_type:
        return value
    use_date_format = date_format and (source_type, target_type) == ("string", "date")
    converted = (
        parse_date(value, date_format)
        if use_date_format
        else value.try_cast(target_type)
    )
    is_valid = (
        converted == value
        if target_type == "bigint" and source_type != "string"
        else converted.isNotNull()
    )
    error_message = concat(
        lit(f"Cannot load the {column} "),
        value.cast("string"),
        lit(f" as {target_type}"),
    )
    return (
        when(value.isNull() | is_valid, converted)
        .otherwise(raise_error(error_message))
        .alias(column)
    )


def _assign_bar_ids(source_df: DataFrame, columns: list[Column]) -> DataFrame:
    """Assign a sequential ``bar_id``, starting at 1, to the rows of a file scan without sorting them.

    Row IDs are consecutive within each file block, so each block only needs an offset.
    The IDs are materialized because another scan could assign the blocks to different partitions.
    """
    block_key = {
        "_file": col("_metadata.file_path"),
        "_block": col("_metadata.file_block_start"),
    }
    df = materialize(
        source_df.withColumns(block_key).select(
            *block_key, monotonically_increasing_id().alias("_row"), *columns
        )
    )
    offsets, next_id = [], 1
    # Safe to collect: one row per input block is no larger than the file listing already on the driver.
    for file_path, block_start, min_row_id, row_count in sorted(
        df.groupBy(*block_key).agg(F.min("_row"), count("*")).collect()
    ):
        offsets.append((file_path, block_start, next_id - min_row_id))
        next_id += row_count
    joined_df = df.join(
        create_summary_df(source_df.sparkSession, offsets, _BLOCK_OFFSET_SCHEMA),
        list(block_key),
    )
    return joined_df.select((col("_row") + col("_shift")).alias("bar_id"), *BAR_COLUMNS)


def _is_csv(spark: SparkSession, path: str) -> bool:
    return path.endswith((".csv", ".csv.gz")) or bool(
        files.find_last_match(spark, f"{path}/*.{{csv,csv.gz}}")
    )


def _read_by_header(
    spark: SparkSession, path: str, date_format: str | None
) -> DataFrame:
    column_types = BAR_TYPES | ({"date": "string"} if date_format else {})
    fields = (
        f"`{column}` {column_types.get(column, 'string')}"
        for column in read_csv_columns(spark, path)
    )
    return read_csv(spark, path, ", ".join(fields))

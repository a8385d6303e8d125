"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from barwright.schema import STORED_BAR_SCHEMA, UPDATE_SCHEMA
from barwright.sources import files

SCHEMAS = {
    "price_bars": STORED_BAR_SCHEMA,
    "bar_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "bar_updates": UPDATE_SCHEMA,
    "dashboard_requests": (
        "request_id bigint, requested_at timestamp, search_text string, ticker string, "
        "start_date date, end_date date"
    ),
    "format_trials": (
        "trial_id bigint, session_id bigint, scale string, format string, run_no int, row_count bigint, "
        "write_seconds double, read_seconds double, file_bytes bigint"
    ),
    "saved_models": (
        "model_id bigint, feature_columns string, intercept double, coefficients array<double>, "
        "trees array<array<struct<feature_index: int, threshold: double, left_node: int, right_node: int, "
        "leaf_value: double>>>"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files with the schema declared for ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        files.require_path(spark, path, f"the table {table_name}")
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, uncleaned price history from ``data_dir``."""
    return read_table(spark, data_dir, "price_bars")

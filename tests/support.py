"""Helpers for building small test tables and comparing results."""

import datetime
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from barwright.sources.versions import VersionLog

FIRST_DAY = datetime.date(2022, 6, 1)

_BAR_FIELDS = [
    ("date", pa.date32()),
    *((price, pa.float64()) for price in ("open", "high", "low", "close")),
    ("volume", pa.int64()),
    ("name", pa.string()),
]
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_TREE_NODE_TYPE = pa.struct(
    [
        ("feature_index", pa.int32()),
        ("threshold", pa.float64()),
        ("left_node", pa.int32()),
        ("right_node", pa.int32()),
        ("leaf_value", pa.float64()),
    ]
)
TABLE_FIELDS = {
    "price_bars": [("bar_id", pa.int64()), *_BAR_FIELDS],
    "bar_updates": [
        ("update_id", pa.int64()),
        ("sent_at", _TIMESTAMP_TYPE),
        *_BAR_FIELDS,
    ],
    "bar_lines": [
        ("line_id", pa.int64()),
        ("file_name", pa.string()),
        ("line_no", pa.int64()),
        ("line_text", pa.string()),
    ],
    "dashboard_requests": [
        ("request_id", pa.int64()),
        ("requested_at", _TIMESTAMP_TYPE),
        ("search_text", pa.string()),
        ("ticker", pa.string()),
        ("start_date", pa.date32()),
        ("end_date", pa.date32()),
    ],
    "format_trials": [
        ("trial_id", pa.int64()),
        ("session_id", pa.int64()),
        ("scale", pa.string()),
        ("format", pa.string()),
        ("run_no", pa.int32()),
        ("row_count", pa.int64()),
        ("write_seconds", pa.float64()),
        ("read_seconds", pa.float64()),
        ("file_bytes", pa.int64()),
    ],
    "saved_models": [
        ("model_id", pa.int64()),
        ("feature_columns", pa.string()),
        ("intercept", pa.float64()),
        ("coefficients", pa.list_(pa.float64())),
        ("trees", pa.list_(pa.list_(_TREE_NODE_TYPE))),
    ],
}


def day(number):
    return None if number is None else FIRST_DAY + datetime.timedelta(days=number)


def make_timestamp(hours):
    return datetime.datetime(2024, 1, 2, tzinfo=datetime.UTC) + datetime.timedelta(
        hours=hours
    )


def make_bar(bar_id, name, day_offset, close):
    """Return a ``price_bars`` row with all OHLC prices set to ``close``."""
    return (bar_id, day(day_offset), close, close, close, close, 100, name)


def update(update_id, hours, name, day_offset, close):
    """Return a ``bar_updates`` row with all OHLC prices set to ``close``."""
    return (update_id, make_timestamp(hours), *make_bar(0, name, day_offset, close)[1:])


def make_arrow_table(table_name, rows):
    schema = pa.schema(TABLE_FIELDS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder, **tables):
    """Write each table's rows to ``<folder>/<table_name>.parquet`` and return the folder path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), Path(folder) / f"{table_name}.parquet"
        )
    return str(folder)


@contextmanager
def setting(spark, key, value):
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)


def disable_broadcast(spark):
    """Temporarily disable automatic broadcast joins so that hot join keys are salted."""
    return setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at(path, version=None, after=False):
    """Raise ``Stopped`` just before or after the job publishes a version of the table or models at ``path``."""
    original_publish = VersionLog.publish

    def publish_or_stop(version_log, number, record):
        should_stop = version_log.path == path and version in (None, number)
        if after or not should_stop:
            original_publish(version_log, number, record)
        if should_stop:
            raise Stopped

    with mock.patch.object(VersionLog, "publish", publish_or_stop):
        yield


def run_selected_queries(request, spark, data_dir):
    """Run the ``query`` of each selected test that uses the calling fixture, and return futures keyed by query.

    On tiny tables, single-threaded planning dominates query time, so running queries concurrently saves minutes.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    queries = [test.callspec.params["query"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }


def run_sql(sql, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLE_FIELDS:
            if (path := Path(data_dir) / f"{table_name}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{path}'"
                )
        return pa.table(connection.sql(sql))


def run_sql_to_pandas(sql, data_dir) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def assert_matches_sql(result_df, sql, data_dir):
    assert_same_table(result_df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _sort_key(row):
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected

"""Row-level expressions for missing values, ratios and dates."""

import datetime
import json
import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    from_json,
    isnotnull,
    lit,
    pmod,
    try_divide,
    unix_micros,
    when,
)

MICROS_PER_DAY = 86_400_000_000


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def complex_literal(value: list | dict, schema: str) -> Column:
    """Build an array or map literal of SQL type ``schema``, sent to the JVM in one call regardless of size."""
    return from_json(lit(json.dumps(value)), schema)


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so downstream filters read the computed column instead of re-evaluating it.

    Spark pushes a filter through a projection by inlining the projected expressions, but stops at a
    generator. Use at most one per ``select``.
    """
    return explode(array(value))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison is enough."""
    return when(F.abs(value) < math.inf, as_column(value))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def all_not_null(columns: Iterable[Column | str]) -> Column:
    """Return true if every column is non-null."""
    return all_of(map(isnotnull, columns))


def percent_change(new: Column | str, old: Column | str) -> Column:
    """Return the percent change from ``old`` to ``new``, or null if either is null or ``old`` is 0."""
    return (try_divide(new, old) - 1) * 100


def in_date_range(
    start: datetime.date | None, end: datetime.date | None, column: str = "date"
) -> Column:
    """Match dates from ``start`` to ``end`` inclusive. If either bound is None, match every row."""
    if start is None or end is None:
        return lit(True)
    return col(column).between(start, end)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, MICROS_PER_DAY)
    return date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))

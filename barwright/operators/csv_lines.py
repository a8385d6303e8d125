"""Validation of raw CSV lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnull,
    struct,
    when,
)

from barwright.functions.csv_fields import (
    ISO_FORMAT,
    unquote_field,
    parse_date,
    parse_decimal,
    parse_integer,
    split_record,
)
from barwright.functions.values import any_of, with_pushdown_barrier
from barwright.schema import BAR_COLUMNS, BAR_VALUE_COLUMNS, PRICE_COLUMNS

HEADER = ",".join(BAR_COLUMNS)

ACCEPTED = "accepted"
SKIPPED = "skipped"
REJECTED = "rejected"

# Rejection reasons, in the order the checks are applied.
REJECTION_REASONS = ("shape", "date", "number", "name")


def classify_lines(lines: DataFrame, date_format: str = ISO_FORMAT) -> DataFrame:
    """Parse ``line_text`` into the seven bar columns and add a ``status``.

    The status is ``skipped`` for an empty or header line, ``accepted``, or the first of ``REJECTION_REASONS``
    that applies. Empty fields and ``NaN`` are missing values, allowed in all columns except ``date`` and ``name``.
    """
    line = col("line_text")
    fields = col("_fields")
    field_text = col("_text")
    unquoted = struct(
        *(
            unquote_field(get(fields, i)).alias(column)
            for i, column in enumerate(BAR_COLUMNS)
        )
    )
    parsed_columns = {
        "date": parse_date(field_text["date"], date_format),
        **{price: parse_decimal(field_text[price]) for price in PRICE_COLUMNS},
        "volume": parse_integer(field_text["volume"]),
        "name": field_text["name"],
    }
    status = (
        when(line.isin("", HEADER), SKIPPED)
        .when(~array_size(fields).eqNullSafe(len(BAR_COLUMNS)), "shape")
        .when(isnull("date"), "date")
        .when(
            any_of(
                isnull(column) & (field_text[column] != "NaN")
                for column in BAR_VALUE_COLUMNS
            ),
            "number",
        )
        .when(isnull("name"), "name")
        .otherwise(ACCEPTED)
    )
    return (
        lines.withColumn("_fields", with_pushdown_barrier(split_record(line)))
        .withColumn("_text", with_pushdown_barrier(unquoted))
        .withColumns(parsed_columns)
        .withColumn("status", with_pushdown_barrier(status))
        .drop("_fields", "_text")
    )


def parse_accepted_bars(lines: DataFrame) -> DataFrame:
    """Parse valid lines into bars, preserving the other input columns."""
    return (
        classify_lines(lines).where(_has_status(ACCEPTED)).drop("line_text", "status")
    )


def get_parse_results(lines: DataFrame, date_format: str = ISO_FORMAT) -> DataFrame:
    """Return each non-skipped line's ``outcome``, with its bar if accepted or raw text and ``reason`` if rejected."""
    is_accepted = _has_status(ACCEPTED)
    return (
        classify_lines(lines, date_format)
        .where(~_has_status(SKIPPED))
        .select(
            *(when(is_accepted, col(column)).alias(column) for column in BAR_COLUMNS),
            *lines.drop("line_text").columns,
            when(~is_accepted, col("status")).alias("reason"),
            when(~is_accepted, col("line_text")).alias("line_text"),
            when(is_accepted, ACCEPTED).otherwise(REJECTED).alias("outcome"),
        )
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Return per-file line counts by status, plus the ticker count and date range of the accepted lines."""
    is_accepted = _has_status(ACCEPTED)
    accepted_date = when(is_accepted, col("date"))
    return (
        classify_lines(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count_if(_has_status(SKIPPED)).alias("skipped"),
            count_if(is_accepted).alias("accepted"),
            *(
                count_if(_has_status(reason)).alias(f"bad_{reason}")
                for reason in REJECTION_REASONS
            ),
            count_distinct(when(is_accepted, col("name"))).alias("tickers"),
            F.min(accepted_date).alias("first_date"),
            F.max(accepted_date).alias("last_date"),
        )
    )


def _has_status(status: str) -> Column:
    return col("status") == status

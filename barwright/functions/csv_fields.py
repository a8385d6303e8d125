"""Strict parsing of CSV fields.

Spark's CSV reader tolerates stray quotes, parses ``1,204.50`` or ``5d`` as numbers, and cannot report why
a line is malformed. These expressions accept only well-formed input and return null for anything else.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

from barwright.functions.values import finite_or_null

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on very long lines.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
INTEGER_PATTERN = r"\A[+-]?\d++\z"

ISO_FORMAT = "yyyy-MM-dd"
DATE_PARTS = {"yyyy": r"((?!0000)\d{4})", "MM": r"(\d\d)", "dd": r"(\d\d)"}


def split_record(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes. Return null if the quoting is malformed."""
    has_valid_quoting = line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z")
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Return null for an empty field."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_date(text: Column, date_format: str = ISO_FORMAT) -> Column:
    """Parse a date strictly. The format must contain ``yyyy``, ``MM`` and ``dd``, in any order with any separators."""
    tokens = re.split(f"({'|'.join(DATE_PARTS)})", date_format)
    parts = tokens[1::2]
    if sorted(parts) != sorted(DATE_PARTS):
        raise ValueError(
            f"A date format needs each of yyyy, MM and dd once, got {date_format!r}"
        )
    pattern = (
        rf"\A{''.join(DATE_PARTS.get(token, re.escape(token)) for token in tokens)}\z"
    )
    iso_text = regexp_replace(
        text, pattern, "-".join(f"${parts.index(part) + 1}" for part in DATE_PARTS)
    )
    return when(
        text.rlike(pattern),
        (text if date_format == ISO_FORMAT else iso_text).try_cast("date"),
    )


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, with optional sign and exponent, as a double."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))

"""Column expressions shared by several operators. All of them run in the JVM."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def tokenize_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def uniform(seed: int | str, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


def complex_literal(value: Any, schema: str) -> Column:
    """Build a nested literal from JSON, since ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine`` function.

    Each pass doubles the range that an element covers. Appending to an array in a fold would be quadratic.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return let(
        values,
        lambda v: aggregate(
            sequence(lit(0), log2(size(v) + 1).cast("int")), v, scan_step
        ),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, fields)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def pack_other_columns(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except ``excluded_cols`` into a struct to avoid name collisions with an operator's columns."""
    return struct(
        *(
            col(f"`{name.replace('`', '``')}`")
            for name in df.drop(*excluded_cols).columns
        )
    )


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Expand a struct into top-level columns. Other columns replace fields of the same name or are appended."""
    fields = df.schema[struct_col].dataType.names
    other_cols = df.drop(struct_col).columns
    field_cols = [
        (
            col(name.lower())
            if name.lower() in other_cols
            else col(struct_col)[name].alias(name)
        )
        for name in fields
    ]
    return df.select(
        *field_cols,
        *(name for name in other_cols if name not in map(str.lower, fields)),
    )

"""Exact global row numbers without moving all rows to a single partition.

Rows are range-partitioned on sampled boundaries. The boundaries are collected and embedded in the query plan
as literals, so range assignment is deterministic across passes and task retries. The global row number is
the number of rows in preceding ranges plus the row number within the range.

Sort orders are ascending with nulls first and must not have ties. The input is scanned several times, so
pass a stored, staged or cached DataFrame.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    get,
    isnull,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from barwright.functions.values import as_column, with_pushdown_barrier, complex_literal
from barwright.operators.sizing import draw_planning_sample

SortOrder = Sequence[Column | str]

SAMPLES_PER_RANGE = 32

_RANGE = "_range"
_POSITION = "_position"
_FULL_PRECISION_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def nulls_last(*columns: str) -> list[Column]:
    """Return sort expressions that order by ``columns`` with nulls last."""
    return [expr for column in columns for expr in (isnull(column), col(column))]


def sort_key(order: SortOrder) -> Column:
    """Combine the sort expressions into a single comparable struct."""
    return struct(
        *(as_column(expr).alias(f"k{index}") for index, expr in enumerate(order))
    )


def as_point(key: Column) -> Column:
    """Serialize a sort key to JSON that ``add_range_id`` can parse losslessly."""
    return to_json(key, _FULL_PRECISION_OPTIONS)


def add_range_id(
    df: DataFrame, order: SortOrder, boundaries: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's range ID: the number of sorted ``boundaries`` at or before it, found by binary search."""
    key = sort_key(order)
    key_array_type = ArrayType(df.select(key).schema[0].dataType)
    range_id = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = ",".join(boundaries[2**level - 1 :: 2 ** (level + 1)])
        pivot = get(
            from_json(lit(f"[{pivots}]"), key_array_type, _FULL_PRECISION_OPTIONS),
            range_id,
        )
        df = df.withColumn(
            output_col, range_id * 2 + when(key >= pivot, 1).otherwise(0)
        )
    return (
        df.withColumn(output_col, with_pushdown_barrier(range_id))
        if len(boundaries) > 1
        else df
    )


class RangeIndex:
    """A DataFrame split into sort key ranges, with the row offset of each range."""

    def __init__(self, df: DataFrame, order: SortOrder):
        self._table = df
        self._order = list(order)
        boundaries = _compute_range_boundaries(df, self._order)
        self._ranged = add_range_id(df, order, boundaries, _RANGE)
        row_counts = dict(self._ranged.groupBy(_RANGE).count().collect())
        *self._offsets, self.size = accumulate(
            (row_counts.get(i, 0) for i in range(len(boundaries) + 1)), initial=0
        )

    def with_position(self, output_col: str = "row_no") -> DataFrame:
        """Add a 1-based global row number. The result is sorted within and across partitions."""
        return self._numbered(
            self._ranged.repartitionById(len(self._offsets), _RANGE), output_col
        )

    def with_part(self, start_positions: Sequence[int], output_col: str) -> DataFrame:
        """Add each row's bucket ID: the number of ascending ``start_positions`` at or before its row number.

        Only ranges that contain a start position are sorted. The full DataFrame is not shuffled.
        """
        start_positions = [start for start in start_positions if start <= self.size]
        range_ids = sorted(
            {bisect_left(self._offsets, start) - 1 for start in start_positions}
        )
        numbered_df = self._numbered(
            self._ranged.where(col(_RANGE).isin(range_ids)), _POSITION
        )
        boundaries_df = numbered_df.where(col(_POSITION).isin(start_positions))
        boundary_keys = dict(
            boundaries_df.select(_POSITION, as_point(sort_key(self._order))).collect()
        )
        return add_range_id(
            self._table,
            self._order,
            [boundary_keys[start] for start in start_positions],
            output_col,
        )

    def _numbered(self, ranged_df: DataFrame, output_col: str) -> DataFrame:
        offsets = complex_literal(self._offsets, "array<bigint>")
        local_row_number = row_number().over(
            Window.partitionBy(_RANGE).orderBy(*self._order)
        )
        return ranged_df.withColumn(
            output_col, get(offsets, col(_RANGE)) + local_row_number
        ).drop(_RANGE)


def with_position(
    df: DataFrame, order: SortOrder, output_col: str = "row_no"
) -> DataFrame:
    """Add a 1-based global row number in the given sort order."""
    return RangeIndex(df, order).with_position(output_col)


def head(df: DataFrame, order: Sequence[str], num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows in sort order, numbered as ``row_no``. Each task keeps only its top N."""
    sorted_rows = sort_array(collect_list(struct(*order, struct("*").alias("row"))))
    head_df = df.orderBy(*order).limit(num_rows).select(posexplode(sorted_rows))
    return head_df.select((col("pos") + 1).cast("bigint").alias("row_no"), "col.row.*")


def _compute_range_boundaries(df: DataFrame, order: SortOrder) -> list[str]:
    keys_df = df.select(sort_key(order).alias("key")).select("key.*")
    sample_df, num_ranges = draw_planning_sample(keys_df, SAMPLES_PER_RANGE)
    sorted_df = sample_df.orderBy(*keys_df.columns).limit(
        2 * num_ranges * SAMPLES_PER_RANGE
    )
    sampled_keys = (
        sorted_df.select(as_point(struct("*"))).toArrow().column(0).to_pylist()
    )
    return (
        [
            sampled_keys[len(sampled_keys) * i // num_ranges]
            for i in range(1, num_ranges)
        ]
        if sampled_keys
        else []
    )

"""Per-ticker row windows that handle data skew.

A plain ``Window.partitionBy("name")`` sends a ticker's full history to one task. This module splits long
histories into segments, within a single day if necessary, and pads each segment with overlap rows copied
from its neighbours. Windows run per segment, and the overlap rows are dropped afterwards. Results are exact
and the data is still shuffled only once.

Segment boundaries come from a sample. The sample is a subset of the input, so an overlap that spans ``n``
sampled rows is guaranteed to span at least ``n`` input rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode_outer,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    transform,
    when,
    zeroifnull,
)

from barwright.operators.ordering import as_point, sort_key, add_range_id
from barwright.operators.sizing import draw_planning_sample

SEGMENT = "_segment"

# Segments are hash-partitioned, so several small segments per task balance better than one large one.
SEGMENTS_PER_TASK = 8
MIN_SAMPLES_PER_SEGMENT = 32

# Minimum ratio of segment length to overlap length, which bounds the fraction of duplicated rows.
SEGMENT_TO_OVERLAP_RATIO = 8

# If the forward-fill column is null in this many sampled rows before a boundary, an extra pass looks up its value.
PROBE_ROWS = 10

_COPY = "_copy"
_FORWARD_FILL = "_carried"


@dataclass(frozen=True)
class Series:
    """A DataFrame segmented for per-key windows. ``rows`` includes the ``SEGMENT`` column and overlap rows."""

    rows: DataFrame
    key: str
    order: tuple[str, ...]
    carry: str | None
    is_cut: bool

    @classmethod
    def uncut(
        cls,
        df: DataFrame,
        key: str = "name",
        order: Sequence[str] = ("date", "bar_id"),
        carry: str | None = None,
    ) -> "Series":
        """Create a series with one segment per key, for input known to have few rows per key."""
        segmented_df = df.withColumns(
            {SEGMENT: lit(0), _COPY: lit(False), _FORWARD_FILL: lit(None)}
        )
        return cls(segmented_df, key, tuple(order), carry, is_cut=False)

    @property
    def window(self) -> WindowSpec:
        """An ordered window partitioned by key and segment."""
        return Window.partitionBy(self.key, SEGMENT).orderBy(*self.order)

    @property
    def earlier_segments(self) -> WindowSpec:
        """A window over a key's preceding segments, for a DataFrame with one row per segment."""
        return _preceding_segments_window(self.key)

    def seams(self, is_boundary: Column) -> WindowSpec:
        """Return a window that groups a key's few ``is_boundary`` rows and partitions the rest by segment."""
        return Window.partitionBy(self.key, when(~is_boundary, col(SEGMENT)))

    def last_known(self) -> Column:
        """Return the last non-null value of the ``carry`` column before the current row, with unbounded lookback."""
        preceding_window = self.window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(
            last(self.carry, ignorenulls=True).over(preceding_window),
            col(_FORWARD_FILL),
        )

    def with_columns(self, columns: Mapping[str, Column]) -> "Series":
        """Add columns, usually expressions over ``window``."""
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def drop(self, *columns: str) -> "Series":
        """Remove columns."""
        return replace(self, rows=self.rows.drop(*columns))

    def segments(self) -> DataFrame:
        """Return the DataFrame without overlap rows, keeping the ``SEGMENT`` column."""
        return self.rows.where(~col(_COPY)).drop(_COPY, _FORWARD_FILL)

    def table(self) -> DataFrame:
        """Return the DataFrame without overlap rows or internal columns."""
        return self.segments().drop(SEGMENT)


def as_series(
    df: DataFrame,
    key: str = "name",
    order: Sequence[str] = ("date", "bar_id"),
    before: int = 0,
    after: int = 0,
    carry: str | None = None,
    drawn_from: DataFrame | None = None,
) -> Series:
    """Segment a DataFrame for windows of at most ``before`` preceding and ``after`` following rows.

    ``key`` must not be null and ``order`` must have no ties within a key. ``carry`` is the optional column
    that ``Series.last_known`` forward-fills. If ``df`` was filtered by key from a DataFrame that is cheaper
    to scan, pass that as ``drawn_from`` to compute the segment boundaries from it.
    """
    order = tuple(order)
    boundaries = _find_segment_boundaries(
        df if drawn_from is None else drawn_from, key, order, before, after, carry
    )
    if not boundaries:
        return Series.uncut(df, key, order, carry)

    segmented_df = _assign_overlapping_segments(df, [key, *order], boundaries)
    if all(boundary.overlap_carries for boundary in boundaries):
        segmented_df = segmented_df.withColumn(_FORWARD_FILL, lit(None))
    else:
        fill_df = _get_forward_fill_values(segmented_df, key, order, carry)
        segmented_df = segmented_df.join(fill_df, [key, SEGMENT], "left").select(
            *segmented_df.columns, _FORWARD_FILL
        )
    # Repartition explicitly, or input already partitioned by the key alone would keep that partitioning.
    return Series(
        segmented_df.repartition(key, SEGMENT), key, order, carry, is_cut=True
    )


def add_row_number_per_key(
    df: DataFrame, key: str, order: Sequence[str], position_col: str, count_col: str
) -> DataFrame:
    """Add the 1-based row number within each key as ``position_col`` and the key's row count as ``count_col``."""
    key_window = Window.partitionBy(key)
    boundaries = _find_segment_boundaries(df, key, tuple(order), 0, 0, None)
    if not boundaries:
        row_number = F.row_number().over(key_window.orderBy(*order)).cast("bigint")
        return df.withColumns(
            {position_col: row_number, count_col: count("*").over(key_window)}
        )

    segmented_df = _assign_overlapping_segments(df, [key, *order], boundaries)
    offset = F.sum("count").over(_preceding_segments_window(key))
    total = F.sum("count").over(key_window)
    offsets_df = (
        segmented_df.groupBy(key, SEGMENT)
        .count()
        .select(key, SEGMENT, offset.alias(position_col), total.alias(count_col))
    )
    row_number = zeroifnull(position_col) + F.row_number().over(
        Window.partitionBy(key, SEGMENT).orderBy(*order)
    )
    joined_df = segmented_df.repartition(key, SEGMENT).join(offsets_df, [key, SEGMENT])
    return joined_df.select(*df.columns, row_number.alias(position_col), count_col)


def _find_segment_boundaries(
    df: DataFrame,
    key: str,
    order: tuple[str, ...],
    before: int,
    after: int,
    carry: str | None,
) -> list[Row]:
    """Return one row per segment boundary, in sort order. Keys smaller than 1.5 segments are not split."""
    stride = max(MIN_SAMPLES_PER_SEGMENT, SEGMENT_TO_OVERLAP_RATIO * (before + after))
    sample_df, num_segments = draw_planning_sample(df, stride, SEGMENTS_PER_TASK)
    window = Window.partitionBy(key).orderBy(*order)
    row_key = col("here")
    row_index = col("place")
    indexed_df = sample_df.withColumn("here", sort_key([key, *order])).select(
        key,
        (F.row_number().over(window) - 1).alias("place"),
        count("*").over(Window.partitionBy(key)).alias("size"),
        array(
            lag(row_key, before).over(window),
            row_key,
            lead(row_key, after).over(window),
        ).alias("points"),
        _overlap_has_fill_value(carry, window, before).alias("overlap_carries"),
    )
    boundaries_df = indexed_df.where(
        (row_index > 0)
        & (row_index % stride == 0)
        & (row_index + stride // 2 < col("size"))
    )
    return (
        boundaries_df.withColumn("points", transform("points", as_point))
        .orderBy(key, "place")
        .limit(2 * num_segments)
        .collect()
    )


def _overlap_has_fill_value(
    carry: str | None, window: WindowSpec, before: int
) -> Column:
    """Check whether the overlap before a sampled row is guaranteed to contain the value ``last_known`` needs."""
    if not (carry and before):
        return lit(carry is None)
    return count(carry).over(window.rowsBetween(-min(before, PROBE_ROWS), -1)) > 0


def _assign_overlapping_segments(
    df: DataFrame, order: list[str], boundaries: list[Row]
) -> DataFrame:
    """Assign each row to a segment and copy rows near a boundary into the adjacent segment.

    Each boundary has three points: the overlap start, the split point and the overlap end. The number of
    points at or before a row, modulo 3, is 1 in the overlap before a split and 2 in the overlap after it.
    """
    range_id = col("_passed")
    primary_segment = ((range_id + 1) / 3).cast("int")
    segment_ids = (
        when(range_id % 3 == 1, array(primary_segment, primary_segment + 1))
        .when(range_id % 3 == 2, array(primary_segment, primary_segment - 1))
        .otherwise(array(primary_segment))
    )
    return (
        add_range_id(
            df,
            order,
            [point for boundary in boundaries for point in boundary.points],
            "_passed",
        )
        .withColumn(SEGMENT, explode_outer(segment_ids))
        .withColumn(_COPY, col(SEGMENT) != primary_segment)
        .drop("_passed")
    )


def _get_forward_fill_values(
    segmented_df: DataFrame, key: str, order: tuple[str, ...], carry: str
) -> DataFrame:
    """Return the last non-null value before each segment, to forward-fill gaps longer than the overlap."""
    last_value = max_by(carry, when(isnotnull(carry), struct(*order)))
    summary_df = (
        segmented_df.where(~col(_COPY))
        .groupBy(key, SEGMENT)
        .agg(last_value.alias("last"))
    )
    return summary_df.select(
        key,
        SEGMENT,
        last("last", True).over(_preceding_segments_window(key)).alias(_FORWARD_FILL),
    )


def _preceding_segments_window(key: str) -> WindowSpec:
    return (
        Window.partitionBy(key)
        .orderBy(SEGMENT)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

"""Test that skew-handling operators return exact results and distribute hot keys across partitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_from_unix_date,
    lag,
    lead,
    lit,
    spark_partition_id,
    timestamp_micros,
    when,
)

from barwright.operators.bars import replicate_bars
from barwright.operators.joins import lookup_join
from barwright.operators.ordering import RangeIndex, nulls_last, with_position
from barwright.operators.series import SEGMENT, as_series, add_row_number_per_key
from barwright.operators.sizing import MAX_PARTITIONS_KEY, draw_planning_sample
from tests.support import setting

pytestmark = pytest.mark.usefixtures("as_if_large")

ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share one ticker and date."""
    is_hot = col("id") % 2 == 0
    return spark.range(ROWS).select(
        col("id").alias("bar_id"),
        when(is_hot, "HOT").otherwise((col("id") % 600).cast("string")).alias("name"),
        date_from_unix_date(
            when(is_hot, 0).otherwise(col("id") / 600).cast("int")
        ).alias("date"),
        when(col("id").isin(10, 31_000), col("id").cast("double")).alias("close"),
    )


def largest_group_fraction(df, *group_cols):
    sizes = [row["count"] for row in df.groupBy(*group_cols).count().collect()]
    return max(sizes) / sum(sizes)


def test_splits_only_hot_ticker_into_segments(skewed):
    series = as_series(skewed, before=19, after=1)
    assert largest_group_fraction(series.rows, "name", SEGMENT) < 0.2
    assert ROWS < series.rows.count() < 1.15 * ROWS
    segment_counts_df = series.rows.groupBy("name").agg(
        count_distinct(SEGMENT).alias("segments")
    )
    assert [row.name for row in segment_counts_df.where("segments > 1").collect()] == [
        "HOT"
    ]


def test_lag_and_lead_are_correct_across_segment_boundaries(skewed):
    series = as_series(skewed, before=19, after=3)
    window_cols = {
        "back": lag("bar_id", 19).over(series.window),
        "ahead": lead("bar_id", 3).over(series.window),
    }
    rows = (
        series.with_columns(window_cols)
        .table()
        .where("name = 'HOT'")
        .orderBy("bar_id")
        .collect()
    )
    ids = list(range(0, ROWS, 2))
    assert [row.bar_id for row in rows] == ids
    assert [row.back for row in rows] == [None] * 19 + ids[:-19]
    assert [row.ahead for row in rows] == ids[3:] + [None] * 3


def test_forward_fills_across_all_null_segments(skewed):
    series = as_series(skewed, before=1, carry="close")
    filled_df = series.with_columns({"known": series.last_known()}).table()
    assert filled_df.columns == [*skewed.columns, "known"]
    spans_df = (
        filled_df.where("name = 'HOT'")
        .groupBy("known")
        .agg(F.min("bar_id"), F.max("bar_id"))
    )
    assert set(map(tuple, spans_df.collect())) == {
        (None, 0, 10),
        (10, 12, 31_000),
        (31_000, 31_002, ROWS - 2),
    }
    assert filled_df.where("name <> 'HOT' AND known IS NOT NULL").isEmpty()


def test_per_key_row_numbers_are_contiguous_across_segments(skewed):
    numbered_df = add_row_number_per_key(
        skewed, "name", ["date", "bar_id"], "position", "size"
    ).where("name = 'HOT'")
    assert (
        numbered_df.where(f"position = bar_id / 2 + 1 AND size = {ROWS // 2}").count()
        == ROWS // 2
    )


def test_global_row_numbers_are_exact_and_partitions_are_balanced(skewed):
    numbered_df = with_position(skewed, ["name", "date", "bar_id"]).withColumn(
        "task", spark_partition_id()
    )
    rows = sorted(
        numbered_df.collect(), key=lambda row: (row.name, row.date, row.bar_id)
    )
    assert [row.row_no for row in rows] == list(range(1, ROWS + 1))
    partition_ids = [row.task for row in rows]
    assert partition_ids == sorted(partition_ids)
    assert np.bincount(partition_ids).max() < 2 * ROWS / len(set(partition_ids))


def test_range_boundaries_preserve_edge_case_values(spark):
    values = [
        None,
        float("nan"),
        float("-inf"),
        -0.0,
        5e-324,
        0.1 + 0.2,
        0.3,
        float("inf"),
    ]
    names = [None, "", "\0", '"\\', "\N{LINE SEPARATOR}", "Ｚ", "𝐙"]
    rows = [
        (name, value, micros)
        for name in names
        for value in values
        for micros in (2**53 + 1, 1, 2)
    ]
    df = spark.createDataFrame(rows, "name string, value double, micros long")
    sort_cols = [*nulls_last("name"), col("value"), timestamp_micros("micros")]
    assert [
        row.row_no for row in with_position(df, sort_cols).orderBy(*sort_cols).collect()
    ] == list(range(1, 169))


@pytest.mark.parametrize(
    ("size", "starts"), [(0, [1]), (3, [1, 2, 2, 4]), (1000, [1, 125, 126, 1000, 1001])]
)
def test_partitions_start_at_given_positions(spark, size, starts):
    partitioned_df = RangeIndex(spark.range(1, size + 1), ["id"]).with_part(
        starts, "part"
    )
    assert dict(partitioned_df.collect()) == {
        pos: sum(start <= pos for start in starts) for pos in range(1, size + 1)
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("HOT", 1), ("HOT", 2), ("7", 3), ("absent", 4)], "name string, tag int"
    )
    salted_df = lookup_join(skewed, lookup_df, ["name"], "bar_id", how)
    unsalted_df = skewed.join(lookup_df, "name", how)
    assert sorted(map(repr, salted_df.collect())) == sorted(
        map(repr, unsalted_df.collect())
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        joined_df = lookup_join(
            skewed, skewed.groupBy("name").agg(F.max("date")), ["name"], "bar_id"
        )
        assert (
            largest_group_fraction(
                joined_df.withColumn("task", spark_partition_id()), "task"
            )
            < 0.4
        )


def test_splits_hot_ticker_replicated_from_tiny_input(spark):
    replicated_df = replicate_bars(
        spark.range(1).withColumn("name", lit("A")), ROWS
    ).withColumn("name", lit("HOT"))
    assert (
        largest_group_fraction(
            as_series(replicated_df, order=["copy_no"], before=1).rows, SEGMENT
        )
        < 0.2
    )


def test_max_partitions_is_configurable(spark, skewed):
    with setting(spark, MAX_PARTITIONS_KEY, "3"):
        assert (
            draw_planning_sample(skewed, rows_per_part=10, parts_per_task=100).parts
            == 3
        )

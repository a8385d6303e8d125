"""Cleaning, selecting and reshaping price bars."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
)

from barwright.functions.values import all_not_null, finite_or_null, in_date_range
from barwright.operators.ordering import nulls_last, with_position
from barwright.schema import BAR_COLUMNS, BAR_KEY, PRICE_COLUMNS


def nullify_non_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with nulls so that comparisons and averages skip them."""
    return bars.withColumns(
        {
            price: finite_or_null(price)
            for price in PRICE_COLUMNS
            if price in bars.columns
        }
    )


def filter_keyed_bars(bars: DataFrame) -> DataFrame:
    """Return bars with a non-null name and date, replacing non-finite prices with nulls."""
    return nullify_non_finite_prices(bars.where(all_not_null(BAR_KEY)))


def filter_null_key_bars(bars: DataFrame) -> DataFrame:
    """Return bars with a null name or date, unchanged."""
    return bars.where(~all_not_null(BAR_KEY))


def select_bars(
    bars: DataFrame,
    ticker: str | None = None,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
) -> DataFrame:
    """Filter bars by exact ticker and date range. Both filters are optional."""
    in_range_df = bars.where(in_date_range(start, end))
    return in_range_df if ticker is None else in_range_df.where(col("name") == ticker)


def filter_up_bars(bars: DataFrame) -> DataFrame:
    """Return bars where close is above open and both prices are finite."""
    return bars.where(
        all_not_null(["open", "close"])
        & (finite_or_null("close") > finite_or_null("open"))
    )


def add_intraday_return(bars: DataFrame) -> DataFrame:
    """Add ``intraday_return``, the percent change from open to close."""
    price_change = col("close") - col("open")
    return nullify_non_finite_prices(bars).withColumn(
        "intraday_return", try_divide(price_change, "open") * 100
    )


def sort_bars(bars: DataFrame) -> DataFrame:
    """Sort by ticker, date and load order, with nulls last, and add each bar's ``row_no``."""
    return with_position(bars, [*nulls_last(*BAR_KEY), "bar_id"]).sortWithinPartitions(
        "row_no"
    )


def replicate_bars(bars: DataFrame, num_copies: int) -> DataFrame:
    """Replicate each bar ``num_copies`` times (at least once). Copy ``i > 0`` renames ``ABC`` to ``ABC_v<i>``."""
    copy_no = col("copy_no")
    name = when(copy_no == 0, col("name")).otherwise(
        concat("name", lit("_v"), copy_no.cast("string"))
    )
    copy_numbers = sequence(lit(0), lit(max(num_copies, 1) - 1))
    return bars.withColumn("copy_no", explode(copy_numbers)).withColumn("name", name)


def get_last_row_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row of each group. Map-side partial aggregation avoids skew from large groups."""
    value_columns = [column for column in df.columns if column not in keys]
    last_row = max_by(struct(*value_columns), struct(*order)).alias("last")
    return df.groupBy(*keys).agg(last_row).select(*keys, "last.*")


def aggregate_daily_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars, then aggregate intraday and restated rows into one bar per ticker and day."""
    deduplicated_df = (
        filter_keyed_bars(bars)
        .groupBy(*BAR_COLUMNS)
        .agg(F.min("bar_id").alias("bar_id"))
    )
    return deduplicated_df.groupBy(*BAR_KEY).agg(
        min_by("open", when(isnotnull("open"), col("bar_id"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", when(isnotnull("close"), col("bar_id"))).alias("close"),
        # Sum as decimal to avoid order-dependent overflow; only the final total has to fit in 64 bits.
        F.sum(col("volume").cast("decimal(28, 0)")).try_cast("bigint").alias("volume"),
        count("*").alias("source_rows"),
    )

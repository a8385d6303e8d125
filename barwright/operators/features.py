"""Indicators and the next-close label for every bar.

Bars are grouped by exact ticker name and ordered by date, then ``row_id``. Bars with a null name or date
are dropped. Indicators need a ticker's full history, so filter by ticker before these operators and by date
after them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnull, lead, row_number, struct

from barwright.functions.indicators import (
    Indicator,
    moving_average,
    price_change_indicators,
    relative_strength_index,
)
from barwright.functions.values import all_not_null, percent_change
from barwright.operators.bars import filter_keyed_bars, get_last_row_per_group
from barwright.operators.joins import lookup_join
from barwright.operators.ordering import head
from barwright.operators.series import SEGMENT, Series, as_series
from barwright.schema import BAR_VALUE_COLUMNS, DERIVED_COLUMNS, LABEL, require_columns

# Window sizes, in rows, for the feature table's two moving averages and RSI.
FAST_WINDOW = 20
SLOW_WINDOW = 50
RSI_PERIOD = 14


class MovingAverage(NamedTuple):
    """A trailing mean of ``column`` over ``window`` rows, requiring at least ``min_values`` non-null values."""

    column: str = "close"
    window: int = FAST_WINDOW
    min_values: int = 1


def add_moving_averages(
    bars: DataFrame, averages: Mapping[str, MovingAverage], row_id: str = "bar_id"
) -> DataFrame:
    """Add one column per named moving average, using a single shuffle and sort."""
    lookback = max(average.window for average in averages.values()) - 1
    series = as_series(filter_keyed_bars(bars), order=("date", row_id), before=lookback)
    window = series.window
    indicators = {
        name: moving_average(column, window, *params)
        for name, (column, *params) in averages.items()
    }
    return _with_indicators(series, indicators).table()


def add_sma(
    bars: DataFrame,
    column: str = "close",
    window: int = FAST_WINDOW,
    row_id: str = "bar_id",
) -> DataFrame:
    """Add ``sma``, the simple moving average of one column, allowing partial windows from a ticker's first row."""
    return add_moving_averages(bars, {"sma": MovingAverage(column, window)}, row_id)


def add_rsi(
    bars: DataFrame,
    column: str = "close",
    period: int = RSI_PERIOD,
    row_id: str = "bar_id",
) -> DataFrame:
    """Add ``rsi`` and its components ``delta``, ``avg_gain`` and ``avg_loss``, using simple, unsmoothed means."""
    series = as_series(filter_keyed_bars(bars), order=("date", row_id), before=period)
    changes_df = _with_indicators(
        series, price_change_indicators(column, series.window, period)
    ).table()
    return changes_df.withColumn("rsi", relative_strength_index("avg_gain", "avg_loss"))


def build_feature_series(
    bars: DataFrame,
    row_id: str = "bar_id",
    after: int = 1,
    source_df: DataFrame | None = None,
) -> Series:
    """Build the feature table as a ``Series`` that supports windows looking up to ``after`` rows ahead.

    If ``bars`` was filtered by ticker from a DataFrame that is cheaper to scan, pass that as ``source_df``.
    """
    require_columns(bars, (row_id, "name", "date", "close"), "the price bars")
    planning_df = None if source_df is None else filter_keyed_bars(source_df)
    options = {"before": SLOW_WINDOW - 1, "after": after, "carry": "close"}
    return with_features(
        as_series(
            filter_keyed_bars(bars),
            order=("date", row_id),
            drawn_from=planning_df,
            **options
        )
    )


def with_features(series: Series) -> Series:
    """Add ``sma_20``, ``sma_50``, ``rsi_14``, ``daily_return`` and ``next_close`` to a series of bars."""
    window = series.window
    base_columns = series.rows.drop(*DERIVED_COLUMNS).columns
    daily_return = percent_change(coalesce("close", "_last_known"), "_last_known")
    indicators = {
        "sma_20": moving_average("close", window, FAST_WINDOW),
        "sma_50": moving_average("close", window, SLOW_WINDOW),
        **price_change_indicators("close", window, RSI_PERIOD),
        "daily_return": Indicator({"_last_known": series.last_known()}, daily_return),
        LABEL: Indicator({"_next": lead("close").over(window)}, col("_next")),
    }
    df = _with_indicators(series, indicators).rows.withColumn(
        "rsi_14", relative_strength_index("avg_gain", "avg_loss")
    )
    return replace(series, rows=df.select(*base_columns, *DERIVED_COLUMNS))


def add_features(bars: DataFrame, row_id: str = "bar_id") -> DataFrame:
    """Build the feature table by adding moving averages, RSI, daily return and the label to each bar.

    ``daily_return`` forward-fills missing closes. The label is the next row's close, without filling.
    """
    return build_feature_series(bars, row_id).table()


def get_lookback_bars(
    bars: DataFrame, row_id: str = "bar_id", within: Sequence[str] = ()
) -> DataFrame:
    """Return at most 100 bars per ticker, enough to compute its latest features. Expects non-null keys.

    Keeps the latest 50 bars with a non-null close and the latest 50 with a null close. Spark applies the
    limit in each task before the shuffle.
    """
    recency_window = Window.partitionBy("name", *within, isnull("close")).orderBy(
        desc("date"), desc(row_id)
    )
    ranked_df = bars.withColumn("_age", row_number().over(recency_window))
    return ranked_df.where(col("_age") <= SLOW_WINDOW).drop("_age")


def compute_latest_features(
    bars: DataFrame, row_id: str = "bar_id", within: Sequence[str] = ()
) -> DataFrame:
    """Return each ticker's latest feature row without computing features for its full history.

    ``within`` adds grouping columns: each group is treated as a separate history with its own latest row.
    """
    order = ("date", row_id)
    series = Series.uncut(
        get_lookback_bars(filter_keyed_bars(bars), row_id, within),
        order=order,
        carry="close",
    )
    if within:
        series = series.with_columns({SEGMENT: struct(*within)})
    return get_last_row_per_group(
        with_features(series).table(), ["name", *within], order
    )


def compute_latest_complete_features(
    bars: DataFrame, required: Sequence[str], row_id: str = "bar_id"
) -> DataFrame:
    """Return each ticker's latest feature row in which all ``required`` features are non-null.

    Complete bars are limited before the shuffle. Only incomplete bars are joined, to find those that precede
    the latest complete bar.
    """
    order = ("date", row_id)
    keyed_df = filter_keyed_bars(bars)
    if "close" not in required and {"sma_20", "sma_50"} & set(required):
        # If close can be null, whether a bar's moving averages are null depends on earlier bars.
        return get_last_row_per_group(
            add_features(bars, row_id).where(all_not_null(required)), ["name"], order
        )
    is_complete = all_not_null(
        ["name", *(column for column in required if column in BAR_VALUE_COLUMNS)]
    )
    cutoffs_df = (
        keyed_df.where(is_complete)
        .groupBy("name")
        .agg(F.max(struct(*order)).alias("_end"))
    )
    incomplete_df = lookup_join(
        keyed_df.where(~is_complete), cutoffs_df, ["name"], spread_by=row_id
    )
    before_cutoff_df = incomplete_df.where(struct(*order) < col("_end")).drop("_end")
    return compute_latest_features(
        keyed_df.where(is_complete).unionByName(before_cutoff_df), row_id
    )


def preview_features(bars: DataFrame, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` feature rows by ticker and date, numbered as ``row_no``.

    These rows have no earlier history, so only they and one lookahead bar need to be processed.
    """
    order = ("name", "date", "bar_id")
    head_df = head(filter_keyed_bars(bars), order, num_rows + 1)
    return (
        with_features(Series.uncut(head_df, carry="close"))
        .table()
        .where(col("row_no") <= num_rows)
    )


def _with_indicators(series: Series, indicators: Mapping[str, Indicator]) -> Series:
    helper_columns = {
        name: helper
        for indicator in indicators.values()
        for name, helper in indicator.helpers.items()
    }
    indicator_columns = {
        name: indicator.value for name, indicator in indicators.items()
    }
    return (
        series.with_columns(helper_columns)
        .with_columns(indicator_columns)
        .drop(*helper_columns)
    )

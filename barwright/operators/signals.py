"""Signals derived from indicators: crossovers, RSI episodes, growth, breadth and autocorrelation.

Results that depend on a ticker's full history are computed per segment first. Only one or two summary
rows per segment are then merged to handle results that span segment boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    stddev_samp,
    struct,
    when,
)

from barwright.functions.indicators import rsi_zone, trend
from barwright.functions.metrics import correlation
from barwright.functions.values import all_not_null, percent_change
from barwright.operators.bars import filter_keyed_bars
from barwright.operators.features import build_feature_series
from barwright.operators.series import SEGMENT, Series, as_series
from barwright.schema import LABEL

HORIZONS = (1, 5, 20)


def detect_crossovers(features: Series) -> DataFrame:
    """Return the rows where ``sma_20`` crosses ``sma_50``, with the crossover ``direction``.

    Rows where the averages are equal have no direction, so touching without crossing is not a crossover.
    """
    prev_direction = col("_previous")
    direction = col("direction")
    trend_df = (
        features.segments()
        .withColumn("direction", trend())
        .where(direction.isNotNull())
    )
    candidates_df = trend_df.withColumn(
        "_previous", lag(direction).over(features.window)
    )
    if features.is_cut:
        is_boundary = prev_direction.isNull() | isnull("_next")
        boundary_window = features.seams(is_boundary).orderBy(*features.order)
        candidates_df = (
            candidates_df.withColumn("_next", lead(direction).over(features.window))
            .where(is_boundary | (prev_direction != direction))
            .withColumn(
                "_previous",
                coalesce(prev_direction, lag(direction).over(boundary_window)),
            )
        )
    columns = (features.key, *features.order, "direction", "close", "sma_20", "sma_50")
    return candidates_df.where(prev_direction != direction).select(*columns)


def find_rsi_episodes(bars: DataFrame) -> DataFrame:
    """Return each maximal run of consecutive overbought or oversold rows per ticker, with its most extreme RSI."""
    series = build_feature_series(bars).with_columns({"rsi_zone": rsi_zone()})
    zone, window = col("rsi_zone"), series.window
    run_flags = {
        "starts": ~zone.eqNullSafe(lag(zone).over(window)),
        "ends": ~zone.eqNullSafe(lead(zone).over(window)),
        "is_open": lead(zone).over(window).isNull(),
    }
    first_bar_id = last(when(col("starts"), col("bar_id")), ignorenulls=True)
    non_neutral_df = series.with_columns(run_flags).segments().where(zone != "neutral")
    single_row_runs_df = non_neutral_df.withColumns(
        {
            "first_bar_id": first_bar_id.over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "start_date": col("date"),
            "end_date": col("date"),
            "row_count": lit(1),
            "peak_rsi": col("rsi_14"),
        }
    )
    runs_df = _merge_runs(single_row_runs_df, SEGMENT)
    if series.is_cut:
        # A run continued from an earlier segment has a null first_bar_id, so it sorts first within its segment.
        boundary_window = series.seams(isnull("first_bar_id") | ~col("ends")).orderBy(
            SEGMENT, "first_bar_id"
        )
        runs_df = _merge_runs(
            runs_df.withColumn(
                "first_bar_id", last("first_bar_id", True).over(boundary_window)
            )
        )
    return runs_df.drop(SEGMENT, "ends")


def _merge_runs(runs_df: DataFrame, *extra_keys: str) -> DataFrame:
    peak_rsi = when(col("rsi_zone") == "overbought", F.max("peak_rsi")).otherwise(
        F.min("peak_rsi")
    )
    return runs_df.groupBy("first_bar_id", "name", "rsi_zone", *extra_keys).agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.sum("row_count").alias("row_count"),
        peak_rsi.alias("peak_rsi"),
        bool_or("is_open").alias("is_open"),
        bool_or("ends").alias("ends"),
    )


def compute_zone_forward_returns(
    bars: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute forward return statistics per RSI zone and horizon. Horizons are measured in rows."""
    series = build_feature_series(bars, after=max(horizons))
    future_closes = {
        str(horizon): lead("close", horizon).over(series.window) for horizon in horizons
    }
    forward_return = percent_change("later", "close")
    return (
        series.with_columns({"rsi_zone": rsi_zone(), **future_closes})
        .table()
        .where(col("close") > 0)
        .unpivot(["rsi_zone", "close"], list(future_closes), "horizon", "later")
        .where(isnotnull("later"))
        .groupBy("rsi_zone", col("horizon").cast("int").alias("horizon"))
        .agg(
            count("*").alias("row_count"),
            avg(forward_return).alias("mean_return"),
            stddev_samp(forward_return).alias("std_return"),
            avg((col("later") > col("close")).cast("double")).alias("up_share"),
        )
    )


def compute_growth_and_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each ticker's growth (last close / first close) and maximum percent drawdown over positive closes."""
    series = as_series(filter_keyed_bars(bars).where(col("close") > 0))
    running_peak = F.max("close").over(
        series.window.rowsBetween(Window.unboundedPreceding, 0)
    )
    bar = struct(*series.order, "close")
    segment_stats_df = (
        series.with_columns({"kept": col("close") / running_peak})
        .segments()
        .groupBy("name", SEGMENT)
        .agg(
            F.min(bar).alias("first"),
            F.max(bar).alias("last"),
            F.min("close").alias("lowest"),
            F.max("close").alias("highest"),
            F.min("kept").alias("kept"),
        )
    )
    trough_to_peak_ratio = least(
        "kept", col("lowest") / F.max("highest").over(series.earlier_segments)
    )
    first_bar = F.min("first")
    last_bar = F.max("last")
    return (
        segment_stats_df.withColumn("kept", trough_to_peak_ratio)
        .groupBy("name")
        .agg(
            first_bar["date"].alias("first_date"),
            last_bar["date"].alias("last_date"),
            first_bar["close"].alias("first_close"),
            last_bar["close"].alias("last_close"),
            (last_bar["close"] / first_bar["close"]).alias("growth"),
            ((1 - F.min("kept")) * 100).alias("max_drawdown"),
        )
    )


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Count advancing, declining, uptrending, overbought and oversold tickers by their last bar of each date."""
    series = build_feature_series(bars)
    is_last_bar_of_day = ~col("date").eqNullSafe(lead("date").over(series.window))
    return (
        series.with_columns({"closes_day": is_last_bar_of_day})
        .table()
        .where("closes_day")
        .groupBy("date")
        .agg(
            count("*").alias("tickers"),
            count_if(col("close") > col("open")).alias("up_tickers"),
            count_if(col("close") < col("open")).alias("down_tickers"),
            count_if(trend() == "up").alias("uptrend"),
            count_if(rsi_zone() == "overbought").alias("overbought"),
            count_if(rsi_zone() == "oversold").alias("oversold"),
        )
    )


def compute_autocorrelation(bars: DataFrame) -> DataFrame:
    """Compute the lag-1 autocorrelation of closes and of daily returns for each ticker."""
    series = build_feature_series(bars)
    close_columns = ("close", LABEL)
    return_columns = ("daily_return", "next_return")
    return (
        series.with_columns({"next_return": lead("daily_return").over(series.window)})
        .table()
        .groupBy("name")
        .agg(
            count_if(all_not_null(close_columns)).alias("close_pairs"),
            correlation(*close_columns).alias("close_corr"),
            count_if(all_not_null(return_columns)).alias("return_pairs"),
            correlation(*return_columns).alias("return_corr"),
        )
    )

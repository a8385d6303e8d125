"""Queries for technical indicators, the feature table and derived signals."""

from pyspark.sql import DataFrame, SparkSession

from barwright.jobs.features import build_features
from barwright.jobs.updates import refresh_features
from barwright.operators import signals
from barwright.operators.features import (
    FAST_WINDOW,
    RSI_PERIOD,
    MovingAverage,
    add_moving_averages,
    add_rsi,
    build_feature_series,
    preview_features,
    compute_latest_features,
)
from barwright.plans.inputs import bars_path, read_features, updates_path
from barwright.schema import LABEL
from barwright.sources.catalog import read_bars
from barwright.sources.scratch import resolve_output_folder


def build_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every bar with its moving averages, RSI, daily return and next-close label."""
    return build_features(
        spark, bars_path(data_dir), resolve_output_folder(spark, output)
    )


def refresh_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feature table, then refresh it from the update feed."""
    return refresh_features(
        spark,
        bars_path(data_dir),
        updates_path(data_dir),
        resolve_output_folder(spark, output),
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages of high (5 rows), close (200 rows) and volume (20 rows)."""
    averages = {
        "high_sma_5": MovingAverage("high", 5),
        "close_sma_200": MovingAverage("close", 200),
        "volume_sma_20": MovingAverage("volume", 20),
    }
    return add_moving_averages(read_bars(spark, data_dir), averages).select(
        "bar_id", "name", "date", *averages
    )


def rolling_mean_strict(
    spark: SparkSession, data_dir: str, column: str = "close", window: int = FAST_WINDOW
) -> DataFrame:
    """Compute a rolling mean that is null unless the window is full and contains no nulls."""
    averages = {"rolling_mean": MovingAverage(column, window, min_values=window)}
    return add_moving_averages(read_bars(spark, data_dir), averages).select(
        "bar_id", "name", "date", *averages
    )


def rsi_components(
    spark: SparkSession, data_dir: str, column: str = "close", period: int = RSI_PERIOD
) -> DataFrame:
    """Return the RSI with its underlying deltas, average gains and average losses."""
    rsi_df = add_rsi(read_bars(spark, data_dir), column, period)
    return rsi_df.select(
        "bar_id", "name", "date", "delta", "avg_gain", "avg_loss", "rsi"
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's close-to-close percentage return and next-close label."""
    return read_features(spark, data_dir).select(
        "bar_id", "name", "date", "close", "daily_return", LABEL
    )


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest close, moving averages, RSI and daily return."""
    latest_df = compute_latest_features(
        read_bars(spark, data_dir).select("name", "bar_id", "date", "close")
    )
    return latest_df.drop(LABEL)


def feature_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the first rows of the feature table."""
    bars_df = read_bars(spark, data_dir).select("bar_id", "date", "name", "close")
    return preview_features(bars_df, rows).drop("daily_return")


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bars where a ticker's 20-row SMA crosses its 50-row SMA."""
    crossovers_df = signals.detect_crossovers(
        build_feature_series(read_bars(spark, data_dir))
    )
    return crossovers_df.select("bar_id", *crossovers_df.drop("bar_id").columns)


def rsi_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's runs of consecutive overbought or oversold bars."""
    return signals.find_rsi_episodes(read_bars(spark, data_dir))


def rsi_zone_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forward returns by RSI zone at horizons of 1, 5 and 20 rows."""
    return signals.compute_zone_forward_returns(read_bars(spark, data_dir))


def ticker_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's price growth multiple and maximum drawdown."""
    return signals.compute_growth_and_drawdown(read_bars(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing, declining, uptrending, overbought and oversold tickers per day."""
    return signals.compute_market_breadth(read_bars(spark, data_dir))


def close_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag-1 autocorrelation of close and of daily return per ticker."""
    return signals.compute_autocorrelation(read_bars(spark, data_dir))

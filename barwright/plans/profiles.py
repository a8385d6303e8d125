"""Profiling and data quality queries over the stored price history."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import bars, profiling
from barwright.operators.ordering import with_position
from barwright.sources.catalog import read_bars
from barwright.sources.scratch import materialize


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history's row, column and ticker counts and its date range."""
    return profiling.profile(read_bars(spark, data_dir))


def ticker_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, minimum and maximum of each ticker's close."""
    return profiling.close_statistics(read_bars(spark, data_dir))


def distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tickers, numbered by name to match the dashboard's ticker selector."""
    return with_position(
        materialize(profiling.tickers(read_bars(spark, data_dir))), ["name"]
    )


def up_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that closed above their open."""
    return bars.filter_up_bars(read_bars(spark, data_dir)).select(
        "bar_id", "name", "date", "open", "close", "volume"
    )


def intraday_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's open-to-close percentage return."""
    return bars.add_intraday_return(
        read_bars(spark, data_dir).select("bar_id", "name", "date", "open", "close")
    )


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each ticker against the indicators' assumption of one complete, valid bar per day."""
    return profiling.audit_bars(read_bars(spark, data_dir))


def collapse_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intraday, restated and duplicate rows into one bar per ticker and day."""
    return bars.aggregate_daily_bars(read_bars(spark, data_dir))


def approx_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tickers and ticker-days per month, using sketches to avoid shuffling the keys."""
    return profiling.sketch_months(read_bars(spark, data_dir))

"""Predictions of the saved models, and how good they are."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from barwright.jobs import scoring
from barwright.operators import accuracy, backtests
from barwright.operators.sampling import SAMPLE_SEED, SAMPLE_SIZE, exact_sample
from barwright.operators.splits import filter_complete_rows
from barwright.plans.inputs import bars_path, models_path, read_features, read_models
from barwright.schema import LABEL
from barwright.sources.catalog import read_bars, read_table, table_path
from barwright.sources.scratch import resolve_output_folder


def score_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the current models' next-close predictions for every scorable bar."""
    return scoring.score(
        spark,
        bars_path(data_dir),
        models_path(data_dir),
        resolve_output_folder(spark, output),
    )


def score_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw CSV end to end: parse the lines, add indicators, load the models and predict."""
    return scoring.score_lines(
        spark, table_path(data_dir, "bar_lines"), models_path(data_dir)
    )


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each saved model's holdout metrics, reusing any in ``output``, and flag the better model type."""
    return scoring.evaluate_models(
        spark,
        bars_path(data_dir),
        models_path(data_dir),
        resolve_output_folder(spark, output),
    )


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' residuals for every labelled bar."""
    return _load_residuals(spark, data_dir).select(
        "bar_id", "name", "date", LABEL, *accuracy.RESIDUAL_COLUMNS
    )


def residual_histogram(
    spark: SparkSession,
    data_dir: str,
    ticker: str | None = None,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
    models: str | None = None,
) -> DataFrame:
    """Compute a residual histogram with 50 equal-width bins for each ticker and model."""
    features_df = read_features(spark, data_dir, ticker, start, end)
    return accuracy.histogram(
        accuracy.compute_residuals(features_df, read_models(spark, data_dir, models))
    )


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate residual quantiles for each ticker and model."""
    return accuracy.error_bands(_load_residuals(spark, data_dir))


def actual_vs_predicted(
    spark: SparkSession,
    data_dir: str,
    size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    models: str | None = None,
) -> DataFrame:
    """Draw a reproducible sample of actual and predicted closes for the scatter plots."""
    model_set = read_models(spark, data_dir, models)
    labelled_df = model_set.scorable(
        filter_complete_rows(read_features(spark, data_dir), [LABEL])
    )
    return accuracy.scatter(
        model_set.score(exact_sample(labelled_df.drop("daily_return"), size, seed))
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both current models on all labelled bars and flag the better one."""
    return accuracy.compare_models(_load_residuals(spark, data_dir))


def compare_models_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both current models per ticker and flag the better one."""
    return accuracy.compare_models(_load_residuals(spark, data_dir), "name")


def monthly_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models against a naive no-change baseline, by month."""
    return accuracy.compare_to_naive_baseline(_load_residuals(spark, data_dir))


def error_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics by closing price decile."""
    return accuracy.errors_by_price_band(_load_residuals(spark, data_dir))


def top_predicted_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten tickers by predicted return, with their realized returns."""
    return accuracy.top_movers(
        read_features(spark, data_dir), read_models(spark, data_dir)
    )


def point_in_time_forecasts(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Recompute each day's forecasts from only the bars available as of that day, with the actual next closes."""
    updates_df = read_table(spark, data_dir, "bar_updates")
    return backtests.forecasts_as_known(
        read_bars(spark, data_dir), updates_df, read_models(spark, data_dir, models)
    )


def backtest_trading_signals(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Backtest both models' signals and the moving average trend strategy against buy-and-hold, per ticker."""
    return backtests.backtest_strategies(
        read_features(spark, data_dir), read_models(spark, data_dir, models)
    )


def _load_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.compute_residuals(
        read_features(spark, data_dir), read_models(spark, data_dir)
    )

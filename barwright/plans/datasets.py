"""Training data queries: null counts, train/test splits and feature distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barwright.jobs.features import store_split
from barwright.models.studies import pairwise_correlations
from barwright.operators.feature_reports import (
    cleaning_summary,
    missing_values,
    side_quantiles,
)
from barwright.operators.splits import (
    TICKER_ORDER,
    TIME_ORDER,
    TEST_FRACTION,
    filter_complete_rows,
    split_holdout,
    number_and_split,
)
from barwright.plans.inputs import bars_path, read_features
from barwright.schema import FEATURES
from barwright.sources.catalog import read_bars
from barwright.sources.scratch import resolve_output_folder, materialize


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each feature column and in the label."""
    return missing_values(read_features(spark, data_dir))


def split_summary(
    spark: SparkSession, data_dir: str, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Report the number of rows dropped by cleaning and the training and test set sizes."""
    return cleaning_summary(
        read_bars(spark, data_dir), read_features(spark, data_dir), test_share
    )


def ordered_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    order: Sequence[str] = TICKER_ORDER,
    output: str | None = None,
) -> DataFrame:
    """Write the training and test sets. The default order holds out the last tickers by name."""
    return store_split(
        spark,
        bars_path(data_dir),
        resolve_output_folder(spark, output),
        test_share,
        order,
    )


def chronological_split(
    spark: SparkSession, data_dir: str, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Number the complete rows chronologically and flag the latest as the test set."""
    keys_df = materialize(
        filter_complete_rows(read_features(spark, data_dir)).select(
            "bar_id", "name", "date"
        )
    )
    return number_and_split(keys_df, TIME_ORDER, test_share)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label to identify redundant features."""
    return pairwise_correlations(filter_complete_rows(read_features(spark, data_dir)))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare approximate quantiles of each feature between the training and test sets."""
    complete_df = materialize(
        filter_complete_rows(read_features(spark, data_dir)).select(
            *TICKER_ORDER, *FEATURES
        )
    )
    return side_quantiles(split_holdout(complete_df).rows)

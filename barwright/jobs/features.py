"""Jobs that write the feature table and the train/test split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from barwright.operators.features import add_features
from barwright.operators.splits import (
    TICKER_ORDER,
    TEST_FRACTION,
    filter_complete_rows,
    number_and_split,
)
from barwright.sources.bars import load_bars
from barwright.sources.parquet import write_parquet
from barwright.sources.scratch import cached


def build_features(spark: SparkSession, bars: str, output: str) -> DataFrame:
    """Write every keyed bar with its indicators and label, including unlabelled rows."""
    return write_parquet(add_features(load_bars(spark, bars)), f"{output}/features")


def store_split(
    spark: SparkSession,
    bars: str,
    output: str,
    test_share: float = TEST_FRACTION,
    order: Sequence[str] = TICKER_ORDER,
) -> DataFrame:
    """Write the complete feature rows, numbered by ``order``, to ``split/side=train`` and ``split/side=test``."""
    sort_keys = list(dict.fromkeys([*order, "bar_id"]))
    with cached(
        filter_complete_rows(add_features(load_bars(spark, bars))).drop("daily_return")
    ) as features_df:
        split_df = number_and_split(features_df, sort_keys, test_share).select(
            "bar_id",
            "row_no",
            "is_test",
            *features_df.drop("bar_id").columns,
            when(col("is_test"), "test").otherwise("train").alias("side"),
        )
        return write_parquet(split_df, f"{output}/split", partition_by=["side"]).drop(
            "side"
        )

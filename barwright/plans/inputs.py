"""Input paths and readers shared by the queries."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from barwright.models.scoring import ModelSet
from barwright.models.store import load_models
from barwright.operators.bars import select_bars
from barwright.operators.features import add_features
from barwright.sources.catalog import read_bars, table_path


def bars_path(data_dir: str) -> str:
    """Return the path to the price history table."""
    return table_path(data_dir, "price_bars")


def updates_path(data_dir: str) -> str:
    """Return the path to the update feed."""
    return table_path(data_dir, "bar_updates")


def models_path(data_dir: str) -> str:
    """Return the path to the pretrained models."""
    return table_path(data_dir, "saved_models")


def read_features(
    spark: SparkSession,
    data_dir: str,
    ticker: str | None = None,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
) -> DataFrame:
    """Read the bars and compute their features.

    The ticker filter narrows the scan. The date filter is applied after the indicators are computed,
    so it does not affect their values.
    """
    return select_bars(
        add_features(select_bars(read_bars(spark, data_dir), ticker)),
        start=start,
        end=end,
    )


def read_models(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> ModelSet:
    """Load the current models from ``path``, defaulting to the latest valid pretrained models in ``data_dir``."""
    return load_models(spark, path or models_path(data_dir))

"""Train/test splits by row position in a sort order, without random shuffling."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor

from barwright.functions.values import all_not_null
from barwright.operators.ordering import RangeIndex
from barwright.operators.series import add_row_number_per_key
from barwright.schema import FEATURES, LABEL
from barwright.sources.scratch import cached

TEST_FRACTION = 0.2

# TICKER_ORDER holds out the last tickers by name, across all dates. TIME_ORDER holds out the latest dates.
TICKER_ORDER = ("name", "date", "bar_id")
TIME_ORDER = ("date", "name", "bar_id")

MODEL_COLUMNS = (*FEATURES, LABEL)


@dataclass(frozen=True)
class Holdout:
    """A train/test split: rows with an ``is_test`` flag, and the row count of each set."""

    rows: DataFrame
    train_size: int
    test_size: int

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.where(~col("is_test"))

    @property
    def test(self) -> DataFrame:
        """The test rows."""
        return self.rows.where("is_test")

    @property
    def sizes(self) -> dict[str, int]:
        """The training and test row counts, keyed by their names in the training reports."""
        return {"train_size": self.train_size, "test_size": self.test_size}


def is_complete(columns: Sequence[str] = MODEL_COLUMNS) -> Column:
    """Return a predicate that all ``columns`` are non-null (by default, the eight features and the label)."""
    # A non-null close implies non-null moving averages. Omitting their null checks lets Spark prune
    # those columns when only keys or counts are needed.
    implied_non_null = ("sma_20", "sma_50") if "close" in columns else ()
    return all_not_null(column for column in columns if column not in implied_non_null)


def filter_complete_rows(
    features: DataFrame, columns: Sequence[str] = MODEL_COLUMNS
) -> DataFrame:
    """Return the feature rows with no nulls in ``columns``."""
    return features.where(is_complete(columns))


def get_train_fraction(test_share: float) -> float:
    """Return the training fraction. The training set size is this fraction of the row count, rounded down."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"The test share must lie between 0 and 1, got {test_share}")
    return 1 - test_share


def compute_train_size(row_count: Column, test_share: float = TEST_FRACTION) -> Column:
    """Return the training set size for ``row_count`` rows."""
    return floor(row_count * float(get_train_fraction(test_share)))


def split_holdout(
    df: DataFrame,
    order: Sequence[str] = TICKER_ORDER,
    test_share: float = TEST_FRACTION,
) -> Holdout:
    """Flag the last rows in ``order`` as the test set. Shuffles only to find the split boundary."""
    index = RangeIndex(df, order)
    train_size = int(index.size * get_train_fraction(test_share))
    flagged_df = index.with_part([train_size + 1], "is_test").withColumn(
        "is_test", col("is_test") > 0
    )
    return Holdout(flagged_df, train_size, index.size - train_size)


@contextmanager
def training_rows(
    features: DataFrame,
    columns: Sequence[str] = MODEL_COLUMNS,
    order: Sequence[str] = TICKER_ORDER,
    test_share: float = TEST_FRACTION,
) -> Iterator[Holdout]:
    """Yield a train/test split of the rows with no nulls in ``columns``, cached until the context exits."""
    with cached(
        filter_complete_rows(features, columns).select(*order, *columns)
    ) as complete_df:
        yield split_holdout(complete_df, order, test_share)


def number_and_split(
    df: DataFrame,
    order: Sequence[str] = TICKER_ORDER,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Add a global row number ``row_no`` and an ``is_test`` flag."""
    index = RangeIndex(df, order)
    train_size = int(index.size * get_train_fraction(test_share))
    return index.with_position().withColumn("is_test", col("row_no") > train_size)


def split_per_ticker(
    df: DataFrame, min_rows: int, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Flag each ticker's latest rows as ``is_test``, dropping tickers with fewer than ``min_rows`` rows."""
    position = col("_position")
    size = col("_size")
    numbered_df = add_row_number_per_key(
        df, "name", ("date", "bar_id"), "_position", "_size"
    ).where(size >= min_rows)
    return numbered_df.withColumn(
        "is_test", position > compute_train_size(size, test_share)
    ).drop(position, size)

"""Column names and declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

BAR_TYPES = {
    "date": "date",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "bigint",
    "name": "string",
}
BAR_COLUMNS = tuple(BAR_TYPES)
BAR_SCHEMA = ", ".join(f"{column} {dtype}" for column, dtype in BAR_TYPES.items())
STORED_BAR_SCHEMA = f"bar_id bigint, {BAR_SCHEMA}"
UPDATE_SCHEMA = f"update_id bigint, sent_at timestamp, {BAR_SCHEMA}"

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_KEY = ("name", "date")

# Feature columns, in the order the models expect, and the label column.
FEATURES = ("open", "high", "low", "close", "volume", "sma_20", "sma_50", "rsi_14")
LABEL = "next_close"

# Columns that the feature table adds to each bar.
DERIVED_COLUMNS = ("sma_20", "sma_50", "rsi_14", "daily_return", LABEL)


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise ``ValueError`` listing any of ``columns`` that are missing from ``df``."""
    actual_columns = df.columns
    missing = [column for column in columns if column not in actual_columns]
    if missing:
        raise ValueError(
            f"Missing column(s) in {description}: {', '.join(missing)}; found {', '.join(actual_columns)}"
        )

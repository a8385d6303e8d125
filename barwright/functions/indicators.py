"""Technical indicators as expressions over an ordered window. Frames count rows, not calendar days."""

import math
from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lit,
    try_divide,
    when,
)

from barwright.functions.values import as_column

# RSI signal thresholds, and the RSI assigned to a flat price.
OVERBOUGHT = 70.0
OVERSOLD = 30.0
FLAT_RSI = 50.0

# Differences within these tolerances are floating-point noise and do not trigger a signal.
RSI_TOLERANCE = 1e-6
TREND_TOLERANCE = 1e-8


class Indicator(NamedTuple):
    """A window expression, ``value``, and the helper window columns it depends on.

    Helpers with the same name are shared, so any number of indicators takes two passes over the sorted rows.
    """

    helpers: dict[str, Column]
    value: Column


def trailing_window(window: WindowSpec, length: int) -> WindowSpec:
    """Return a window frame covering the current row and up to ``length - 1`` preceding rows."""
    if length < 1:
        raise ValueError(f"A window needs at least one row, got {length}")
    return window.rowsBetween(1 - length, 0)


def moving_average(
    column: str, window: WindowSpec, length: int, min_values: int = 1
) -> Indicator:
    """Return the mean of the non-null values in the last ``length`` rows, or null with fewer than ``min_values``.

    Spark recomputes a sliding frame for every row, so a long frame is assembled from partial sums over
    blocks of roughly ``sqrt(length)`` rows. Unlike a difference of cumulative sums, this loses no precision
    after an extreme value.
    """
    if length < 1:
        raise ValueError(f"A moving average needs at least one row, got {length}")
    block_size = 10 * math.ceil(math.sqrt(length / 50))
    helpers, sums, counts = {}, [], []
    for offset in range(0, length, block_size):
        size = min(block_size, length - offset)
        sum_col = f"_sum_{column}_{size}"
        count_col = f"_count_{column}_{size}"
        helpers[sum_col] = F.sum(col(column).cast("double")).over(
            trailing_window(window, size)
        )
        helpers[count_col] = count(column).over(trailing_window(window, size))
        for terms, helper_col in ((sums, sum_col), (counts, count_col)):
            terms.append(
                coalesce(
                    lag(helper_col, offset).over(window) if offset else helper_col,
                    lit(0),
                )
            )
    mean = try_divide(sum(sums), sum(counts))
    return Indicator(
        helpers, when(sum(counts) >= min_values, mean) if min_values > 1 else mean
    )


def price_change_indicators(
    column: str, window: WindowSpec, period: int
) -> dict[str, Indicator]:
    """Return the row-over-row ``delta`` and the simple moving averages ``avg_gain`` and ``avg_loss``.

    A null delta is treated as zero gain and zero loss, and still counts toward the period.
    """
    previous_col = f"_previous_{column}"
    helpers = {previous_col: lag(column).over(window)}
    delta = col(column).cast("double") - col(previous_col)
    frame = trailing_window(window, period)
    return {
        "delta": Indicator(helpers, delta),
        "avg_gain": Indicator(helpers, avg(greatest(lit(0.0), delta)).over(frame)),
        "avg_loss": Indicator(helpers, avg(greatest(lit(0.0), -delta)).over(frame)),
    }


def relative_strength_index(
    average_gain: Column | str, average_loss: Column | str
) -> Column:
    """Compute RSI as the gains' share of total movement, from 0 to 100. Return 50 for a flat price."""
    total_movement = as_column(average_gain) + as_column(average_loss)
    return coalesce(try_divide(average_gain, total_movement) * 100, lit(FLAT_RSI))


def rsi_zone(rsi: Column | str = "rsi_14") -> Column:
    """Classify RSI as ``overbought``, ``oversold`` or ``neutral``. A value at a threshold is neutral."""
    rsi = as_column(rsi)
    return (
        when(rsi > OVERBOUGHT + RSI_TOLERANCE, "overbought")
        .when(rsi < OVERSOLD - RSI_TOLERANCE, "oversold")
        .otherwise("neutral")
    )


def trend(fast: Column | str = "sma_20", slow: Column | str = "sma_50") -> Column:
    """Return ``up`` if the fast average is above the slow one, ``down`` if below, and null if within tolerance."""
    spread = as_column(fast) - as_column(slow)
    return when(spread > TREND_TOLERANCE, "up").when(spread < -TREND_TOLERANCE, "down")

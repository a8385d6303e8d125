"""Tests for indicators, using small hand-computed examples and property-based checks."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barwright.operators.features import (
    MovingAverage,
    add_features,
    add_moving_averages,
    add_rsi,
    add_sma,
)
from barwright.schema import DERIVED_COLUMNS
from tests.support import assert_same_rows, make_bar, make_df

CLOSES = {
    "AAA": [10.0, 11.0, 13.0, 12.0, 12.0, 15.0],
    "DOWN": [9.0, 8.0, 6.0],
    "FLAT": [5.0, 5.0, 5.0],
    "GAP": [10.0, math.nan, 12.0],
    "ONE": [7.0],
    "ZERO": [0.0, 0.0, 4.0],
}


def make_price_history(spark, closes_by_ticker):
    """Build price bars with descending IDs and widening date gaps, which verify that windows are row-based."""
    rows = [
        (ticker, i * i, close)
        for ticker, closes in closes_by_ticker.items()
        for i, close in enumerate(closes)
    ]
    return make_df(
        spark, "price_bars", [make_bar(-i, *row) for i, row in enumerate(rows)]
    )


def collect_by_ticker(df, column):
    values = {}
    for row in sorted(df.collect(), key=lambda row: row.date):
        values.setdefault(row.name, []).append(
            None if row[column] is None else round(row[column], 4)
        )
    return values


def test_sma_starts_at_first_row_and_ignores_missing_values(spark):
    assert collect_by_ticker(
        add_sma(make_price_history(spark, CLOSES), window=3), "sma"
    ) == {
        "AAA": [10, 10.5, 11.3333, 12, 12.3333, 13],
        "DOWN": [9, 8.5, 7.6667],
        "FLAT": [5, 5, 5],
        "GAP": [10, 10, 11],
        "ONE": [7],
        "ZERO": [0, 0, 1.3333],
    }


def test_strict_moving_average_requires_full_window(spark):
    means = collect_by_ticker(
        add_moving_averages(
            make_price_history(spark, CLOSES), {"mean": MovingAverage("close", 3, 3)}
        ),
        "mean",
    )
    assert means["DOWN"] == [None, None, 7.6667]
    assert means["GAP"] == [None, None, None]


def test_rsi_is_50_without_movement_and_100_without_losses(spark):
    assert collect_by_ticker(
        add_rsi(make_price_history(spark, CLOSES), period=3), "rsi"
    ) == {
        "AAA": [50, 100, 100, 75, 66.6667, 75],
        "DOWN": [50, 0, 0],
        "FLAT": [50, 50, 50],
        "GAP": [50, 50, 50],
        "ONE": [50],
        "ZERO": [50, 50, 100],
    }


def test_missing_close_is_forward_filled_for_return_but_not_label(spark):
    features_df = add_features(make_price_history(spark, CLOSES))
    returns = collect_by_ticker(features_df, "daily_return")
    labels = collect_by_ticker(features_df, "next_close")
    assert returns["AAA"] == [None, 10, 18.1818, -7.6923, 0, 25]
    assert returns["GAP"] == [None, 0, 20]
    assert returns["ZERO"] == [None, None, None]
    assert labels["GAP"] == [None, 12, None]
    assert labels["ONE"] == [None]


def test_moving_averages_match_reference_across_window_sizes(spark):
    closes = [None if i % 7 == 3 else float(i * i % 31) for i in range(120)]
    averages = {
        f"mean_{window}": MovingAverage("close", window)
        for window in (1, 9, 10, 11, 37, 51, 100, 500)
    }
    rows = sorted(
        add_moving_averages(
            make_price_history(spark, {"A": closes}), averages
        ).collect(),
        key=lambda row: row.date,
    )
    for column, average in averages.items():
        expected = [
            mean_ignoring_nulls(closes[max(0, end - average.window) : end])
            for end in range(1, len(closes) + 1)
        ]
        assert [row[column] for row in rows] == pytest.approx(expected)


def test_outlier_has_no_effect_after_leaving_window(spark):
    features_df = add_features(make_price_history(spark, {"A": [1e300] + [1.25] * 60}))
    latest_row = max(features_df.collect(), key=lambda row: row.date)
    assert (latest_row.sma_20, latest_row.sma_50, latest_row.rsi_14) == (
        1.25,
        1.25,
        50.0,
    )


def test_sma_of_max_int64_volumes_does_not_overflow(spark):
    rows = [(*make_bar(i, "A", i, 1.0)[:6], 2**63 - 1, "A") for i in range(3)]
    assert {
        row.sma
        for row in add_sma(make_df(spark, "price_bars", rows), "volume").collect()
    } == {2.0**63}


@pytest.mark.parametrize("add", [add_sma, add_rsi])
def test_rejects_zero_length_window(spark, add):
    with pytest.raises(ValueError, match="at least one row"):
        add(make_price_history(spark, CLOSES), "close", 0)


def mean_ignoring_nulls(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) / len(non_null) if non_null else None


def compute_reference_features(closes):
    deltas = [
        0.0 if None in pair else pair[1] - pair[0]
        for pair in zip([None, *closes], closes)
    ]
    for end, close in enumerate(closes, 1):
        window_deltas = deltas[max(0, end - 14) : end]
        total_abs_change = sum(map(abs, window_deltas))
        prev_close = next(
            (value for value in reversed(closes[: end - 1]) if value is not None), None
        )
        yield (
            mean_ignoring_nulls(closes[max(0, end - 20) : end]),
            mean_ignoring_nulls(closes[max(0, end - 50) : end]),
            (
                100
                * sum(delta for delta in window_deltas if delta > 0)
                / total_abs_change
                if total_abs_change
                else 50.0
            ),
            (
                ((prev_close if close is None else close) / prev_close - 1) * 100
                if prev_close
                else None
            ),
            closes[end] if end < len(closes) else None,
        )


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.dictionaries(
        st.text(max_size=2),
        st.lists(
            st.none() | st.integers(-8, 400).map(lambda quarters: quarters / 4),
            min_size=30,
            max_size=90,
        ),
        min_size=2,
        max_size=6,
    )
)
def test_features_match_reference_implementation(spark, closes):
    features_df = add_features(make_price_history(spark, closes).repartition(5))
    expected = [
        (ticker, *row)
        for ticker, values in closes.items()
        for row in compute_reference_features(values)
    ]
    expected_with_ids = [(-i, *row) for i, row in enumerate(expected)]
    assert_same_rows(
        features_df.select("bar_id", "name", *DERIVED_COLUMNS).collect(),
        expected_with_ids,
    )

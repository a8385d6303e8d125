"""Tests against hand-computed results, including ties and price histories that span multiple segments."""

import math

import pytest

from barwright.plans import indicators, predictions, profiles
from tests.support import assert_same_rows, make_bar, day, update, write_tables

EXTRA_ROWS = [(1, "close", 1.0, [1.0], None)]

# Each trial is (session, format, write seconds, read seconds, size in MiB).
TRIALS = [
    (1, "parquet_gzip", 4.0, 1.0, 2),
    (1, "csv", 3.0, 8.0, 8),
    (1, "csv", 5.0, None, None),
    (1, "parquet_snappy", 0.0, 1.0, 4),
    (2, "parquet_none", None, None, 1),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def make_price_history(ticker, closes, first_id=0):
    return [make_bar(first_id + i, ticker, i, close) for i, close in enumerate(closes)]


def make_flat_series(length, overrides):
    return [overrides.get(i, 10.0) for i in range(length)]


def test_smas_that_converge_then_revert_are_not_a_crossover(run):
    result_df = run(
        indicators.sma_crossovers,
        price_bars=make_price_history(
            "A", make_flat_series(2000, {100: 20.0, 1700: 0.0})
        ),
    )
    expected = [(120, "down", 10.0, 10.2), (1720, "up", 10.0, 9.8)]
    assert_same_rows(
        result_df.select("bar_id", "direction", "sma_20", "sma_50").collect(), expected
    )


def test_rsi_episode_spans_segments_and_ends_at_threshold(run):
    closes = [*map(float, range(1000)), *[999.0] * 100, 998.0]
    result_df = run(
        indicators.rsi_episodes,
        price_bars=make_price_history("A", closes)
        + make_price_history("B", [10.0, 17.0, 14.0], 5000),
    )
    expected = [
        (1, "A", "overbought", day(1), day(1012), 1012, 100.0, False),
        (1100, "A", "oversold", day(1100), day(1100), 1, 0.0, True),
        (5001, "B", "overbought", day(1), day(1), 1, 100.0, False),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_unchanged_close_counts_as_outcome_but_not_as_gain(run):
    result_df = run(
        indicators.rsi_zone_outcomes,
        price_bars=make_price_history("A", [10.0, 20.0, 20.0, 10.0, None, 5.0]),
    )
    expected = [
        ("neutral", 1, 1, 100.0, None, 1.0),
        ("overbought", 1, 2, -25.0, 25 * math.sqrt(2), 0.0),
        ("neutral", 5, 1, -50.0, None, 0.0),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_drawdown_uses_running_peak_across_segments(run):
    bars = make_price_history(
        "A", make_flat_series(200, {5: 40.0, 90: 0.0, 150: 4.0, 199: 20.0})
    ) + make_price_history("B", [3.0], 500)
    expected = [
        ("A", day(0), day(199), 10.0, 20.0, 2.0, 90.0),
        ("B", day(0), day(0), 3.0, 3.0, 1.0, 0.0),
    ]
    assert_same_rows(run(indicators.ticker_growth, price_bars=bars).collect(), expected)


def test_market_breadth_counts_only_last_bar_per_ticker_and_day(run):
    quotes = [
        ("A", 0, 1.0, 2.0),
        ("B", 0, 2.0, 1.0),
        ("B", 0, 2.0, 2.0),
        ("A", 1, 5.0, 1.0),
        ("B", 1, 2.0, None),
    ]
    bars = [
        (i, day(offset), open_price, 9.0, 0.5, close, 1, ticker)
        for i, (ticker, offset, open_price, close) in enumerate(quotes)
    ]
    expected = [(day(0), 2, 1, 0, 0, 1, 0), (day(1), 2, 0, 1, 0, 1, 1)]
    assert_same_rows(
        run(indicators.market_breadth, price_bars=bars).collect(), expected
    )


def test_autocorrelation_is_minus_one_for_alternating_and_null_for_constant_series(run):
    bars = make_price_history(
        "A", [1.0 + i % 2 for i in range(1001)]
    ) + make_price_history("B", [3.0] * 3, 5000)
    expected = [("A", 1000, -1.0, 999, -1.0), ("B", 2, None, 1, None)]
    assert_same_rows(
        run(indicators.close_autocorrelation, price_bars=bars).collect(), expected
    )


def test_quality_audit_distinguishes_duplicates_from_conflicts(run):
    closes = [
        (0, 1.0),
        (0, 1.0),
        (1, 1.0),
        (1, -1.0),
        (2, None),
        (2, math.nan),
        (None, 1.0),
    ]
    bars = [
        make_bar(i, "A", *day_and_close) for i, day_and_close in enumerate(closes)
    ] + [make_bar(9, None, 0, 0.0)]
    expected = [("A", 7, 1, 3, 3, 1, 2, 1), (None, 1, 0, 1, 0, 0, 0, 1)]
    assert_same_rows(
        run(profiles.bar_quality_audit, price_bars=bars).collect(), expected
    )


def test_top_predicted_movers_break_ties_by_ticker(run):
    bars = [make_bar(i, ticker, 0, 10.0) for i, ticker in enumerate("aKJIHGFEDCBZ")]
    bars += [make_bar(20, "Z", 0, 5.0), make_bar(21, "Z", 1, 0.0)]
    expected = [
        (1, "Z", 20.0, -100.0),
        *((rank, ticker, 10.0, None) for rank, ticker in enumerate("BCDEFGHIJ", 2)),
    ]
    movers_df = run(
        predictions.top_predicted_movers, price_bars=bars, saved_models=EXTRA_ROWS
    )
    assert_same_rows(
        movers_df.select(
            "pick_no", "name", "predicted_change", "actual_change"
        ).collect(),
        expected,
    )


def test_price_bands_break_ties_by_load_order(run):
    bars = [
        row
        for error in range(12)
        for row in make_price_history(f"T{error}", [10.0, 11.0 + error], 2 * error)
    ]
    bands = (
        run(predictions.error_by_price_band, price_bars=bars, saved_models=EXTRA_ROWS)
        .orderBy("band")
        .toPandas()
    )
    assert bands.row_count.tolist() == [2, 1, 1, 1, 1, 2, 1, 1, 1, 1]
    assert bands.linear_mae.tolist() == [0.5, 2, 3, 4, 5, 6.5, 8, 9, 10, 11]
    assert bands.boosted_rmse[5] == pytest.approx(math.sqrt(42.5))


def test_point_in_time_forecast_ignores_later_corrections(run):
    events = [(0, 1, 20.0), (24, 0, 40.0), (48, 2, 5.0), (49, 2, 6.0)]
    updates = [
        update(hour, hour, "A", day_offset, close) for hour, day_offset, close in events
    ]
    tables = {
        "price_bars": make_price_history("A", [10.0]),
        "bar_updates": updates,
        "saved_models": EXTRA_ROWS,
    }
    result_df = run(predictions.point_in_time_forecasts, **tables)
    rows = (
        result_df.orderBy("as_of")
        .select("close", "sma_20", "linear_prediction", "actual_close")
        .collect()
    )
    assert rows == [
        (20.0, 15.0, 21.0, 6.0),
        (20.0, 30.0, 21.0, 6.0),
        (6.0, 22.0, 7.0, None),
    ]


def test_strategy_accrues_returns_only_while_holding_a_position(run):
    constant_models = [(1, "close", 15.0, [0.0], None)]
    bars = make_price_history("A", [10.0, 20.0, 0.0, 10.0, 5.0])
    result_df = run(
        predictions.backtest_trading_signals,
        price_bars=bars,
        saved_models=constant_models,
    )
    metrics = {row.strategy: row[2:] for row in result_df.collect()}
    assert (
        metrics["linear"]
        == metrics["boosted"]
        == pytest.approx((3, 2, 1, 2, 1.0, 50.0))
    )
    assert metrics["always"] == pytest.approx((3, 3, 1, 1, 0.5, 75.0))
    assert metrics["trend"] == (3, 0, 0, 0, 1.0, 0.0)

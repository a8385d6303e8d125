"""Reference SQL for the indicator and signal queries."""

from barwright.plans.inputs_sql import FEATURE_TABLE, KEYED_BARS, RSI_ZONE

_TICKER_WINDOW = "WINDOW w AS (PARTITION BY name ORDER BY date, bar_id)"

MOVING_AVERAGES = f"""
SELECT bar_id, name, date, avg(high) OVER (w ROWS 4 PRECEDING) AS high_sma_5,
    avg(close) OVER (w ROWS 199 PRECEDING) AS close_sma_200,
    avg(volume) OVER (w ROWS 19 PRECEDING) AS volume_sma_20
FROM ({KEYED_BARS}) {_TICKER_WINDOW}
"""

STRICT_ROLLING_MEAN = f"""
SELECT bar_id, name, date,
    if(count(close) OVER (w ROWS 19 PRECEDING) = 20, avg(close) OVER (w ROWS 19 PRECEDING), NULL) AS rolling_mean
FROM ({KEYED_BARS}) {_TICKER_WINDOW}
"""

RSI_COMPONENTS = f"""
WITH changes AS (
    SELECT bar_id, name, date, close - lag(close) OVER w AS delta FROM ({KEYED_BARS}) {_TICKER_WINDOW}
), means AS (
    SELECT *, avg(if(delta > 0, delta, 0)) OVER (w ROWS 13 PRECEDING) AS avg_gain,
        avg(if(delta < 0, -delta, 0)) OVER (w ROWS 13 PRECEDING) AS avg_loss
    FROM changes {_TICKER_WINDOW}
)
SELECT *,
    CASE WHEN avg_loss > 0 THEN 100 - 100 / (1 + avg_gain / avg_loss) WHEN avg_gain > 0 THEN 100 ELSE 50 END AS rsi
FROM means
"""

DAILY_RETURNS = (
    f"SELECT bar_id, name, date, close, daily_return, next_close FROM ({FEATURE_TABLE})"
)

LATEST_INDICATORS = f"""
SELECT name, bar_id, date, close, sma_20, sma_50, rsi_14, daily_return FROM ({FEATURE_TABLE})
QUALIFY row_number() OVER (PARTITION BY name ORDER BY date DESC, bar_id DESC) = 1
"""

FEATURE_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY name, date, bar_id) AS row_no, bar_id, date, name, close, sma_20, sma_50,
    rsi_14, next_close
FROM ({FEATURE_TABLE}) QUALIFY row_no <= 10
"""


def build_crossovers_sql(features_sql: str, id_column: str) -> str:
    """Build SQL that detects moving average crossovers in ``features_sql``."""
    return f"""
    SELECT name, date, {id_column}, if(sma_20 > sma_50, 'up', 'down') AS direction, close, sma_20, sma_50
    FROM ({features_sql}) WHERE abs(sma_20 - sma_50) > 1e-8
    QUALIFY direction <> lag(direction) OVER (PARTITION BY name ORDER BY date, {id_column})
    """


CROSSOVERS = f"SELECT bar_id, * EXCLUDE (bar_id) FROM ({build_crossovers_sql(FEATURE_TABLE, 'bar_id')})"

RSI_EPISODES = f"""
WITH zoned AS (
    SELECT *, {RSI_ZONE} AS rsi_zone, row_number() OVER w AS place, lead(bar_id) OVER w IS NULL AS is_last
    FROM ({FEATURE_TABLE}) {_TICKER_WINDOW}
), runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY name, rsi_zone ORDER BY place) AS run FROM zoned
)
SELECT arg_min(bar_id, place) AS first_bar_id, name, rsi_zone, min(date) AS start_date, max(date) AS end_date,
    count(*) AS row_count, if(rsi_zone = 'overbought', max(rsi_14), min(rsi_14)) AS peak_rsi,
    bool_or(is_last) AS is_open
FROM runs WHERE rsi_zone <> 'neutral' GROUP BY name, rsi_zone, run
"""

ZONE_OUTCOMES = f"""
WITH ahead AS (
    SELECT {RSI_ZONE} AS rsi_zone, close,
        [lead(close, 1) OVER w, lead(close, 5) OVER w, lead(close, 20) OVER w] AS closes
    FROM ({FEATURE_TABLE}) {_TICKER_WINDOW}
)
SELECT rsi_zone, horizon, count(*) AS row_count, avg((later / close - 1) * 100) AS mean_return,
    stddev_samp((later / close - 1) * 100) AS std_return, avg((later > close)::INT) AS up_share
FROM (SELECT *, unnest([1, 5, 20]) AS horizon, unnest(closes) AS later FROM ahead)
WHERE close > 0 AND later IS NOT NULL GROUP BY rsi_zone, horizon
"""

TICKER_GROWTH = f"""
SELECT name, min(date) AS first_date, max(date) AS last_date, arg_min(close, place) AS first_close,
    arg_max(close, place) AS last_close, last_close / first_close AS growth,
    max((1 - close / peak) * 100) AS max_drawdown
FROM (
    SELECT *, row_number() OVER w AS place, max(close) OVER w AS peak FROM ({KEYED_BARS}) WHERE close > 0 {_TICKER_WINDOW}
) GROUP BY name
"""

MARKET_BREADTH = f"""
SELECT date, count(*) AS tickers, count(*) FILTER (close > open) AS up_tickers,
    count(*) FILTER (close < open) AS down_tickers, count(*) FILTER (sma_20 - sma_50 > 1e-8) AS uptrend,
    count(*) FILTER (rsi_14 > 70.000001) AS overbought, count(*) FILTER (rsi_14 < 29.999999) AS oversold
FROM (SELECT * FROM ({FEATURE_TABLE}) QUALIFY bar_id = max(bar_id) OVER (PARTITION BY name, date))
GROUP BY date
"""


def _build_correlation_sql(x_column: str, y_column: str, prefix: str) -> str:
    non_null_filter = f"FILTER ({x_column} + {y_column} IS NOT NULL)"
    ranges = ", ".join(
        f"max({col}) {non_null_filter} - min({col}) {non_null_filter}"
        for col in (x_column, y_column)
    )
    return f"""
    count(*) {non_null_filter} AS {prefix}_pairs, if(least({ranges}) >= 1e-9, corr({x_column}, {y_column}), NULL) AS {prefix}_corr
    """


AUTOCORRELATIONS = f"""
SELECT name, {_build_correlation_sql("close", "next_close", "close")},
    {_build_correlation_sql("daily_return", "next_return", "return")}
FROM (SELECT *, lead(daily_return) OVER w AS next_return FROM ({FEATURE_TABLE}) {_TICKER_WINDOW}) GROUP BY name
"""

"""Reference SQL for the profiling queries."""

from barwright.plans.inputs_sql import BAR_COLUMNS, CLEAN_BARS, KEYED_BARS

DATASET_PROFILE = """
SELECT count(*) AS row_count, 7 AS column_count, count(DISTINCT name) AS tickers,
    min(date) AS first_date, max(date) AS last_date
FROM price_bars
"""

TICKER_STATS = f"""
SELECT name, count(close) AS close_count, avg(close) AS close_mean, stddev_samp(close) AS close_std,
    min(close) AS close_min, max(close) AS close_max
FROM ({CLEAN_BARS}) WHERE name IS NOT NULL GROUP BY name
"""

NUMBERED_TICKERS = """
SELECT name, row_number() OVER (ORDER BY name) AS row_no FROM price_bars WHERE name IS NOT NULL GROUP BY name
"""

UP_DAYS = f"SELECT bar_id, name, date, open, close, volume FROM ({CLEAN_BARS}) WHERE close > open"

INTRADAY_RETURNS = f"""
SELECT bar_id, name, date, open, close, (close - open) / nullif(open, 0) * 100 AS intraday_return
FROM ({CLEAN_BARS})
"""

QUALITY_AUDIT = f"""
SELECT name, count(*) AS row_count, count(*) - count(date) AS undated, count(DISTINCT date) AS trading_days,
    count(date) - count(DISTINCT date) AS surplus_rows,
    count(DISTINCT date) FILTER (version > 1) AS conflicting_days,
    count(*) FILTER (open + high + low + close + volume IS NULL) AS incomplete,
    count(*) FILTER (
        open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR volume < 0
        OR high < open OR high < close OR high < low OR low > open OR low > close
    ) AS implausible
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY name, date ORDER BY open, high, low, close, volume) AS version
    FROM ({CLEAN_BARS})
) GROUP BY name
"""

DAILY_BARS = f"""
SELECT name, date, arg_min(open, bar_id) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, bar_id) AS close, TRY_CAST(sum(volume) AS BIGINT) AS volume, count(*) AS source_rows
FROM (SELECT {BAR_COLUMNS}, min(bar_id) AS bar_id FROM ({KEYED_BARS}) GROUP BY ALL) GROUP BY name, date
"""

EXACT_MONTHLY_PROFILE = f"""
SELECT date_trunc('month', date)::DATE AS month_start, count(*) AS row_count, count(DISTINCT name) AS tickers,
    count(DISTINCT (name, date)) AS ticker_days
FROM ({KEYED_BARS}) GROUP BY month_start
"""

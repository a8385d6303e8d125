"""Reference SQL for the dashboard queries."""

from barwright.plans.inputs_sql import IMPLIED_CHANGES, RSI_ZONE, SCORED_BARS

_SEARCH_KEY = "upper(coalesce(search_text, ''))"

SEARCH_MATCHES = f"""
SELECT search_key, name, row_number() OVER (PARTITION BY search_key ORDER BY name) AS match_no
FROM (SELECT DISTINCT {_SEARCH_KEY} AS search_key FROM dashboard_requests)
JOIN (SELECT DISTINCT name FROM price_bars) ON contains(name, search_key)
"""

_SELECTED_BARS = f"""
chosen AS (
    SELECT request_id, start_date, end_date, count(name) AS match_count,
        coalesce(min(name) FILTER (name = ticker), min(name) FILTER (name = 'TOQZU'), min(name)) AS name
    FROM dashboard_requests LEFT JOIN ({SEARCH_MATCHES}) ON search_key = {_SEARCH_KEY}
    GROUP BY request_id, start_date, end_date
), selected AS (
    SELECT request_id, scored.* FROM chosen JOIN ({SCORED_BARS}) scored USING (name)
    WHERE start_date IS NULL OR end_date IS NULL OR date BETWEEN start_date AND end_date
)
"""

REQUEST_ANSWERS = f"""
WITH {_SELECTED_BARS}, latest AS (
    SELECT * EXCLUDE (name), count(*) OVER (PARTITION BY request_id) AS found FROM selected
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY date DESC, bar_id DESC) = 1
)
SELECT request_id, CASE WHEN name IS NULL THEN 'no_match' WHEN found IS NULL THEN 'no_data' ELSE 'ok' END AS status,
    match_count, name, coalesce(found, 0) AS bars, date, close, daily_return, rsi_14, linear_prediction,
    boosted_prediction, {IMPLIED_CHANGES}
FROM chosen LEFT JOIN latest USING (request_id)
"""

REQUEST_ERRORS = f"""
WITH {_SELECTED_BARS}
SELECT request_id, name, count(next_close) AS row_count,
    avg(next_close - linear_prediction) AS linear_bias,
    sqrt(avg((next_close - linear_prediction) ** 2)) AS linear_rmse,
    avg(next_close - boosted_prediction) AS boosted_bias,
    sqrt(avg((next_close - boosted_prediction) ** 2)) AS boosted_rmse
FROM selected GROUP BY request_id, name
"""


def build_snapshot_sql(scored_sql: str, id_column: str) -> str:
    """Build SQL that selects each ticker's latest metrics and predictions from ``scored_sql``."""
    return f"""
    SELECT name, {id_column}, date, close, daily_return, rsi_14, linear_prediction, boosted_prediction,
        {IMPLIED_CHANGES}
    FROM ({scored_sql}) QUALIFY row_number() OVER (PARTITION BY name ORDER BY date DESC, {id_column} DESC) = 1
    """


LATEST_SNAPSHOT = build_snapshot_sql(SCORED_BARS, "bar_id")

CHART_SERIES = f"""
SELECT bar_id, name, date, close, next_close, linear_prediction, boosted_prediction, sma_20, sma_50, rsi_14,
    {RSI_ZONE} AS rsi_zone
FROM ({SCORED_BARS})
"""

DEFAULT_TICKER_CHART = f"""
SELECT * EXCLUDE (name) FROM ({CHART_SERIES}) WHERE name = 'TOQZU' AND date BETWEEN '2023-01-03' AND '2023-12-29'
"""

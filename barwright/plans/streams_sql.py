"""Reference SQL for the expected final output of the streaming jobs."""

from barwright.plans.dashboard_sql import build_snapshot_sql
from barwright.plans.indicators_sql import build_crossovers_sql
from barwright.plans.inputs_sql import (
    BAR_COLUMNS,
    FINITE_PRICES,
    MERGED_FEATURES,
    PARSED_LINES,
    build_scoring_sql,
)
from barwright.plans.predictions_sql import ERROR_METRICS, LABELLED_SCORES

ACCEPTED_BARS_BY_FILE = (
    f"SELECT {BAR_COLUMNS}, file_name FROM ({PARSED_LINES}) WHERE status = 'accepted'"
)

MERGED_SNAPSHOT = f"SELECT * EXCLUDE (source_id) FROM ({build_snapshot_sql(build_scoring_sql(MERGED_FEATURES), 'source_id')})"

MERGED_CROSSOVERS = build_crossovers_sql(MERGED_FEATURES, "source_id")

FEED_PROFILE = f"""
SELECT sent_day, count(*) AS updates, count(DISTINCT name) AS tickers, count(*) FILTER (sent_day - date > 1) AS late,
    count(*) FILTER (name IS NULL OR date IS NULL) AS unkeyed,
    count(*) FILTER (open + high + low + close + volume IS NULL) AS incomplete
FROM (SELECT DISTINCT * REPLACE ({FINITE_PRICES}), make_timestamp(epoch_us(sent_at))::DATE AS sent_day FROM bar_updates)
GROUP BY sent_day
"""

DAILY_ERRORS = f"SELECT date, count(*) AS row_count, {ERROR_METRICS} FROM ({LABELLED_SCORES}) GROUP BY date"

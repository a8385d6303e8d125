"""Reference SQL for the dataset queries."""

from barwright.plans.inputs_sql import (
    BAR_COLUMNS,
    COMPLETE_ROWS,
    FEATURE_LIST,
    FEATURE_TABLE,
    FEATURE_VALUES,
)

_UNPIVOT_COLUMNS = f"""
bar_id, unnest({FEATURE_LIST} || ['next_close']) AS column_name, unnest(range(9)) AS column_no,
unnest({FEATURE_VALUES} || [next_close]) AS value
"""

NULL_COUNTS = f"""
SELECT coalesce(column_name, 'total') AS column_name, count(*) - count(value) AS missing
FROM (SELECT {_UNPIVOT_COLUMNS} FROM ({FEATURE_TABLE})) cells GROUP BY ROLLUP (cells.column_name)
"""

SPLIT_SUMMARY = f"""
SELECT *, rows_before - rows_after AS rows_removed, rows_after * 4 // 5 AS train_size,
    rows_after - train_size AS test_size, 100 * train_size / nullif(rows_after, 0) AS train_percent,
    100 * test_size / nullif(rows_after, 0) AS test_percent
FROM (
    SELECT (SELECT count(*) FROM price_bars) AS input_rows,
        (SELECT count(*) FROM ({FEATURE_TABLE})) AS rows_before,
        (SELECT count(*) FROM ({COMPLETE_ROWS})) AS rows_after
)
"""

ORDERED_SPLIT = f"""
SELECT bar_id, row_number() OVER (ORDER BY name, date, bar_id) AS row_no,
    row_no > count(*) OVER () * 4 // 5 AS is_test, {BAR_COLUMNS}, sma_20, sma_50, rsi_14, next_close
FROM ({COMPLETE_ROWS})
"""

CHRONOLOGICAL_SPLIT = f"""
SELECT bar_id, name, date, row_number() OVER (ORDER BY date, name, bar_id) AS row_no,
    row_no > count(*) OVER () * 4 // 5 AS is_test
FROM ({COMPLETE_ROWS})
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS (SELECT {_UNPIVOT_COLUMNS} FROM ({COMPLETE_ROWS}))
SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS row_count,
    CASE WHEN least(max(a.value) - min(a.value), max(b.value) - min(b.value)) >= 1e-9
        THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b USING (bar_id) WHERE a.column_no < b.column_no GROUP BY column_a, column_b
"""

"""Reference SQL for the storage queries."""

from barwright.plans.inputs_sql import BAR_COLUMNS, CLEAN_BARS, PARSED_LINES

ACCEPTED_BARS = f"SELECT {BAR_COLUMNS} FROM ({PARSED_LINES}) WHERE status = 'accepted'"

FILE_AUDIT = f"""
SELECT file_name, count(*) AS line_count,
    count(*) FILTER (status = 'skipped') AS skipped,
    count(*) FILTER (status = 'accepted') AS accepted,
    count(*) FILTER (status = 'shape') AS bad_shape,
    count(*) FILTER (status = 'date') AS bad_date,
    count(*) FILTER (status = 'number') AS bad_number,
    count(*) FILTER (status = 'name') AS bad_name,
    count(DISTINCT name) FILTER (status = 'accepted') AS tickers,
    min(date) FILTER (status = 'accepted') AS first_date,
    max(date) FILTER (status = 'accepted') AS last_date
FROM ({PARSED_LINES}) GROUP BY file_name
"""

_DATE_NORMALIZED_LINES = r"""
SELECT * REPLACE (regexp_replace(line_text, '^("?)(\d\d)/(\d\d)/(\d{4})', '\1\4-\3-\2') AS line_text)
FROM main.bar_lines
"""

RECOVERED_BARS = f"""
SELECT line_id, {BAR_COLUMNS},
    line_id NOT IN (SELECT line_id FROM ({PARSED_LINES}) WHERE status = 'accepted') AS recovered,
    row_number() OVER (PARTITION BY name ORDER BY date, line_id) AS bar_no
FROM (WITH bar_lines AS ({_DATE_NORMALIZED_LINES}) FROM ({PARSED_LINES})) WHERE status = 'accepted'
"""

ALL_BARS = "SELECT * FROM price_bars"

EXPORTED_BARS = (
    f"SELECT * EXCLUDE (bar_id) REPLACE (nullif(name, '') AS name) FROM ({CLEAN_BARS})"
)

ARCHIVED_HALF_YEAR = (
    "SELECT * FROM price_bars WHERE date BETWEEN '2022-07-01' AND '2022-12-30'"
)

SORTED_BARS = f"""
SELECT bar_id, row_number() OVER (ORDER BY name NULLS LAST, date NULLS LAST, bar_id) AS row_no, {BAR_COLUMNS}
FROM price_bars
"""

REPLICATED_BARS = """
SELECT bar_id, copy_no::INT AS copy_no, date, open, high, low, close, volume,
    if(copy_no = 0, name, name || '_v' || copy_no) AS name
FROM (SELECT *, unnest(range(10)) AS copy_no FROM price_bars)
"""

APPENDED_BARS = f"""
SELECT bar_id AS source_id, false AS from_update, {BAR_COLUMNS} FROM price_bars
UNION ALL
SELECT update_id, true, {BAR_COLUMNS} FROM bar_updates
"""

_TRIAL_SUMMARY = """
SELECT session_id, scale, format, count(*) AS runs, max(row_count) AS row_count,
    avg(write_seconds) FILTER (isfinite(write_seconds)) AS write_time,
    stddev_pop(write_seconds) FILTER (isfinite(write_seconds)) AS write_std,
    avg(read_seconds) FILTER (isfinite(read_seconds)) AS read_time,
    stddev_pop(read_seconds) FILTER (isfinite(read_seconds)) AS read_std,
    write_time + read_time AS total_time,
    arg_max(file_bytes, trial_id) / 1048576 AS file_size_mb,
    min(trial_id) AS first_trial
FROM format_trials GROUP BY session_id, scale, format
"""

FORMAT_REPORT = f"SELECT * EXCLUDE (first_trial) FROM ({_TRIAL_SUMMARY})"

FORMAT_SPEEDUPS = f"""
WITH report AS ({FORMAT_REPORT})
SELECT session_id, scale, r.format,
    csv.read_time / nullif(r.read_time, 0) AS read_speedup,
    csv.write_time / nullif(r.write_time, 0) AS write_speedup,
    100 * r.file_size_mb / nullif(csv.file_size_mb, 0) AS size_percent
FROM report r JOIN report csv USING (session_id, scale) WHERE csv.format = 'csv'
"""

BEST_FORMATS = f"""
SELECT session_id, scale,
    arg_min(format, first_trial) FILTER (read_time - least_read <= 1e-9) AS best_read,
    arg_min(format, first_trial) FILTER (write_time - least_write <= 1e-9) AS best_write,
    arg_min(format, first_trial) FILTER (file_size_mb - least_size <= 1e-9) AS best_size,
    arg_min(format, first_trial) FILTER (total_time - least_total <= 1e-9) AS best_total
FROM (
    SELECT *, min(read_time) OVER w AS least_read, min(write_time) OVER w AS least_write,
        min(file_size_mb) OVER w AS least_size, min(total_time) OVER w AS least_total
    FROM ({_TRIAL_SUMMARY}) WINDOW w AS (PARTITION BY session_id, scale)
) GROUP BY session_id, scale
"""

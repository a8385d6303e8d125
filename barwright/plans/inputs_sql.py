"""Subqueries shared by the reference SQL modules, written for clarity rather than for scale."""

BAR_COLUMNS = "date, open, high, low, close, volume, name"
FEATURE_LIST = (
    "['open', 'high', 'low', 'close', 'volume', 'sma_20', 'sma_50', 'rsi_14']"
)
FEATURE_VALUES = "[open, high, low, close, volume::DOUBLE, sma_20, sma_50, rsi_14]"

FINITE_PRICES = ", ".join(
    f"CASE WHEN isfinite({price}) THEN {price} END AS {price}"
    for price in ("open", "high", "low", "close")
)

RSI_ZONE = """
CASE WHEN rsi_14 > 70.000001 THEN 'overbought' WHEN rsi_14 < 29.999999 THEN 'oversold' ELSE 'neutral' END
"""

CLEAN_BARS = f"SELECT * REPLACE ({FINITE_PRICES}) FROM price_bars"
KEYED_BARS = f"{CLEAN_BARS} WHERE name IS NOT NULL AND date IS NOT NULL"

MERGED_BARS = f"""
WITH winners AS (
    SELECT * REPLACE ({FINITE_PRICES}) FROM bar_updates WHERE name IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name, date ORDER BY sent_at DESC, update_id DESC) = 1
)
SELECT {BAR_COLUMNS}, update_id AS source_id, true AS from_update FROM winners
UNION ALL
SELECT {BAR_COLUMNS}, bar_id, false FROM ({KEYED_BARS}) ANTI JOIN winners USING (name, date)
"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

PARSED_LINES = rf"""
WITH fields AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{6}}') THEN [
        nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)
    ] END AS texts
    FROM bar_lines
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(texts[1], '\d\d\d\d-\d\d-\d\d') AND texts[1] >= '0001'
            THEN TRY_CAST(texts[1] AS DATE) END AS date,
        [
            CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(TRY_CAST(t AS DOUBLE)) THEN TRY_CAST(t AS DOUBLE) END
            FOR t IN texts[2:5]
        ] AS prices,
        CASE WHEN regexp_full_match(texts[6], '[+-]?\d+') THEN TRY_CAST(texts[6] AS BIGINT) END AS volume
    FROM fields
)
SELECT line_id, file_name, date, prices[1] AS open, prices[2] AS high, prices[3] AS low, prices[4] AS close,
    volume, texts[7] AS name,
    CASE WHEN line_text IN ('', 'date,open,high,low,close,volume,name') THEN 'skipped'
        WHEN texts IS NULL THEN 'shape'
        WHEN date IS NULL THEN 'date'
        WHEN len([t FOR t IN texts[2:6] IF t <> 'NaN']) > list_count(prices) + (volume IS NOT NULL)::INT
            THEN 'number'
        WHEN texts[7] IS NULL THEN 'name'
        ELSE 'accepted' END AS status
FROM typed
"""


def build_features_sql(bars_sql: str, id_column: str) -> str:
    """Build SQL that computes the feature table from ``bars_sql``, a query of bars with non-null name and date."""
    return f"""
    SELECT * EXCLUDE (move, known),
        avg(close) OVER (w ROWS 19 PRECEDING) AS sma_20,
        avg(close) OVER (w ROWS 49 PRECEDING) AS sma_50,
        coalesce(
            100 * sum(greatest(move, 0)) OVER (w ROWS 13 PRECEDING)
                / nullif(sum(abs(move)) OVER (w ROWS 13 PRECEDING), 0),
            50
        ) AS rsi_14,
        (known / nullif(lag(known) OVER w, 0) - 1) * 100 AS daily_return,
        lead(close) OVER w AS next_close
    FROM (
        SELECT *, coalesce(close - lag(close) OVER v, 0) AS move, last_value(close IGNORE NULLS) OVER v AS known
        FROM ({bars_sql}) WINDOW v AS (PARTITION BY name ORDER BY date, {id_column})
    ) WINDOW w AS (PARTITION BY name ORDER BY date, {id_column})
    """


FEATURE_TABLE = build_features_sql(KEYED_BARS, "bar_id")
MERGED_FEATURES = build_features_sql(
    f"SELECT source_id, {BAR_COLUMNS} FROM ({MERGED_BARS})", "source_id"
)

COMPLETE_ROWS = f"""
SELECT * FROM ({FEATURE_TABLE}) WHERE list_count({FEATURE_VALUES}) = 8 AND next_close IS NOT NULL
"""

USABLE_MODELS = rf"""
SELECT *, coalesce(
    string_split_regex(regexp_replace(feature_columns, '^\s+|\s+$', '', 'g'), '\r?\n'), {FEATURE_LIST}
) AS features
FROM saved_models WHERE len(features) = len(coefficients) AND list_has_all({FEATURE_LIST}, features)
"""

CURRENT_MODEL = f"{USABLE_MODELS} ORDER BY model_id DESC LIMIT 1"


def build_scoring_sql(features_sql: str, models_sql: str = CURRENT_MODEL) -> str:
    """Build SQL that scores each feature row with every model whose inputs are non-null in that row.

    A recursive CTE traverses the trees one level per iteration.
    """
    return f"""
    WITH RECURSIVE models AS MATERIALIZED ({models_sql}),
    inputs AS MATERIALIZED (
        SELECT f.*, row_number() OVER () AS input_no, model_id,
            [{FEATURE_VALUES}[list_position({FEATURE_LIST}, feature)] FOR feature IN features] AS x,
            intercept + list_sum([x[i] * coefficients[i] FOR i IN range(1, len(x) + 1)]) AS linear_prediction
        FROM ({features_sql}) f, models WHERE list_count(x) = len(x)
    ), nodes AS MATERIALIZED (
        SELECT model_id, tree_no, generate_subscripts(tree, 1) - 1 AS node_no, unnest(tree, recursive := true)
        FROM (SELECT model_id, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree FROM models)
    ), walk AS (
        SELECT input_no, x, model_id, tree_no, node_no FROM inputs JOIN nodes USING (model_id) WHERE node_no = 0
        UNION ALL
        SELECT input_no, x, model_id, tree_no, if(x[feature_index + 1] <= threshold, left_node, right_node)
        FROM walk JOIN nodes USING (model_id, tree_no, node_no) WHERE leaf_value IS NULL
    ), sums AS (
        SELECT input_no, sum(leaf_value) AS total
        FROM walk JOIN nodes USING (model_id, tree_no, node_no) GROUP BY input_no
    )
    SELECT * EXCLUDE (input_no, x, total), coalesce(total, linear_prediction) AS boosted_prediction
    FROM inputs LEFT JOIN sums USING (input_no)
    """


SCORED_BARS = build_scoring_sql(FEATURE_TABLE)

IMPLIED_CHANGES = """
(linear_prediction / nullif(close, 0) - 1) * 100 AS linear_change,
(boosted_prediction / nullif(close, 0) - 1) * 100 AS boosted_change
"""

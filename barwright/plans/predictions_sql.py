"""Reference SQL for the prediction queries."""

from barwright.plans.inputs_sql import (
    BAR_COLUMNS,
    FEATURE_TABLE,
    FINITE_PRICES,
    KEYED_BARS,
    MERGED_BARS,
    PARSED_LINES,
    SCORED_BARS,
    USABLE_MODELS,
    build_features_sql,
    build_scoring_sql,
)

_UNPIVOT_BY_MODEL = """
unnest(['linear', 'boosted']) AS model, next_close - unnest([linear_prediction, boosted_prediction]) AS residual
"""

_METRICS = """
sqrt(avg(residual ** 2)) AS rmse, avg(abs(residual)) AS mae,
CASE WHEN count(*) < 2 THEN NULL
    WHEN min(next_close) = max(next_close) THEN (sum(residual ** 2) = 0)::DOUBLE
    ELSE 1 - avg(residual ** 2) / var_pop(next_close) END AS r2
"""

_MODEL_RANK_ORDER = "ORDER BY r2 DESC, model = 'boosted'"

_LINE_FEATURES = build_features_sql(
    f"SELECT line_id, {BAR_COLUMNS} FROM ({PARSED_LINES}) WHERE status = 'accepted'",
    "line_id",
)

LABELLED_SCORES = f"""
SELECT *, next_close - linear_prediction AS linear_residual, next_close - boosted_prediction AS boosted_residual
FROM ({SCORED_BARS}) WHERE next_close IS NOT NULL
"""

RESIDUALS_BY_MODEL = (
    f"SELECT name, next_close, {_UNPIVOT_BY_MODEL} FROM ({LABELLED_SCORES})"
)

BAR_PREDICTIONS = f"""
SELECT bar_id, name, date, close, next_close, linear_prediction, boosted_prediction FROM ({SCORED_BARS})
"""

LINE_PREDICTIONS = f"""
SELECT line_id, name, date, close, sma_20, sma_50, rsi_14, daily_return, next_close, linear_prediction,
    boosted_prediction
FROM ({build_scoring_sql(_LINE_FEATURES)})
"""

HOLDOUT_METRICS = f"""
WITH holdout AS (
    SELECT * FROM ({build_scoring_sql(FEATURE_TABLE, USABLE_MODELS)}) WHERE next_close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY name, date, bar_id)
        > count(*) OVER (PARTITION BY model_id) * 4 // 5
), metrics AS (
    SELECT model_id, model, count(*) AS test_size, {_METRICS}
    FROM (SELECT *, {_UNPIVOT_BY_MODEL} FROM holdout) GROUP BY model_id, model
)
SELECT *, row_number() OVER (PARTITION BY model_id {_MODEL_RANK_ORDER}) = 1 AS is_best FROM metrics
"""

RESIDUALS = f"SELECT bar_id, name, date, next_close, linear_residual, boosted_residual FROM ({LABELLED_SCORES})"

RESIDUAL_HISTOGRAM = f"""
WITH spans AS (
    SELECT *, min(residual) OVER w AS lo, max(residual) OVER w AS hi
    FROM ({RESIDUALS_BY_MODEL}) WINDOW w AS (PARTITION BY name, model)
), binned AS (
    SELECT *, if(hi - lo < 1e-9, 1, least(50, 1 + floor(50 * (residual - lo) / (hi - lo) + 1e-6)))::INT AS bin_no
    FROM spans
)
SELECT name, model, bin_no, lo + (bin_no - 1) * (hi - lo) / 50 AS bin_low,
    lo + bin_no * (hi - lo) / 50 AS bin_high, count(*) AS row_count
FROM binned GROUP BY ALL
"""

MODEL_COMPARISON = f"""
SELECT *, row_number() OVER ({_MODEL_RANK_ORDER}) = 1 AS is_best FROM (
    SELECT model, count(*) AS row_count, avg(residual ** 2) AS mse, {_METRICS}
    FROM ({RESIDUALS_BY_MODEL}) GROUP BY model
)
"""

MODEL_COMPARISON_BY_TICKER = f"""
SELECT *, row_number() OVER (PARTITION BY name {_MODEL_RANK_ORDER}) = 1 AS is_best FROM (
    SELECT name, model, count(*) AS row_count, avg(residual ** 2) AS mse, {_METRICS}
    FROM ({RESIDUALS_BY_MODEL}) GROUP BY name, model
)
"""

MONTHLY_BASELINE_COMPARISON = f"""
WITH errors AS (
    SELECT date_trunc('month', date)::DATE AS month_start, unnest(['linear', 'boosted', 'no_change']) AS model,
        next_close - unnest([linear_prediction, boosted_prediction, close]) AS residual
    FROM ({LABELLED_SCORES}) WHERE close IS NOT NULL
), months AS (
    SELECT month_start, model, count(*) AS row_count, avg(residual) AS bias, avg(abs(residual)) AS mae,
        sqrt(avg(residual ** 2)) AS rmse
    FROM errors GROUP BY month_start, model
)
SELECT *, rmse / nullif(max(rmse) FILTER (model = 'no_change') OVER (PARTITION BY month_start), 0) AS rmse_ratio
FROM months
"""

ERROR_METRICS = """
avg(abs(linear_residual)) AS linear_mae, sqrt(avg(linear_residual ** 2)) AS linear_rmse,
avg(abs(boosted_residual)) AS boosted_mae, sqrt(avg(boosted_residual ** 2)) AS boosted_rmse
"""

ERRORS_BY_PRICE_BAND = f"""
SELECT band, count(*) AS row_count, min(close) AS close_min, max(close) AS close_max, {ERROR_METRICS}
FROM (
    SELECT *, (1 + 10 * (row_number() OVER (ORDER BY close, bar_id) - 1) // count(*) OVER ())::INT AS band
    FROM ({LABELLED_SCORES}) WHERE close IS NOT NULL
) GROUP BY band
"""

TOP_MOVERS = f"""
WITH closing AS (
    SELECT *, (linear_prediction / close - 1) * 100 AS predicted_change FROM ({SCORED_BARS}) WHERE close > 0
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY name, date)
)
SELECT date, row_number() OVER (PARTITION BY date ORDER BY round(predicted_change, 8) DESC, name)::INT AS pick_no,
    name, bar_id, close, predicted_change, (next_close / close - 1) * 100 AS actual_change
FROM closing QUALIFY pick_no <= 10
"""

_HISTORY_BY_DAY = f"""
WITH sent AS (
    SELECT * REPLACE ({FINITE_PRICES}), make_timestamp(epoch_us(sent_at))::DATE AS sent_day
    FROM bar_updates WHERE name IS NOT NULL AND date IS NOT NULL
), days AS (SELECT DISTINCT name, sent_day AS as_of FROM sent),
winners AS (
    FROM sent JOIN days USING (name) WHERE sent_day <= as_of
    QUALIFY row_number() OVER (PARTITION BY name, as_of, date ORDER BY sent_at DESC, update_id DESC) = 1
)
SELECT * REPLACE ({{'ticker': name, 'as_of': as_of}} AS name) FROM (
    SELECT as_of, update_id AS source_id, {BAR_COLUMNS} FROM winners
    UNION ALL
    SELECT as_of, bar_id, {BAR_COLUMNS} FROM ({KEYED_BARS}) JOIN days USING (name)
    ANTI JOIN winners USING (name, as_of, date)
)
"""

_LATEST_FEATURES_AS_OF = f"""
FROM ({build_features_sql(_HISTORY_BY_DAY, "source_id")})
QUALIFY row_number() OVER (PARTITION BY name ORDER BY date DESC, source_id DESC) = 1
"""

POINT_IN_TIME_FORECASTS = f"""
WITH last_known AS MATERIALIZED ({_LATEST_FEATURES_AS_OF})
SELECT k.name.ticker AS name, k.as_of, k.date, k.close, k.sma_20, k.sma_50, k.rsi_14, linear_prediction,
    boosted_prediction, (
        SELECT first(m.close ORDER BY m.date, m.source_id) FROM ({MERGED_BARS}) m
        WHERE m.name = k.name.ticker AND m.date > k.date
    ) AS actual_close
FROM last_known k LEFT JOIN ({build_scoring_sql("FROM last_known")}) s ON k.name = s.name
"""

STRATEGY_RESULTS = f"""
WITH days AS MATERIALIZED (
    FROM ({FEATURE_TABLE}) WHERE close > 0 QUALIFY bar_id = max(bar_id) OVER (PARTITION BY name, date)
), steps AS (
    SELECT d.name, d.date, lead(d.close) OVER (PARTITION BY d.name ORDER BY d.date) / d.close AS ratio,
        [linear_prediction - d.close, boosted_prediction - d.close, d.sma_20 - d.sma_50, 1] AS leads
    FROM days d LEFT JOIN ({build_scoring_sql("FROM days")}) s USING (bar_id) QUALIFY ratio IS NOT NULL
), decided AS (
    SELECT name, date, ratio, unnest(['linear', 'boosted', 'trend', 'always']) AS strategy,
        coalesce(unnest(leads) > 1e-8, false) AS held
    FROM steps
), grown AS (
    SELECT *, product(if(held, ratio, 1)) OVER w AS wealth, held AND NOT lag(held, 1, false) OVER w AS buys
    FROM decided WINDOW w AS (PARTITION BY name, strategy ORDER BY date)
)
SELECT name, strategy, count(*) AS step_count, count(*) FILTER (held) AS held_steps,
    count(*) FILTER (held AND ratio > 1) AS wins, count(*) FILTER (buys) AS trades, arg_max(wealth, date) AS growth,
    max((1 - wealth / peak) * 100) AS max_drawdown
FROM (SELECT *, greatest(1, max(wealth) OVER (PARTITION BY name, strategy ORDER BY date)) AS peak FROM grown)
GROUP BY name, strategy
"""

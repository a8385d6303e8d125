"""Dashboard tables: predictions, error metrics and model comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    row_number,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from barwright.functions.indicators import rsi_zone
from barwright.functions.metrics import mae, mse, r2, rmse
from barwright.functions.values import all_not_null, percent_change
from barwright.models.scoring import MODEL_KINDS, PREDICTIONS, ModelSet
from barwright.operators.bars import get_last_row_per_group
from barwright.operators.joins import lookup_join
from barwright.operators.ordering import RangeIndex
from barwright.operators.sizing import can_broadcast
from barwright.schema import LABEL
from barwright.sources.scratch import materialize

RESIDUAL_COLUMNS = tuple(f"{kind}_residual" for kind in MODEL_KINDS)
CHANGE_COLUMNS = tuple(f"{kind}_change" for kind in MODEL_KINDS)
SUMMARY_COLUMNS = (
    "date",
    "close",
    "daily_return",
    "rsi_14",
    *PREDICTIONS,
    *CHANGE_COLUMNS,
)

HISTOGRAM_BINS = 50
PRICE_BANDS = 10
MOVERS_PER_DAY = 10

# Residuals within EDGE_TOLERANCE bin widths below an edge go in the upper bin. Ranges under MIN_RANGE use one bin.
EDGE_TOLERANCE = 1e-6
MIN_RANGE = 1e-9

ERROR_BAND = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
ERROR_BAND_ACCURACY = 200


def add_residuals(scored_df: DataFrame) -> DataFrame:
    """Add each model's residual (next close minus prediction). Positive values indicate underprediction."""
    return scored_df.withColumns(
        {
            residual: col(LABEL) - col(prediction)
            for residual, prediction in zip(RESIDUAL_COLUMNS, PREDICTIONS)
        }
    )


def compute_residuals(features_df: DataFrame, models: ModelSet) -> DataFrame:
    """Return the labelled, scorable rows with both models' predictions and residuals."""
    return add_residuals(models.score(features_df.where(isnotnull(LABEL))))


def add_predicted_changes(scored_df: DataFrame) -> DataFrame:
    """Add the percent change from the close to each model's prediction."""
    return scored_df.withColumns(
        {
            change: percent_change(prediction, "close")
            for change, prediction in zip(CHANGE_COLUMNS, PREDICTIONS)
        }
    )


def chart_series(scored_df: DataFrame) -> DataFrame:
    """Select the price chart columns: close, label, predictions, moving averages, RSI and RSI zone."""
    chart_columns = ("close", LABEL, *PREDICTIONS, "sma_20", "sma_50", "rsi_14")
    return scored_df.select(
        "bar_id", "name", "date", *chart_columns, rsi_zone().alias("rsi_zone")
    )


def select_summary_columns(scored_df: DataFrame, id_col: str = "bar_id") -> DataFrame:
    """Add the predicted changes and select the summary columns."""
    return add_predicted_changes(scored_df).select("name", id_col, *SUMMARY_COLUMNS)


def latest_snapshot(
    features_df: DataFrame, models: ModelSet, id_col: str = "bar_id"
) -> DataFrame:
    """Return the summary columns for each ticker's latest scorable bar. Only those bars are scored."""
    df = models.scorable(features_df)
    # Prefilter to the latest date: finding the last bar sorts whole rows, whereas max(date) needs no sort.
    latest_dates = materialize(df.groupBy("name").agg(F.max("date").alias("date")))
    if can_broadcast(latest_dates):
        df = df.join(latest_dates, ["name", "date"], "left_semi")
    return select_summary_columns(
        models.score(get_last_row_per_group(df, ["name"], ["date", id_col])), id_col
    )


def summarize_tickers(scored_df: DataFrame) -> DataFrame:
    """Return each ticker's latest summary columns, labelled bar count and RMSE per model."""
    rmse_exprs = (
        rmse(residual).alias(f"{kind}_rmse")
        for kind, residual in zip(MODEL_KINDS, RESIDUAL_COLUMNS)
    )
    metrics = (
        add_residuals(scored_df)
        .groupBy("name")
        .agg(count(LABEL).alias("labelled_rows"), *rmse_exprs)
    )
    return select_summary_columns(
        get_last_row_per_group(scored_df, ["name"], ["date", "bar_id"])
    ).join(metrics, "name")


def top_movers(
    features_df: DataFrame, models: ModelSet, top_n: int = MOVERS_PER_DAY
) -> DataFrame:
    """Return the top tickers per date by the linear model's predicted return, along with the actual return."""
    candidates = models.score(features_df.where(col("close") > 0)).select(
        "date",
        "name",
        "bar_id",
        "close",
        percent_change("linear_prediction", "close").alias("predicted_change"),
        percent_change(LABEL, "close").alias("actual_change"),
    )
    # Round so that ties are broken by name rather than by floating-point noise.
    rank_window = Window.partitionBy("date").orderBy(
        F.round("predicted_change", 8).desc(), "name"
    )
    return (
        get_last_row_per_group(candidates, ["name", "date"], ["bar_id"])
        .select(
            "date",
            row_number().over(rank_window).alias("pick_no"),
            *candidates.columns[1:],
        )
        .where(col("pick_no") <= top_n)
    )


def scatter(sample_df: DataFrame) -> DataFrame:
    """Return scatter plot points for a sample of labelled, scored bars, with shared x/y axis limits per model."""
    points = sample_df.select("bar_id", "name", "date", LABEL, *PREDICTIONS)
    limit_exprs = []
    for kind, prediction in zip(MODEL_KINDS, PREDICTIONS):
        limit_exprs.append(F.min(least(LABEL, prediction)).alias(f"{kind}_min"))
        limit_exprs.append(F.max(greatest(LABEL, prediction)).alias(f"{kind}_max"))
    axis_limits = points.agg(*limit_exprs).first().asDict()
    return points.withColumns(
        {name: lit(value).cast("double") for name, value in axis_limits.items()}
    )


def build_scatter_data(scored_df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Add an ``in_sample`` flag, the label range and each model's RMSE and R-squared to all labelled, scored bars."""
    agg_exprs = [F.min(LABEL).alias("label_min"), F.max(LABEL).alias("label_max")]
    for kind, residual in zip(MODEL_KINDS, RESIDUAL_COLUMNS):
        agg_exprs += [
            rmse(residual).alias(f"{kind}_rmse"),
            r2(LABEL, residual).alias(f"{kind}_r2"),
        ]
    global_stats = add_residuals(scored_df).agg(*agg_exprs).first().asDict()
    flagged_df = scored_df.join(
        sample_df.select("bar_id", lit(True).alias("in_sample")), "bar_id", "left"
    )
    constants = {
        name: lit(value).cast("double") for name, value in global_stats.items()
    }
    return flagged_df.fillna({"in_sample": False}).withColumns(constants)


def histogram(residuals_df: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count residuals per ticker and model in equal-width bins between their minimum and maximum."""
    df = materialize(residuals_df.select("name", "bar_id", *RESIDUAL_COLUMNS))
    bounds = df.groupBy("name").agg(
        *(
            struct(F.min(name).alias("lo"), F.max(name).alias("hi")).alias(
                f"{name}_span"
            )
            for name in RESIDUAL_COLUMNS
        )
    )
    long_df = _unpivot_by_model(
        lookup_join(df, bounds, ["name"], spread_by="bar_id"),
        "residual",
        "residual_span",
    )
    low = col("residual_span.lo")
    bin_no = col("bin_no")
    span = col("residual_span.hi") - low
    bucket = (
        floor(try_divide(num_bins * (col("residual") - low), span) + EDGE_TOLERANCE) + 1
    )
    return (
        long_df.withColumn(
            "bin_no",
            when(span < MIN_RANGE, 1)
            .otherwise(least(bucket, lit(num_bins)))
            .cast("int"),
        )
        .groupBy("name", "model", "bin_no")
        .agg(
            F.min(low + (bin_no - 1) * span / num_bins).alias("bin_low"),
            F.min(low + bin_no * span / num_bins).alias("bin_high"),
            count("*").alias("row_count"),
        )
    )


def error_bands(residuals_df: DataFrame) -> DataFrame:
    """Compute approximate 5th, 50th and 95th percentiles of the residuals per ticker and model."""
    percentiles = percentile_approx(
        "residual", list(ERROR_BAND.values()), ERROR_BAND_ACCURACY
    )
    return (
        _unpivot_by_model(residuals_df, "residual")
        .groupBy("name", "model")
        .agg(
            count("*").alias("row_count"),
            *(percentiles[i].alias(name) for i, name in enumerate(ERROR_BAND)),
        )
    )


def compare_models(residuals_df: DataFrame, *keys: str) -> DataFrame:
    """Compute both models' metrics per group, or over all rows if no keys are given.

    The boosted model is flagged ``is_best`` only if its R-squared is strictly higher.
    """
    linear_r2, boosted_r2 = (r2(LABEL, residual) for residual in RESIDUAL_COLUMNS)
    best_model = when(boosted_r2 > linear_r2, "boosted").otherwise("linear")
    reports = (
        struct(
            lit(kind).alias("model"),
            count("*").alias("row_count"),
            mse(residual).alias("mse"),
            rmse(residual).alias("rmse"),
            mae(residual).alias("mae"),
            r2(LABEL, residual).alias("r2"),
            (best_model == kind).alias("is_best"),
        )
        for kind, residual in zip(MODEL_KINDS, RESIDUAL_COLUMNS)
    )
    return (
        residuals_df.groupBy(*keys)
        .agg(array(*reports).alias("reports"))
        .select(*keys, inline("reports"))
    )


def compare_to_naive_baseline(residuals_df: DataFrame) -> DataFrame:
    """Compute monthly error metrics for both models and a baseline that predicts the current close."""
    kinds = (*MODEL_KINDS, "no_change")
    reports = (
        struct(
            lit(kind).alias("model"),
            count("*").alias("row_count"),
            avg(f"{kind}_residual").alias("bias"),
            mae(f"{kind}_residual").alias("mae"),
            rmse(f"{kind}_residual").alias("rmse"),
            try_divide(rmse(f"{kind}_residual"), rmse("no_change_residual")).alias(
                "rmse_ratio"
            ),
        )
        for kind in kinds
    )
    return (
        residuals_df.where(isnotnull("close"))
        .withColumn("no_change_residual", col(LABEL) - col("close"))
        .groupBy(trunc("date", "month").alias("month_start"))
        .agg(array(*reports).alias("reports"))
        .select("month_start", inline("reports"))
    )


def errors_by_price_band(
    residuals_df: DataFrame, num_bands: int = PRICE_BANDS
) -> DataFrame:
    """Compute both models' error metrics per quantile band of the close. Band sizes differ by at most one row."""
    order = ("close", "bar_id")
    ranking = RangeIndex(
        materialize(
            residuals_df.where(all_not_null(order)).select(*order, *RESIDUAL_COLUMNS)
        ),
        order,
    )
    start_ranks = [
        (band * ranking.size + num_bands - 1) // num_bands + 1
        for band in range(1, num_bands)
    ]
    return (
        ranking.with_part(start_ranks, "band")
        .groupBy((col("band") + 1).alias("band"))
        .agg(
            count("*").alias("row_count"),
            F.min("close").alias("close_min"),
            F.max("close").alias("close_max"),
            *_error_metrics(),
        )
    )


def error_sums(residuals_df: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count and each model's sums of absolute and squared residuals per group."""
    sums = []
    for kind, residual in zip(MODEL_KINDS, map(col, RESIDUAL_COLUMNS)):
        sums += [
            F.sum(F.abs(residual)).alias(f"{kind}_absolute"),
            F.sum(residual * residual).alias(f"{kind}_squared"),
        ]
    return residuals_df.groupBy(*keys).agg(count("*").alias("row_count"), *sums)


def daily_errors(sums: DataFrame) -> DataFrame:
    """Roll up partial aggregates from ``error_sums`` into each model's MAE and RMSE per date of prediction."""
    row_count, metric_exprs = F.sum("row_count"), []
    for kind in MODEL_KINDS:
        metric_exprs.append(
            (F.sum(f"{kind}_absolute") / row_count).alias(f"{kind}_mae")
        )
        metric_exprs.append(
            sqrt(F.sum(f"{kind}_squared") / row_count).alias(f"{kind}_rmse")
        )
    return sums.groupBy("date").agg(row_count.alias("row_count"), *metric_exprs)


def _error_metrics() -> list[Column]:
    return [
        metric(residual).alias(f"{kind}_{name}")
        for kind, residual in zip(MODEL_KINDS, RESIDUAL_COLUMNS)
        for name, metric in (("mae", mae), ("rmse", rmse))
    ]


def _unpivot_by_model(df: DataFrame, *fields: str) -> DataFrame:
    """Unpivot to one row per input row and ``model``, copying each ``<model>_<field>`` column to ``<field>``."""
    model_structs = (
        struct(
            lit(kind).alias("model"),
            *(col(f"{kind}_{field}").alias(field) for field in fields),
        )
        for kind in MODEL_KINDS
    )
    return df.select("*", inline(array(*model_structs)))

"""Experiments that evaluate the linear model against naive baselines."""

import itertools
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    lead,
    lit,
    trunc,
)

from barwright.functions.metrics import MIN_LABEL_RANGE, regression_metrics, rmse
from barwright.functions.values import percent_change
from barwright.models.evaluation import METRIC_FIELDS, SIZE_FIELDS, evaluate_predictions
from barwright.models.linear import LinearModel, fit_linear
from barwright.models.moments import Moments, grouped_moments, table_moments
from barwright.models.store import Metrics
from barwright.operators.bars import filter_keyed_bars
from barwright.operators.features import build_feature_series
from barwright.operators.joins import lookup_join
from barwright.operators.series import as_series
from barwright.operators.signals import HORIZONS
from barwright.operators.splits import (
    TICKER_ORDER,
    MODEL_COLUMNS,
    Holdout,
    filter_complete_rows,
    split_holdout,
    training_rows,
)
from barwright.schema import FEATURES, LABEL
from barwright.sources.scratch import cached, create_summary_df

LAGS = 10
MIN_ROWS = 100
TIE_TOLERANCE = 1e-9

STUDY_FIELDS = f"{SIZE_FIELDS}, {METRIC_FIELDS}, baseline_rmse double"


def return_study(holdout: Holdout) -> DataFrame:
    """Evaluate predicting the next percent return on rows with a positive close, against a zero-return baseline."""
    df = holdout.rows.where(col("close") > 0).withColumn(
        "next_return", percent_change(LABEL, "close")
    )
    split_sizes = df.agg(count_if(~col("is_test")), count_if("is_test")).first()
    report = _evaluate_against_baseline(
        Holdout(df, *split_sizes), FEATURES, "next_return", lit(0.0)
    )
    return create_summary_df(df.sparkSession, [report], STUDY_FIELDS)


def horizon_study(bars: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Evaluate predicting the close at each horizon (in rows), with the current close as the baseline."""
    series = build_feature_series(bars, after=max(horizons))
    labels = {
        f"close_in_{horizon}": lead("close", horizon).over(series.window)
        for horizon in horizons
    }
    scorable_df = filter_complete_rows(series.with_columns(labels).table(), FEATURES)
    reports = []
    with cached(scorable_df.select(*TICKER_ORDER, *FEATURES, *labels)) as df:
        for horizon, label in zip(horizons, labels):
            holdout = split_holdout(filter_complete_rows(df, [label]))
            reports.append(
                {"horizon": horizon}
                | _evaluate_against_baseline(holdout, FEATURES, label, col("close"))
            )
    return create_summary_df(bars.sparkSession, reports, f"horizon int, {STUDY_FIELDS}")


def lag_study(bars: DataFrame, num_lags: int = LAGS) -> DataFrame:
    """Evaluate predicting the next close from the last ``num_lags`` closes, with the current close as the baseline."""
    series = as_series(filter_keyed_bars(bars), before=num_lags - 1, after=1)
    lagged_closes = {
        f"close_{lag}_ago": F.lag("close", lag).over(series.window)
        for lag in range(1, num_lags)
    }
    df = series.with_columns(
        {**lagged_closes, LABEL: lead("close").over(series.window)}
    ).table()
    features = ("close", *lagged_closes)
    with training_rows(df, (*features, LABEL)) as holdout:
        report = _evaluate_against_baseline(holdout, features, LABEL, col("close"))
    return create_summary_df(bars.sparkSession, [report], STUDY_FIELDS)


def fit_per_ticker(df: DataFrame) -> DataFrame:
    """Fit one linear model per ticker and return its ``train_size``, ``intercept`` and ``coefficients``."""

    @arrow_udf("train_size bigint, intercept double, coefficients array<double>")
    def solve(aggregates: pa.Array) -> pa.Array:
        fits = [
            (moments.count, *moments.regress())
            for moments in map(Moments.of, aggregates.to_pylist())
        ]
        return pa.StructArray.from_arrays(
            list(zip(*fits)), ["train_size", "intercept", "coefficients"]
        )

    moments_df = grouped_moments(df, ["name"], MODEL_COLUMNS)
    return moments_df.select("name", solve("moments").alias("fit")).select(
        "name", "fit.*"
    )


def evaluate_per_ticker(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Evaluate each ticker's fitted model on that ticker's rows."""
    return _evaluate_groups(
        lookup_join(df, models_df, ["name"], spread_by="bar_id"), "name"
    )


def walk_forward(bars: DataFrame, min_train_rows: int = MIN_ROWS) -> DataFrame:
    """Evaluate each calendar quarter with a model trained on all rows whose label was known before it began.

    The first pass computes moments per quarter, and each quarter's model is fitted from their cumulative sum.
    The second pass evaluates all quarters together.
    """
    series = build_feature_series(bars)
    quarter_columns = {
        "quarter_start": trunc("date", "quarter"),
        "label_quarter": trunc(lead("date").over(series.window), "quarter"),
    }
    df = filter_complete_rows(series.with_columns(quarter_columns).table())
    # Safe to collect: at most one row per pair of quarters, regardless of the number of bars.
    aggregates = grouped_moments(df, list(quarter_columns), MODEL_COLUMNS).collect()
    fits = []
    for quarter in sorted({row.quarter_start for row in aggregates}):
        prior_moments = (
            Moments.of(row.moments) for row in aggregates if row.label_quarter < quarter
        )
        train_moments = sum(prior_moments, Moments.empty(len(MODEL_COLUMNS)))
        if train_moments.count >= max(min_train_rows, 1):
            fits.append((quarter, train_moments.count, *train_moments.regress()))
    schema = "quarter_start date, train_size bigint, intercept double, coefficients array<double>"
    # Safe to broadcast: one row per calendar quarter, regardless of the input size.
    models_df = broadcast(create_summary_df(bars.sparkSession, fits, schema))
    return _evaluate_groups(df.join(models_df, "quarter_start"), "quarter_start")


def forward_selection(holdout: Holdout) -> DataFrame:
    """Run greedy forward selection, adding the feature that most reduces training RMSE at each step.

    All 36 candidates are fitted from moments computed in one pass. A second pass evaluates the eight selected models.
    """
    moments = table_moments(holdout.train, MODEL_COLUMNS)
    selected: list[int] = []
    train_rmse, predictions = {}, {}
    while moments.count and len(selected) < len(FEATURES):
        candidates = [index for index in range(len(FEATURES)) if index not in selected]
        errors = {
            index: moments.select([*selected, index, -1]).regression_rmse()
            for index in candidates
        }
        best = next(
            index
            for index in candidates
            if errors[index] <= min(errors.values()) * (1 + TIE_TOLERANCE)
        )
        selected.append(best)
        model = LinearModel.from_moments(
            [FEATURES[index] for index in selected], moments.select([*selected, -1])
        )
        # Keep RMSE non-increasing: a redundant feature can raise it only through floating-point error.
        train_rmse[FEATURES[best]] = min([errors[best], *train_rmse.values()])
        predictions[f"up_to_{FEATURES[best]}"] = model.prediction()
    test_rmse = (
        metrics["rmse"]
        for metrics in evaluate_predictions(holdout.test, predictions).values()
    )
    steps = zip(itertools.count(1), train_rmse, train_rmse.values(), test_rmse)
    schema = "step_no int, feature string, train_rmse double, test_rmse double"
    return create_summary_df(holdout.rows.sparkSession, steps, schema)


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str] = MODEL_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation of each column pair (null if either is constant). Expects complete rows."""
    with cached(
        df.select(*(col(column).cast("double") for column in columns))
    ) as numeric_df:
        varies = numeric_df.agg(
            *(F.max(column) - F.min(column) >= MIN_LABEL_RANGE for column in columns)
        ).first()
        moments = table_moments(numeric_df, columns)
    pairs = (
        (
            columns[a],
            columns[b],
            moments.count,
            moments.correlation(a, b) if varies[a] and varies[b] else None,
        )
        for a, b in itertools.combinations(range(len(columns)), 2)
    )
    schema = "column_a string, column_b string, row_count bigint, correlation double"
    return create_summary_df(df.sparkSession, pairs, schema)


def _evaluate_against_baseline(
    holdout: Holdout, features: Sequence[str], label: str, baseline: Column
) -> Metrics:
    model = fit_linear(holdout.train, features, label)
    if model is None:
        return holdout.sizes
    metrics = evaluate_predictions(
        holdout.test, {"fitted": model.prediction(), "baseline": baseline}, label
    )
    return (
        holdout.sizes
        | metrics["fitted"]
        | {"baseline_rmse": metrics["baseline"]["rmse"]}
    )


def _evaluate_groups(df: DataFrame, group_key: str) -> DataFrame:
    """Compute metrics per group. Rows must include their model's ``train_size``, ``intercept`` and ``coefficients``."""
    terms = (
        col(feature) * col("coefficients")[index]
        for index, feature in enumerate(FEATURES)
    )
    return (
        df.withColumn("prediction", sum(terms, col("intercept")))
        .groupBy(group_key, "train_size")
        .agg(
            count("*").alias("test_size"),
            *regression_metrics(LABEL, "prediction"),
            rmse(col(LABEL) - col("close")).alias("baseline_rmse"),
        )
    )

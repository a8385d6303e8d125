"""Tests comparing the linear and logistic models with NumPy reference fits on data prepared by DuckDB."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rand, randn

from barwright.functions.metrics import regression_metrics
from barwright.models.linear import fit_linear
from barwright.operators.splits import split_holdout
from barwright.plans import training
from barwright.plans.datasets_sql import ORDERED_SPLIT
from barwright.plans.inputs_sql import CURRENT_MODEL, FEATURE_TABLE, MERGED_FEATURES
from barwright.schema import FEATURES, LABEL
from barwright.sources.scratch import create_summary_df
from tests.support import assert_same_rows, run_sql_to_pandas

FEATURE_COLUMNS = list(FEATURES)
TOLERANCE = 1e-7


@pytest.fixture
def features(data_dir):
    return run_sql_to_pandas(
        f"FROM ({FEATURE_TABLE}) ORDER BY name, date, bar_id", data_dir
    )


def split(df, columns=(*FEATURE_COLUMNS, LABEL), train_fraction=0.8):
    complete_df = df.dropna(subset=list(columns))
    train_size = int(len(complete_df) * train_fraction)
    return complete_df[:train_size], complete_df[train_size:]


def build_design_matrix(df, columns):
    return np.column_stack([np.ones(len(df)), df[columns].to_numpy(float)])


def fit_least_squares(df, columns=FEATURE_COLUMNS, label=LABEL):
    matrix = build_design_matrix(df, columns)
    norms = np.linalg.norm(matrix, axis=0).clip(min=1)
    return np.linalg.lstsq(matrix / norms, df[label])[0] / norms


def compute_regression_metrics(label, prediction):
    error = label - prediction
    return (
        np.sqrt((error**2).mean()),
        error.abs().mean(),
        1 - (error**2).mean() / label.var(ddof=0),
    )


def fit_and_evaluate(
    train, test, columns=FEATURE_COLUMNS, label=LABEL, baseline="close"
):
    prediction = build_design_matrix(test, columns) @ fit_least_squares(
        train, columns, label
    )
    return (
        len(train),
        len(test),
        *compute_regression_metrics(test[label], prediction),
        compute_regression_metrics(test[label], test[baseline])[0],
    )


def test_pooled_model_matches_reference(spark, data_dir, features):
    assert_same_rows(
        training.train_linear(spark, data_dir).collect(),
        [fit_and_evaluate(*split(features))[:5]],
        TOLERANCE,
    )


def test_coefficients_match_reference(spark, data_dir, features):
    intercept, *weights = fit_least_squares(split(features)[0])
    magnitudes = np.abs(weights)
    ranks = (-magnitudes).argsort().argsort() + 1
    expected = zip(
        FEATURE_COLUMNS,
        weights,
        magnitudes,
        magnitudes / magnitudes.sum(),
        ranks.tolist(),
        [intercept] * 8,
    )
    assert_same_rows(
        training.linear_coefficients(spark, data_dir).collect(), expected, TOLERANCE
    )


def test_return_model_matches_reference(spark, data_dir, features):
    df = features.assign(change=(features[LABEL] / features.close - 1) * 100, zero=0.0)
    train, test = (subset[subset.close > 0] for subset in split(df))
    expected = fit_and_evaluate(train, test, label="change", baseline="zero")
    assert_same_rows(
        training.train_return_model(spark, data_dir).collect(), [expected], TOLERANCE
    )


def test_multi_horizon_models_match_reference(spark, data_dir, features):
    closes = features.groupby("name").close
    expected = [
        (
            horizon,
            *fit_and_evaluate(
                *split(features.assign(next_close=closes.shift(-horizon)))
            ),
        )
        for horizon in (1, 5, 20)
    ]
    assert_same_rows(
        training.train_multi_horizon(spark, data_dir).collect(), expected, TOLERANCE
    )


def test_lag_model_matches_reference(spark, data_dir, features):
    lags = {
        f"lag_{lag}": features.groupby("name").close.shift(lag) for lag in range(10)
    }
    expected = fit_and_evaluate(
        *split(features.assign(**lags), [*lags, LABEL]), list(lags)
    )
    assert_same_rows(
        training.train_lag_model(spark, data_dir).collect(), [expected], TOLERANCE
    )


def test_per_ticker_models_match_reference(spark, data_dir, features, output):
    ticker_dfs = dict(
        list(features.dropna(subset=[*FEATURE_COLUMNS, LABEL]).groupby("name"))
    )
    expected = []
    if "FLAT" in ticker_dfs:
        expected.append(
            ("FLAT", *map(len, split(ticker_dfs.pop("FLAT"))), 0.0, 0.0, 1.0, 0.0)
        )
    expected += [
        (ticker, *fit_and_evaluate(*split(df)))
        for ticker, df in ticker_dfs.items()
        if len(df) >= 100
    ]
    assert_same_rows(
        training.train_linear_per_ticker(spark, data_dir, output).collect(),
        expected,
        TOLERANCE,
    )
    saved_model = (
        spark.read.parquet(f"{output}/ticker_models").where("name = 'TOQZU'").first()
    )
    assert [saved_model.intercept, *saved_model.coefficients] == pytest.approx(
        fit_least_squares(split(ticker_dfs["TOQZU"])[0])
    )


def test_walk_forward_backtest_matches_reference(spark, data_dir, features):
    dates = pd.to_datetime(features.date)
    df = features.assign(
        quarter=dates.dt.to_period("Q").dt.start_time, known=dates.shift(-1)
    )
    df = df.dropna(subset=[*FEATURE_COLUMNS, LABEL])
    folds = (
        (start, df[df.known < start], test) for start, test in df.groupby("quarter")
    )
    expected = [
        (start.date(), *fit_and_evaluate(train, test))
        for start, train, test in folds
        if len(train) >= 100
    ]
    assert_same_rows(
        training.walk_forward_backtest(spark, data_dir).collect(), expected, TOLERANCE
    )


def test_forward_feature_selection_matches_reference(spark, data_dir, features):
    train, test = split(features)
    selected, expected = [], []
    for step in range(1, 9):
        errors = {
            column: fit_and_evaluate(train, train, [*selected, column])[2]
            for column in FEATURE_COLUMNS
            if column not in selected
        }
        selected.append(min(errors, key=errors.get))
        expected.append(
            (
                step,
                selected[-1],
                errors[selected[-1]],
                fit_and_evaluate(train, test, selected)[2],
            )
        )
    assert_same_rows(
        training.forward_feature_selection(spark, data_dir).collect(),
        expected,
        TOLERANCE,
    )


def test_direction_classifier_converges_to_maximum_likelihood(spark, data_dir):
    df = run_sql_to_pandas(ORDERED_SPLIT, data_dir)
    matrix = build_design_matrix(
        (df[FEATURE_COLUMNS] - df[FEATURE_COLUMNS].mean()) / df[FEATURE_COLUMNS].std(),
        FEATURE_COLUMNS,
    )
    is_up = (df[LABEL] > df.close).to_numpy()
    is_test = df.is_test.to_numpy()
    weights = np.zeros(9)
    for _ in range(30):
        probability = 1 / (1 + np.exp(-matrix @ weights))
        hessian = (
            matrix[~is_test].T * (probability * (1 - probability))[~is_test]
        ) @ matrix[~is_test]
        weights += np.linalg.solve(
            hessian, matrix[~is_test].T @ (is_up - probability)[~is_test]
        )
    loss = -np.log(np.where(is_up, probability, 1 - probability))

    report = training.train_direction_classifier(spark, data_dir).first()
    assert (report.train_size, report.test_size) == ((~is_test).sum(), is_test.sum())
    assert report.train_log_loss == pytest.approx(loss[~is_test].mean(), rel=1e-9)
    assert report.test_log_loss == pytest.approx(loss[is_test].mean(), rel=1e-4)
    assert report.accuracy == pytest.approx(
        ((probability > 0.5) == is_up)[is_test].mean(), abs=0.002
    )
    assert report.baseline_accuracy == pytest.approx(
        (is_up[is_test] == (is_up[~is_test].mean() > 0.5)).mean()
    )


def test_retraining_evaluates_both_models_on_same_test_set(spark, data_dir):
    train, test = split(
        run_sql_to_pandas(
            f"FROM ({MERGED_FEATURES}) ORDER BY name, date, source_id", data_dir
        )
    )
    saved_model = run_sql_to_pandas(CURRENT_MODEL, data_dir).iloc[0]
    current_metrics = compute_regression_metrics(
        test[LABEL],
        build_design_matrix(test, list(saved_model.features))
        @ [saved_model.intercept, *saved_model.coefficients],
    )
    retrained_metrics = fit_and_evaluate(train, test)[2:5]
    improved = bool(retrained_metrics[2] > current_metrics[2])
    expected = [
        ("retrained", len(test), *retrained_metrics, improved),
        ("current", len(test), *current_metrics, not improved),
    ]
    assert_same_rows(
        training.retrain_after_updates(spark, data_dir).collect(), expected, TOLERANCE
    )


def test_linear_fit_matches_mllib(spark):
    df = spark.range(500).select(
        rand(1).alias("a"), (rand(2) * 1e6).alias("b"), randn(3).alias("noise")
    )
    df = df.withColumn("y", expr("2 + 0.9 * a + 1e-6 * b + noise / 10"))
    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(df)
    mllib_model = LinearRegression(labelCol="y").fit(assembled_df)
    model = fit_linear(df, ["a", "b"], "y")
    assert [model.intercept, *model.coefficients] == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients]
    )


def test_linear_fit_handles_duplicate_constant_and_offset_features(spark):
    df = spark.range(200).selectExpr(
        "id + 1e9D AS a", "id + 1e9D AS copy", "0.1D AS constant", "3D * id AS y"
    )
    scored_df = fit_linear(df, ["a", "copy", "constant"], "y").predict(df)
    assert scored_df.agg(F.max(F.abs(col("y") - col("prediction")))).first()[0] < 1e-5


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(10, 11), (12, 12), (14, 13), (16, 18)], (1.5**0.5, 1.0, 0.7)),
        ([(0.1, 0.1)] * 3, (0.0, 0.0, 1.0)),
        ([(5, 4)] * 3, (1.0, 1.0, 0.0)),
        ([(5, 4)], (1.0, 1.0, None)),
        ([], (None, None, None)),
    ],
)
def test_regression_metrics_edge_cases(spark, pairs, expected):
    df = create_summary_df(spark, pairs, "label double, prediction double")
    assert_same_rows(
        df.agg(*regression_metrics("label", "prediction")).collect(), [expected]
    )


@pytest.mark.parametrize(
    ("test_share", "train_size"), [(0, 90), (0.2, 72), (0.3, 62), (1, 0)]
)
def test_train_size_is_rounded_down_in_floating_point(spark, test_share, train_size):
    holdout = split_holdout(spark.range(90), ["id"], test_share)
    assert sorted(row.id for row in holdout.train.collect()) == list(range(train_size))
    assert holdout.sizes == {
        "train_size": train_size,
        "test_size": holdout.test.count(),
    }

"""Evaluation, comparison and feature importance reports for fitted models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from barwright.functions.metrics import regression_metrics
from barwright.models.boosting import BoostedFit
from barwright.models.forest import ForestModel
from barwright.models.linear import LinearModel
from barwright.models.store import METRIC_NAMES, Metrics, Model
from barwright.operators.splits import Holdout
from barwright.schema import FEATURES, LABEL
from barwright.sources.scratch import create_summary_df

SIZE_FIELDS = "train_size bigint, test_size bigint"
METRIC_FIELDS = "rmse double, mae double, r2 double"


def evaluate_predictions(
    df: DataFrame, predictions: Mapping[str, Column | None], label_col: str = LABEL
) -> dict[str, Metrics]:
    """Compute regression metrics for several predictions in one pass. A ``None`` prediction gets null metrics."""
    prediction_cols = {
        name: prediction
        for name, prediction in predictions.items()
        if prediction is not None
    }
    metrics = {name: dict.fromkeys(METRIC_NAMES) for name in predictions}
    if prediction_cols:
        agg_exprs = (
            struct(*regression_metrics(label_col, name)).alias(name)
            for name in prediction_cols
        )
        metrics |= (
            df.withColumns(prediction_cols)
            .agg(*agg_exprs)
            .first()
            .asDict(recursive=True)
        )
    return metrics


def evaluate_model(model: Model, df: DataFrame) -> Metrics:
    """Compute a model's regression metrics on ``df``."""
    return (
        model.predict(df).agg(*regression_metrics(LABEL, "prediction")).first().asDict()
    )


def evaluate_train_and_test(model: Model | None, holdout: Holdout) -> Metrics:
    """Compute a model's test metrics and its ``train_r2`` in one pass."""
    metrics_by_split = {
        False: dict.fromkeys(METRIC_NAMES),
        True: dict.fromkeys(METRIC_NAMES),
    }
    if model:
        agg_expr = struct(*regression_metrics(LABEL, "prediction"))
        metric_rows = (
            model.predict(holdout.rows).groupBy("is_test").agg(agg_expr).collect()
        )
        metrics_by_split |= {
            is_test: metrics.asDict() for is_test, metrics in metric_rows
        }
    return metrics_by_split[True] | {"train_r2": metrics_by_split[False]["r2"]}


def rank_model_pair(
    metrics: Mapping[str, Metrics], champion: str, challenger: str
) -> list[Metrics]:
    """Return one report row per model. The challenger is marked ``is_best`` only if its ``r2`` is strictly higher."""
    champion_r2 = metrics[champion]["r2"]
    challenger_r2 = metrics[challenger]["r2"]
    r2_delta = (
        None
        if champion_r2 is None or challenger_r2 is None
        else challenger_r2 - champion_r2
    )
    best_model = challenger if r2_delta is not None and r2_delta > 0 else champion
    margin = None if r2_delta is None else 100 * abs(r2_delta)
    return [
        {
            "model": name,
            **metrics[name],
            "is_best": name == best_model,
            "r2_margin": margin,
        }
        for name in (champion, challenger)
    ]


def coefficient_table(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return each coefficient and its importance (normalised absolute value), which depends on feature scale."""
    rows = []
    if model:
        magnitudes = [abs(coefficient) for coefficient in model.coefficients]
        importances = [
            magnitude / sum(magnitudes) if any(magnitudes) else None
            for magnitude in magnitudes
        ]
        rows = zip(
            model.features,
            model.coefficients,
            magnitudes,
            importances,
            _rank_descending(magnitudes),
            [model.intercept] * len(magnitudes),
        )
    return create_summary_df(
        spark,
        rows,
        "feature string, coefficient double, abs_coefficient double, importance double, "
        "importance_rank int, intercept double",
    )


def forest_importance_table(
    spark: SparkSession, model: ForestModel | None
) -> DataFrame:
    """Return each feature's importance, as a fraction of the forest's reduction in squared error."""
    features, importances = (
        (model.features, model.importances)
        if model
        else (FEATURES, [0.0] * len(FEATURES))
    )
    rows = zip(features, importances, _rank_descending(importances))
    return create_summary_df(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def boosted_importance_table(spark: SparkSession, fit: BoostedFit | None) -> DataFrame:
    """Return each feature's total gain and split count in the boosted model."""
    rows = []
    if fit:
        gains, splits = fit.total_gain, fit.split_count
        rows = zip(
            fit.model.features,
            gains,
            splits,
            _rank_descending(gains),
            _rank_descending(splits),
            [fit.best_round] * len(gains),
        )
    return create_summary_df(
        spark,
        rows,
        "feature string, total_gain double, split_count bigint, gain_rank int, split_rank int, best_round int",
    )


def learning_curve(spark: SparkSession, fit: BoostedFit | None) -> DataFrame:
    """Return the training and validation RMSE after each boosting round, flagging the best round."""
    rmse_pairs = zip(fit.train_rmse, fit.valid_rmse) if fit else []
    rows = (
        (round_no, *pair, round_no == fit.best_round)
        for round_no, pair in enumerate(rmse_pairs, 1)
    )
    return create_summary_df(
        spark,
        rows,
        "round_no int, train_rmse double, valid_rmse double, is_best boolean",
    )


def _rank_descending(values: Sequence[float]) -> list[int]:
    """Rank values in descending order starting at 1, breaking ties by input order."""
    sorted_indices = sorted(range(len(values)), key=lambda index: -values[index])
    return [sorted_indices.index(index) + 1 for index in range(len(values))]

"""Tests for publishing, loading and re-evaluating models."""

import json
from pathlib import Path

import numpy as np
import pytest
from barwright.models.linear import LinearModel
from barwright.models.store import ModelFolder, NoModelError, load_models
from barwright.plans.datasets_sql import ORDERED_SPLIT, SPLIT_SUMMARY
from barwright.plans.predictions import evaluate_saved_models, score_bars, score_raw_csv
from barwright.plans.training import retrain_after_updates, train_linear
from barwright.schema import FEATURES
from tests.support import (
    Stopped,
    make_bar,
    run_sql_to_pandas,
    stopping_at,
    write_tables,
)

PERSISTENCE_MODEL = LinearModel(FEATURES, 0.0, (0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0))


def test_publish_replaces_previous_version_atomically(spark, output):
    folder = ModelFolder(spark, output)
    new_model = LinearModel(("rsi_14", "close"), 1.0, (2.0, 3.0))
    folder.publish({"linear": PERSISTENCE_MODEL}, {})
    with pytest.raises(Stopped), stopping_at(output):
        folder.publish({"linear": new_model}, {})
    assert load_models(spark, output).linear == PERSISTENCE_MODEL
    folder.publish({"linear": new_model}, {})
    assert load_models(spark, output).linear == new_model


def test_missing_feature_list_falls_back_to_defaults(spark, output):
    folder = ModelFolder(spark, output)
    folder.publish({"linear": PERSISTENCE_MODEL}, {})
    next(Path(output).rglob("feature_columns.txt")).unlink()
    assert folder.load("linear") == PERSISTENCE_MODEL


@pytest.mark.parametrize("query", [score_bars, score_raw_csv])
def test_scoring_errors_identify_missing_input(spark, tmp_path, query):
    with pytest.raises(FileNotFoundError, match="the saved models"):
        query(spark, str(tmp_path))
    with pytest.raises(NoModelError, match="No saved model is usable"):
        query(
            spark,
            write_tables(
                tmp_path / "unusable",
                saved_models=[(1, "close\nopen", 0.0, [1.0], None)],
            ),
        )
    with pytest.raises(FileNotFoundError, match="price_bars|bar_lines"):
        query(
            spark,
            write_tables(
                tmp_path / "usable", saved_models=[(1, "close", 0.0, [1.0], None)]
            ),
        )


def test_retrained_model_is_not_published_without_improvement(spark, tmp_path, output):
    bars = [make_bar(i, "A", i, 50.0 + i * i % 7) for i in range(41)]
    bars += [make_bar(100 + i, "B", i, 10.0 + i) for i in range(11)]
    data_dir = write_tables(
        tmp_path,
        price_bars=bars,
        bar_updates=[],
        saved_models=[(1, "close", 1.0, [1.0], None)],
    )
    reports = retrain_after_updates(spark, data_dir, output).collect()
    assert [(report.model, report.r2) for report in reports if report.is_best] == [
        ("current", 1.0)
    ]
    assert load_models(spark, f"{output}/models").linear == LinearModel(
        ("close",), 1.0, (1.0,)
    )


def test_holdout_fraction_is_configurable(spark, sample_dir, output):
    row_count = len(run_sql_to_pandas(ORDERED_SPLIT, sample_dir))
    report = train_linear(spark, sample_dir, test_share=0.5, output=output).first()
    assert (report.train_size, report.test_size) == (
        row_count // 2,
        row_count - row_count // 2,
    )
    assert load_models(spark, f"{output}/models").linear.features == FEATURES

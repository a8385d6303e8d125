"""Test that every query handles empty input tables."""

import pytest

from barwright.cli import COMMAND_GROUPS, discover_commands
from barwright.models.store import NoModelError
from barwright.plans.training import reload_and_predict
from tests.support import TABLE_FIELDS, run_selected_queries, write_tables

# Reports that return a fixed number of rows regardless of the input.
EXPECTED_ROW_COUNTS = {
    "dataset_profile": 1,
    "null_counts": 10,
    "split_summary": 1,
    "feature_correlations": 36,
    "train_linear": 1,
    "train_forest": 1,
    "train_boosted": 1,
    "train_and_publish_models": 2,
    "retrain_after_updates": 2,
    "forest_importance": 8,
    "train_return_model": 1,
    "train_direction_classifier": 1,
    "train_multi_horizon": 3,
    "train_lag_model": 1,
    "evaluate_saved_models": 2,
    "compare_models": 2,
}
QUERIES = [
    query
    for module in COMMAND_GROUPS["query"].modules
    for query in discover_commands(module)
    if query not in (reload_and_predict,)
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    models = [(1, "close", 0.0, [1.0], [[(None, None, None, None, 1.0)]])]
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(TABLE_FIELDS, []) | {"saved_models": models}
    )


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


def test_reload_and_predict_raises_without_model(spark, empty_dir):
    with pytest.raises(NoModelError):
        reload_and_predict(spark, empty_dir)

"""Tests for tree scoring against a reference traversal, and for holdout accuracy of forest and boosted models."""

import json
import random
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, floor, rand, spark_partition_id
from barwright.models.forest import ForestSettings, _share_cores, fit_forest
from barwright.models.store import ModelFolder
from barwright.models.trees import Node, TreeEnsemble
from barwright.operators.sizing import ROWS_PER_TASK
from barwright.plans import training
from barwright.plans.datasets_sql import ORDERED_SPLIT
from barwright.plans.inputs_sql import FEATURE_TABLE
from barwright.schema import FEATURES, LABEL
from barwright.sources.scratch import create_summary_df
from tests.awkward_tables import random_tree
from tests.support import run_sql_to_pandas

SMALL_FOREST = ForestSettings(trees=8, depth=6)


def find_leaf_index(tree, feature_values):
    index = 0
    while (node := tree[index]).leaf_value is None:
        index = (
            node.left_node
            if feature_values[node.feature_index] <= node.threshold
            else node.right_node
        )
    return index


def predict_with_tree(tree, rows):
    return np.array(
        [
            tree[find_leaf_index(tree, feature_values)].leaf_value
            for feature_values in rows
        ]
    )


def rmse(error):
    return np.sqrt(np.mean(np.square(error)))


def test_ensemble_predictions_match_reference_traversal(spark):
    rng = random.Random(3)
    trees = [
        [Node(*node) for node in random_tree(rng, 3, size)]
        for size in [1, 2, 31, 32, 33, 150] + [5] * 70
    ]
    thresholds = [
        node.threshold for tree in trees for node in tree if node.leaf_value is None
    ]
    boundary_values = [
        *thresholds,
        *np.nextafter(thresholds, np.inf).tolist(),
        -1e300,
        0.0,
        1e300,
    ]
    rows = [(i, *rng.choices(boundary_values, k=4)) for i in range(1500)]
    model = TreeEnsemble(("a", "b", "c", "unused"), trees)
    scored_df = model.predict(
        create_summary_df(
            spark, rows, "id int, a double, b double, c double, unused double"
        )
    )
    expected = sum(predict_with_tree(tree, [row[1:] for row in rows]) for tree in trees)
    assert [row.prediction for row in sorted(scored_df.collect())] == pytest.approx(
        expected, rel=1e-12
    )


@pytest.fixture(scope="module")
def curved(spark):
    """Return train and test sets with a nonlinear label, unit-variance noise and one irrelevant feature."""
    df = spark.range(0, 6000, numPartitions=3).select(
        "id",
        (rand(1) * 6).alias("a"),
        floor(rand(2) * 4).alias("b"),
        rand(3).alias("idle"),
    )
    df = df.withColumn(LABEL, expr("100 + 10 * sin(a) + if(b = 2, 8, 0) + randn(4)"))
    return df.where("id < 4500"), df.where("id >= 4500")


def test_reloaded_forest_reproduces_reported_metrics(spark, sample_dir):
    report = training.train_forest(spark, sample_dir, SMALL_FOREST).first()
    scored_df = (
        training.reload_and_predict(spark, sample_dir, SMALL_FOREST)
        .toPandas()
        .set_index("bar_id")
    )
    assert set(scored_df.index) == set(
        run_sql_to_pandas(FEATURE_TABLE, sample_dir)
        .dropna(subset=list(FEATURES))
        .bar_id
    )

    split_df = run_sql_to_pandas(ORDERED_SPLIT, sample_dir)
    train = split_df[~split_df.is_test]
    test = scored_df.loc[split_df[split_df.is_test].bar_id]
    assert (report.train_size, report.test_size, report.tree_count) == (
        len(train),
        len(test),
        8,
    )
    assert report.rmse == pytest.approx(rmse(test[LABEL] - test.forest_prediction))
    assert min(report.r2, report.train_r2) > 0.95
    assert scored_df.forest_prediction.between(
        train[LABEL].min(), train[LABEL].max()
    ).all()
    linear_report = training.train_linear(spark, sample_dir).first()
    assert rmse(test[LABEL] - test.linear_prediction) == pytest.approx(
        linear_report.rmse
    )


def test_uneven_subforests_average_all_trees_before_and_after_saving(
    spark, curved, output
):
    forest = fit_forest(curved[0], ForestSettings(trees=21, depth=3), ["a", "b"])
    assert [subforest.getNumTrees for subforest in forest.groves] == [10, 10, 1]
    tree_predictions = [
        tree.predict(Vectors.dense(1.5, 2))
        for subforest in forest.groves
        for tree in subforest.trees
    ]
    assert len(set(tree_predictions)) == forest.tree_count == 21

    folder = ModelFolder(spark, output)
    input_df = create_summary_df(spark, [(1.5, 2)], "a double, b long")
    folder.publish({"forest": forest}, {})
    for model in (forest, folder.load("forest")):
        assert model.predict(input_df).first() == (
            1.5,
            2,
            pytest.approx(np.mean(tree_predictions), rel=1e-12),
        )


def test_forest_settings_reject_zero_trees():
    with pytest.raises(ValueError, match="at least 1"):
        ForestSettings(trees=0)


def test_price_features_dominate_forest_importance(spark, sample_dir):
    ranked_df = (
        training.forest_importance(spark, sample_dir, SMALL_FOREST)
        .toPandas()
        .set_index("feature")
    )
    assert ranked_df.importance.sum() == pytest.approx(1)
    assert ranked_df.importance[["volume", "rsi_14"]].sum() < 0.05
    assert (
        ranked_df.importance_rank.tolist()
        == ranked_df.importance.rank(method="first", ascending=False).tolist()
    )


def test_forest_training_data_is_range_partitioned_by_label(curved):
    partition_stats = []
    original_fit = RandomForestRegressor.fit

    def record_stats_and_fit(estimator, train_df):
        stats_df = train_df.groupBy(spark_partition_id()).agg(
            F.min(LABEL), F.max(LABEL), count("*")
        )
        partition_stats.extend(row[1:] for row in sorted(stats_df.collect()))
        return original_fit(estimator, train_df)

    with mock.patch("barwright.models.forest._share_cores", return_value=(3, 1)):
        with mock.patch.object(RandomForestRegressor, "fit", record_stats_and_fit):
            fit_forest(curved[0], ForestSettings(trees=1, depth=1), ["a"])
    assert [size for _, _, size in partition_stats] == [1500] * 3
    bounds = [bound for low, high, _ in partition_stats for bound in (low, high)]
    assert bounds == sorted(bounds)


def test_subforests_train_sequentially_when_input_saturates_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert _share_cores(spark, ROWS_PER_TASK * cores) == (cores, 1)
    tasks, concurrent_fits = _share_cores(spark, ROWS_PER_TASK * (3 * cores + 1))
    assert (tasks % cores, concurrent_fits) == (0, 1)

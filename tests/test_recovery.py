"""Tests that results are unchanged when an executor's shuffle files and cached blocks are lost mid-job."""

import pytest
from barwright.operators.splits import training_rows
from barwright.plans.datasets_sql import ORDERED_SPLIT
from barwright.plans.inputs import read_features
from tests.support import assert_matches_sql

pytestmark = pytest.mark.usefixtures("as_if_large")


def simulate_executor_loss(spark):
    """Unregister the single local executor's shuffle outputs and remove its cached RDD blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_split_is_deterministic_after_executor_loss(spark, awkward_dir):
    with training_rows(read_features(spark, awkward_dir)) as holdout:
        simulate_executor_loss(spark)
        split_df = holdout.rows.select("bar_id", "is_test", "sma_50")
        assert_matches_sql(
            split_df,
            f"SELECT bar_id, is_test, sma_50 FROM ({ORDERED_SPLIT})",
            awkward_dir,
        )

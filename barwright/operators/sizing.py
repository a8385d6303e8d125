"""DataFrame size estimates and bounded samples for partition planning.

These estimates only affect how work is distributed, never the results.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 2_000_000

# Partition boundaries are literals in the query plan, so more partitions use more driver memory.
MAX_PARTITIONS_KEY = "spark.barwright.maxParts"
DEFAULT_MAX_PARTITIONS = 30_000


class PlanningSample(NamedTuple):
    """A sample of a DataFrame and the target number of equal-sized partitions for that DataFrame."""

    rows: DataFrame
    parts: int


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's inputs from plan statistics, without triggering a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for the DataFrame is within the auto-broadcast join threshold."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def get_max_partitions(spark: SparkSession) -> int:
    """Return the configured maximum partition count. Once it is reached, partitions grow in size instead."""
    return int(spark.conf.get(MAX_PARTITIONS_KEY, str(DEFAULT_MAX_PARTITIONS)))


def compute_task_count(
    spark: SparkSession, num_rows: int, min_rows_per_task: int = 1
) -> int:
    """Return a task count that limits rows per task and uses every core when there are enough rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / min_rows_per_task)
    )
    return min(
        get_max_partitions(spark),
        max(1, parallelism, math.ceil(num_rows / ROWS_PER_TASK)),
    )


def draw_planning_sample(
    df: DataFrame, rows_per_part: int, parts_per_task: int = 1
) -> PlanningSample:
    """Sample about ``rows_per_part`` rows per target partition, for at most ``get_max_partitions`` partitions."""
    num_rows = df.count()
    num_partitions = min(
        get_max_partitions(df.sparkSession),
        parts_per_task * compute_task_count(df.sparkSession, num_rows),
    )
    return PlanningSample(
        df.sample(min(1.0, num_partitions * rows_per_part / max(num_rows, 1)), seed=0),
        num_partitions,
    )

"""Random forest regression for the next close, trained with MLlib.

MLlib parallelises training over rows only, and every task sends statistics for every active node of every tree.
Because trees are independent, they are trained in separate subforests. Otherwise idle cores can then train other
subforests, and a large table is cached with the bootstrap weights of one subforest rather than of all trees.
Rows are range-partitioned by label, so each task's rows reach few nodes and its statistics stay sparse.
Each partition is also sorted by label, so consecutive rows follow similar paths through each tree.
"""

import math
import random
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barwright.operators.ordering import RangeIndex
from barwright.operators.sizing import compute_task_count
from barwright.schema import FEATURES, LABEL
from barwright.sources.scratch import cached

TREES_PER_SUBFOREST = 10

# With fewer rows than this, a task spends longer sending its statistics than computing them.
MIN_ROWS_PER_TASK = 500_000

# MLlib's per-task memory budget for node statistics, divided among concurrently trained subforests.
STATISTICS_MB = 256

_FEATURES_COL = "_forest_features"
_TASK_COL = "_forest_task"


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``least_split_rows`` is the minimum number of rows needed to split a node."""

    trees: int = 100
    depth: int = 10
    least_split_rows: int = 10
    seed: int = 42
    bins: int = 255

    def __post_init__(self) -> None:
        if min(self.trees, self.depth, self.least_split_rows) < 1:
            raise ValueError("trees, depth and least_split_rows must be at least 1")


@dataclass(frozen=True)
class ForestModel:
    """A fitted pipeline that assembles the feature vector and applies each subforest."""

    features: tuple[str, ...]
    pipeline: PipelineModel

    @property
    def groves(self) -> list[RandomForestRegressionModel]:
        """The independently fitted subforests."""
        return self.pipeline.stages[1:]

    @property
    def tree_count(self) -> int:
        """The total number of trees across all subforests."""
        return sum(subforest.getNumTrees for subforest in self.groves)

    @property
    def importances(self) -> list[float]:
        """Each feature's fraction of the reduction in squared error, averaged over trees with at least one split."""
        totals = sum(
            tree.featureImportances.toArray()
            for subforest in self.groves
            for tree in subforest.trees
        )
        return (totals / (totals.sum() or 1)).tolist()

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the mean prediction of all trees as ``output_col``. Rows must have all features."""
        weighted_sum = sum(
            col(subforest.getPredictionCol()) * subforest.getNumTrees
            for subforest in self.groves
        )
        return self.pipeline.transform(df).select(
            *df.columns, (weighted_sum / self.tree_count).alias(output_col)
        )


def fit_forest(
    df: DataFrame,
    settings: ForestSettings = ForestSettings(),
    features: Sequence[str] = FEATURES,
) -> ForestModel | None:
    """Fit bootstrapped trees that consider all features at every split. Return ``None`` if ``df`` is empty."""
    row_count = df.count()
    if not row_count:
        return None
    num_tasks, concurrent_fits = _share_cores(df.sparkSession, row_count)
    concurrent_fits = min(
        concurrent_fits, math.ceil(settings.trees / TREES_PER_SUBFOREST)
    )
    regressors = _build_subforest_regressors(
        settings, math.ceil(STATISTICS_MB / concurrent_fits)
    )
    # Bootstrap weights depend on row order, so a recomputed partition must contain the same rows in the same order.
    sorted_df = _range_partition_by_label(df, row_count, num_tasks)
    assembler = VectorAssembler(inputCols=list(features), outputCol=_FEATURES_COL)
    # Cache on disk to leave memory for MLlib's own copy, which is read at every tree level and is slow from disk.
    with cached(
        assembler.transform(sorted_df).select(_FEATURES_COL, LABEL),
        StorageLevel.DISK_ONLY,
    ) as train_df:
        train_df.count()
        with ThreadPoolExecutor(concurrent_fits) as pool:
            subforests = list(
                pool.map(lambda regressor: regressor.fit(train_df), regressors)
            )
    return ForestModel(tuple(features), PipelineModel([assembler, *subforests]))


def _share_cores(spark: SparkSession, row_count: int) -> tuple[int, int]:
    """Return the number of tasks per subforest and the number of subforests to fit concurrently.

    Each fit caches its own copy of the data, so fits run one at a time once a single fit can use all cores.
    The task count is then rounded down to a multiple of the core count to avoid a partial wave of tasks.
    """
    num_tasks = compute_task_count(spark, row_count, MIN_ROWS_PER_TASK)
    num_cores = spark.sparkContext.defaultParallelism
    if num_tasks < num_cores:
        return num_tasks, math.ceil(2 * num_cores / num_tasks)
    return num_tasks // num_cores * num_cores, 1


def _range_partition_by_label(
    df: DataFrame, row_count: int, num_partitions: int
) -> DataFrame:
    """Range-partition by label into equal-sized, sorted partitions, with exact boundaries whatever the input layout."""
    if num_partitions == 1:
        return df.repartition(1).sortWithinPartitions(*df.columns)
    boundaries = [
        row_count * partition_id // num_partitions + 1
        for partition_id in range(1, num_partitions)
    ]
    sort_cols = [LABEL, *df.drop(LABEL).columns]
    partitioned_df = (
        RangeIndex(df, sort_cols)
        .with_part(boundaries, _TASK_COL)
        .repartitionById(num_partitions, _TASK_COL)
        .drop(_TASK_COL)
    )
    return partitioned_df.sortWithinPartitions(*sort_cols)


def _build_subforest_regressors(
    settings: ForestSettings, max_memory_mb: int
) -> list[RandomForestRegressor]:
    rng = random.Random(settings.seed)
    return [
        RandomForestRegressor(
            featuresCol=_FEATURES_COL,
            labelCol=LABEL,
            predictionCol=f"_trees_from_{tree_offset}",
            numTrees=min(TREES_PER_SUBFOREST, settings.trees - tree_offset),
            maxDepth=settings.depth,
            # MLlib's minimum applies to each child, so requiring half per child enforces the parent's minimum.
            minInstancesPerNode=math.ceil(settings.least_split_rows / 2),
            featureSubsetStrategy="all",
            maxBins=settings.bins,
            maxMemoryInMB=max_memory_mb,
            seed=rng.getrandbits(31),
        )
        for tree_offset in range(0, settings.trees, TREES_PER_SUBFOREST)
    ]

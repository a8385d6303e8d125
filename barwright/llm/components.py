"""Connected components over an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from barwright.sources.scratch import StagingSlot, materialize

EDGES_PER_TASK = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list ``(a, b)`` to its ``root``, the smallest node ID in its component.

    In each iteration, every task contracts its local components into stars rooted at their smallest nodes, and
    every node is then repointed to its parent's smallest neighbour. The iteration count is logarithmic in the
    component size. A task emits one parent per node and edges are partitioned by child, so high-degree roots
    do not cause skew. Each iteration is materialized in the shared staging directory.
    """
    with StagingSlot() as forest:
        forest.put(
            edges_df.select(
                greatest("a", "b").alias("node"), least("a", "b").alias("parent")
            )
        )
        parallelism = edges_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, math.ceil(forest.table.count() / EDGES_PER_TASK)
        )
        pending_df = forest.table
        while True:
            forest.put(
                pending_df.repartition(num_partitions, "node").mapInArrow(
                    _contract_local_components, "node long, parent long"
                )
            )
            endpoints_df = forest.table.select(
                explode(array("node", "parent")).alias("node"), "parent"
            )
            roots_df = endpoints_df.groupBy("node").agg(
                F.min("parent").alias("root"), F.max("parent").alias("rival")
            )
            if not roots_df.where(col("root") != col("rival")).count():
                return materialize(roots_df.drop("rival"))
            grandparents_df = roots_df.select(col("node").alias("parent"), "root")
            joined_df = salted_lookup(
                forest.table, grandparents_df, "parent", spread_by="node"
            )
            pending_df = joined_df.select("node", col("root").alias("parent"))


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Join to a lookup table with one row per key, salting by ``spread_by`` to handle skewed keys.

    Lookup rows are replicated only for the salts that occur with their key, so a rare key costs one row.
    """
    num_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("salt", pmod(xxhash64(spread_by), lit(num_salts)))
    salted_lookup_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "salt"]).drop("salt")


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    ]
    if not edges:
        return
    nodes, (left, right) = np.unique(np.hstack(edges), return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_child = nodes[roots] != nodes
    yield pa.record_batch({"node": nodes[is_child], "parent": nodes[roots[is_child]]})

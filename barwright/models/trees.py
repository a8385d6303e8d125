"""Vectorised scoring of additive regression tree ensembles.

As nested SQL conditions, even forty trees exceed Spark's codegen limits, so scoring runs in an Arrow UDF.
It uses the bit-vector method of Lucchese et al. (SIGIR 2015): each feature value maps to a bitmask of
reachable leaves, and ANDing the masks of all features identifies the row's leaf.
"""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, sqrt

LEAVES_PER_MASK = 32
MASKS_PER_BLOCK = 64

# Rows per chunk, sized so that their masks stay in the CPU cache while all features are applied.
ROWS_IN_CACHE = 512


class Node(NamedTuple):
    """A tree node. Leaves set only ``leaf_value``; split nodes route a row left if its feature is <= ``threshold``."""

    feature_index: int | None = None
    threshold: float | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None


def leaf_masks(
    first_bin: np.ndarray, last_bin: np.ndarray, bin_count: int
) -> np.ndarray:
    """Convert inclusive bin ranges (leaves x features) to bitmasks of reachable leaves (features x bins)."""
    leaf, feature = np.nonzero(first_bin <= last_bin)
    deltas = np.zeros((first_bin.shape[1], bin_count + 1), dtype=np.int64)
    np.add.at(deltas, (feature, first_bin[leaf, feature]), 1 << leaf)
    np.subtract.at(deltas, (feature, last_bin[leaf, feature] + 1), 1 << leaf)
    return deltas[:, :-1].cumsum(axis=1).astype(np.uint32)


def find_leaves(masks: np.ndarray, bins: Sequence[np.ndarray]) -> np.ndarray:
    """Look up leaf indices (trees x rows) in ``masks`` (features x bins x trees).

    Rows with no matching leaf get the index ``LEAVES_PER_MASK``.
    """
    leaves = np.empty((masks.shape[-1], len(bins[0])), dtype=np.uint8)
    for start in range(0, leaves.shape[1], ROWS_IN_CACHE):
        chunk = slice(start, start + ROWS_IN_CACHE)
        reachable = reduce(
            operator.iand,
            (table.take(column[chunk], axis=0) for table, column in zip(masks, bins)),
        )
        leaves[:, chunk] = np.bitwise_count(reachable - np.uint32(1)).T
    return leaves


class _Leaf(NamedTuple):
    """A leaf value and its feature bounds. Matches rows where ``above < features <= up_to``."""

    above: np.ndarray
    up_to: np.ndarray
    value: float


def _iter_leaves(tree: Sequence[Node], num_features: int) -> Iterator[_Leaf]:
    stack = [(tree[0], np.full(num_features, -np.inf), np.full(num_features, np.inf))]
    while stack:
        node, lower, upper = stack.pop()
        if node.leaf_value is not None:
            yield _Leaf(lower, upper, node.leaf_value)
            continue
        is_split_feature = np.arange(num_features) == node.feature_index
        stack.append(
            (
                tree[node.left_node],
                lower,
                np.where(is_split_feature, upper.clip(max=node.threshold), upper),
            )
        )
        stack.append(
            (
                tree[node.right_node],
                np.where(is_split_feature, lower.clip(min=node.threshold), lower),
                upper,
            )
        )


class _LeafLookupBlock:
    """Lookup tables for a block of leaf groups. A large tree spans multiple groups."""

    def __init__(self, groups: Sequence[Sequence[_Leaf]]):
        bounds = np.array(
            [
                bound
                for group in groups
                for leaf in group
                for bound in (leaf.above, leaf.up_to)
            ]
        )
        self.edges = [np.unique(column[np.isfinite(column)]) for column in bounds.T]
        self.values = np.zeros((len(groups), LEAVES_PER_MASK + 1))
        masks = []
        for index, group in enumerate(groups):
            lower, upper, self.values[index, : len(group)] = map(np.array, zip(*group))
            first_bin = np.transpose(self._bins(lower.T, "right"))
            last_bin = np.transpose(self._bins(upper.T))
            masks.append(leaf_masks(first_bin, last_bin, max(map(len, self.edges)) + 1))
        self.masks = np.stack(masks, axis=-1)

    def total(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        return sum(self.terms(columns))

    def terms(self, columns: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        leaves = find_leaves(self.masks, self._bins(columns))
        return (values.take(leaf) for values, leaf in zip(self.values, leaves))

    def _bins(
        self, columns: Sequence[np.ndarray], side: str = "left"
    ) -> list[np.ndarray]:
        return [
            edges.searchsorted(column, side)
            for edges, column in zip(self.edges, columns)
        ]


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble that predicts the sum of its trees' leaf values. Each tree is a list of nodes, root first."""

    features: tuple[str, ...]
    trees: Sequence[Sequence[Node]]

    def prediction(self) -> Column:
        """Return the prediction expression. Rows must have all features."""
        blocks, _ = self._lookup()

        @arrow_udf("double")
        def sum_of_trees(*columns: pa.Array) -> pa.Array:
            values = [column.to_numpy(zero_copy_only=False) for column in columns]
            return pa.array(sum(block.total(values) for block in blocks))

        return sum_of_trees(*(col(feature).cast("double") for feature in self.features))

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column. Rows must have all features."""
        return df.withColumn(output_col, self.prediction())

    def rmse_curves(
        self, df: DataFrame, label_col: str, split_col: str
    ) -> dict[bool, list[float]]:
        """Compute the RMSE after each added tree in a single pass, grouped by the boolean ``split_col``."""
        blocks, group_counts = self._lookup()

        def iter_staged_sse(
            residuals: np.ndarray, *feature_values: np.ndarray
        ) -> Iterator[float]:
            terms = chain.from_iterable(block.terms(feature_values) for block in blocks)
            for count in group_counts:
                residuals = reduce(operator.sub, islice(terms, count), residuals)
                yield np.square(residuals).sum()

        def aggregate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                splits, *columns = (
                    column.to_numpy(zero_copy_only=False) for column in batch.columns
                )
                for split in np.unique(splits):
                    in_split = splits == split
                    staged_sse = list(
                        iter_staged_sse(*(column[in_split] for column in columns))
                    )
                    yield pa.record_batch(
                        {
                            "side": [split],
                            "size": [in_split.sum()],
                            "squares": [staged_sse],
                        }
                    )

        numeric_df = df.select(
            split_col,
            *(col(name).cast("double") for name in (label_col, *self.features))
        )
        rmse_exprs = (
            sqrt(F.sum(col("squares")[index]) / F.sum("size"))
            for index in range(len(self.trees))
        )
        batch_totals = numeric_df.mapInArrow(
            aggregate_batches, "side boolean, size bigint, squares array<double>"
        )
        return dict(batch_totals.groupBy("side").agg(array(*rmse_exprs)).collect())

    def _lookup(self) -> tuple[list[_LeafLookupBlock], list[int]]:
        """Build the lookup blocks in tree order and return them with the number of leaf groups per tree."""
        groups = [
            list(batched(_iter_leaves(tree, len(self.features)), LEAVES_PER_MASK))
            for tree in self.trees
        ]
        blocks = [
            _LeafLookupBlock(block)
            for block in batched(chain.from_iterable(groups), MASKS_PER_BLOCK)
        ]
        return blocks, [len(tree_groups) for tree_groups in groups]

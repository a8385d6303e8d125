"""Approximate nearest neighbour search by inner product, using a permutation index.

A vector is represented by a ranked list of its nearest pivots, and is added with that rank to each pivot's posting
list. A query scans the posting lists of its own nearest pivots to get its Spearman footrule distance to every vector.
Candidates within a radius are then reranked by exact score. The candidate count is not capped: the radius is
calibrated against brute-force search to reach a target recall.

Rows are partitioned into zones by nearest pivot, and a query probes only the zones of its nearest pivots; the probe
count is also calibrated. Each zone is split into shards with their own inverted files, so that skew from a hot pivot
or duplicate vectors cannot overload a task. A task processes a tile: one shard and one block of the zone's queries.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from barwright.llm.columns import complex_literal
from barwright.llm.texts import Ragged, sizes_to_offsets
from barwright.sources.scratch import materialize

_MATCHES_SCHEMA = "query_id long, vec_id long, score double, footrule long, probes long"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building a permutation index.

    ``pivots`` vectors are sampled from the table, and each row is indexed under its ``depth`` nearest pivots.
    Each task holds about ``rows_per_task`` indexed rows and the same number of queries.
    """

    pivots: int = 1_024
    depth: int = 96
    rows_per_task: int = 8_192


class Pivots(NamedTuple):
    """Unit-length pivot vectors, and the number of pivots used to represent a vector."""

    directions: np.ndarray
    depth: int

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's ``depth`` nearest pivots, nearest first."""
        dim = min(vectors.shape[1], self.directions.shape[1])
        batches = np.array_split(vectors[:, :dim], len(vectors) // 1024 + 1)
        rankings = (
            np.argsort(-batch @ self.directions[:, :dim].T)[:, : self.depth].astype(
                np.int32
            )
            for batch in batches
        )
        return np.concatenate(list(rankings))

    def permutation(self) -> Column:
        """Return a column expression that applies ``nearest`` to ``embedding``."""

        @arrow_udf("array<int>")
        def nearest_pivots(embedding: pa.Array) -> pa.Array:
            nearest = self.nearest(_to_matrix(embedding))
            return Ragged(
                nearest.ravel(), np.arange(len(nearest) + 1) * nearest.shape[1]
            ).to_arrow()

        return nearest_pivots("embedding")


class PermutationIndex(NamedTuple):
    """Valid rows and their ``permutation``, materialized in shared storage, with row counts per nearest pivot."""

    rows: DataFrame
    pivots: Pivots
    sizes: np.ndarray
    rows_per_task: int

    def zones(self) -> np.ndarray:
        """Return the zone id of each pivot. Pivots with too few rows to fill a shard share a zone."""
        return np.unique(
            sizes_to_offsets(self.sizes)[:-1] // self.rows_per_task, return_inverse=True
        )[1]


class SearchLimits(NamedTuple):
    """The number of nearest pivots whose zones a query probes, and the footrule radius of the rows it reranks."""

    probes: int
    radius: float


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> PermutationIndex:
    """Index a table of ``vec_id`` and ``embedding``; other columns are ignored.

    Rows with a null id, and vectors that are null, all zero or have a null or non-finite component, are dropped
    from both the index and the queries. Shorter vectors are treated as zero-padded.
    """
    vectors = _filter_valid_embeddings(embeddings)
    pivot_sample = (
        vectors.select("embedding")
        .distinct()
        .orderBy(xxhash64("embedding"))
        .limit(settings.pivots)
    )
    directions = _to_matrix(pivot_sample.toArrow()["embedding"])
    directions /= np.abs(directions).max(axis=1, keepdims=True, initial=0)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    pivots = Pivots(directions, min(settings.depth, len(directions)))
    rows = materialize(vectors.withColumn("permutation", pivots.permutation()))
    sizes = _bincount(rows, col("permutation")[0], len(directions))
    return PermutationIndex(rows, pivots, sizes, settings.rows_per_task)


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    calibration_queries: int = 200,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``score``.

    Queries have the same schema as the index input. A row with the query's own id is never returned, ties go to the
    smaller ``vec_id``, and a query gets all rows if there are fewer than ``k``. Rows are deduplicated by id, keeping
    the best score. The search limits are calibrated for ``recall`` on up to ``calibration_queries`` of the queries.
    """
    sample = (
        _filter_valid_embeddings(queries)
        .orderBy(xxhash64("vec_id", "embedding"))
        .limit(calibration_queries)
    )
    return _search_top_k(index, queries, k, calibrate(index, sample, k, recall)).drop(
        "footrule", "probes"
    )


def calibrate(
    index: PermutationIndex, queries: DataFrame, k: int = 20, recall: float = 0.97
) -> SearchLimits:
    """Return search limits that achieve ``recall`` on these queries. Each limit gets half the allowed recall loss."""
    percentiles = (
        percentile(column, (1 + recall) / 2) for column in ("probes", "footrule")
    )
    probes, radius = (
        _search_top_k(index, queries, k, _exhaustive_limits(index))
        .agg(*percentiles)
        .first()
    )
    return SearchLimits(math.ceil(probes or 0), radius or 0)


def exact_search(index: PermutationIndex, queries: DataFrame, k: int = 20) -> DataFrame:
    """Run a brute-force version of ``search``, in which every row is a candidate."""
    return _search_top_k(index, queries, k, _exhaustive_limits(index)).drop(
        "footrule", "probes"
    )


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` results present in ``approximate``, or 1 if ``exact`` is empty."""
    n_missed = exact.join(approximate, ["query_id", "vec_id"], "left_anti").count()
    return 1 - n_missed / max(exact.count(), 1)


class _InvertedFiles:
    """A shard's posting lists: the rows indexed under each pivot, weighted by depth minus the pivot's rank."""

    def __init__(self, permutations: np.ndarray, n_pivots: int):
        self._size, self._depth = permutations.shape
        postings = np.argsort(permutations.ravel(), kind="stable")
        split_points = sizes_to_offsets(
            np.bincount(permutations.ravel(), minlength=n_pivots)
        )[1:-1]
        self._rows = np.split(postings // self._depth, split_points)
        self._leads = np.split(
            (self._depth - postings % self._depth).astype(np.float64), split_points
        )

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance to ``permutation``. A pivot missing from a list has rank ``depth``."""
        rows = np.concatenate([self._rows[pivot] for pivot in permutation])
        weights = [
            np.minimum(self._leads[pivot], self._depth - rank)
            for rank, pivot in enumerate(permutation)
        ]
        overlap = np.bincount(rows, np.concatenate(weights), self._size)
        return self._depth * (self._depth + 1) - 2 * overlap.astype(np.int64)


def _exhaustive_limits(index: PermutationIndex) -> SearchLimits:
    return SearchLimits(len(index.sizes), math.inf)


def _search_top_k(
    index: PermutationIndex, queries: DataFrame, k: int, limits: SearchLimits
) -> DataFrame:
    # Probing k + 1 non-empty pivots guarantees k rows other than the query's own.
    row_tiles, query_tiles = _group_into_tiles(
        index,
        _assign_query_zones(
            index, _filter_valid_embeddings(queries), max(limits.probes, k + 1)
        ),
    )
    matches = row_tiles.cogroup(query_tiles).applyInArrow(
        _make_tile_searcher(index.pivots, k, limits.radius), _MATCHES_SCHEMA
    )

    deduped = matches.repartition("query_id").groupBy("query_id", "vec_id")
    deduped = deduped.agg(
        F.max("score").alias("score"),
        F.min("footrule").alias("footrule"),
        F.min("probes").alias("probes"),
    )
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy(desc("score"), "vec_id"))
        .alias("rank")
    )
    return deduped.select(
        "query_id", rank, "vec_id", "score", "footrule", "probes"
    ).where(col("rank") <= k)


def _assign_query_zones(
    index: PermutationIndex, queries: DataFrame, probes: int
) -> DataFrame:
    """Explode each query into one row per distinct ``zone`` of its ``probes`` nearest non-empty pivots."""
    non_empty = index.sizes > 0
    probed_pivots = Pivots(index.pivots.directions[non_empty], probes).permutation()
    zones = array_distinct(
        transform(
            probed_pivots, lambda pivot: _array_lookup(index.zones()[non_empty], pivot)
        )
    )
    return materialize(queries.withColumn("zone", zones)).withColumn(
        "zone", explode("zone")
    )


def _group_into_tiles(
    index: PermutationIndex, zoned_queries: DataFrame
) -> list[GroupedData]:
    """Group the indexed rows and queries by tile, pairing each shard of a zone with each block of its queries."""
    zones = index.zones()
    zone = col("zone")
    tile_keys = ("zone", "shard", "block")
    n_shards = np.ceil(np.bincount(zones, index.sizes) / index.rows_per_task).astype(
        int
    )
    n_queries = _bincount(zoned_queries, zone, len(n_shards))
    cores_per_shard = zoned_queries.sparkSession.sparkContext.defaultParallelism // max(
        n_shards.sum(), 1
    )
    n_blocks = np.maximum(
        -(-n_queries // index.rows_per_task), np.minimum(n_queries, cores_per_shard)
    )

    rows = index.rows.withColumn(
        "zone", _array_lookup(zones, col("permutation")[0])
    ).where(_array_lookup(n_blocks, zone) > 0)
    rows = rows.withColumns(
        {
            "shard": _hash_bucket(_array_lookup(n_shards, zone)),
            "block": _explode_buckets(_array_lookup(n_blocks, zone)),
        }
    )
    queries = zoned_queries.withColumns(
        {
            "shard": _explode_buckets(_array_lookup(n_shards, zone)),
            "block": _hash_bucket(_array_lookup(n_blocks, zone)),
        }
    )
    # Tiles are small but compute-heavy, so Spark must not coalesce their partitions based on size.
    return [
        df.repartition(max(1, int(n_shards @ n_blocks)), *tile_keys).groupBy(*tile_keys)
        for df in (rows, queries)
    ]


def _make_tile_searcher(
    pivots: Pivots, k: int, radius: float
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        empty = np.zeros(0, np.int64)
        matches = [(empty, empty, np.zeros(0), empty, empty)]
        if len(shard) and len(block):
            ids = shard["vec_id"].to_numpy()
            vectors = _to_matrix(shard["embedding"])
            queries = _to_matrix(block["embedding"])
            permutations = (
                Ragged.of(shard["permutation"]).items.to_numpy().reshape(len(ids), -1)
            )
            inverted_files = _InvertedFiles(permutations, len(pivots.directions))
            dim = min(vectors.shape[1], queries.shape[1])
            # Enough candidates to guarantee k distinct ids other than the query's own, if the shard has that many.
            min_candidates = min(k + 1 + len(ids) - len(np.unique(ids)), len(ids))
            pivot_orders = pivots._replace(depth=len(pivots.directions)).nearest(
                queries
            )
            for query_id, query, pivot_order in zip(
                block["vec_id"].to_numpy(), queries, pivot_orders, strict=True
            ):
                footrule = inverted_files.footrule(pivot_order[: pivots.depth])
                effective_radius = max(
                    radius,
                    np.partition(footrule, min_candidates - 1)[min_candidates - 1],
                )
                candidates = np.flatnonzero(
                    (footrule <= effective_radius) & (ids != query_id)
                )
                scores = (vectors[candidates, :dim] * query[:dim]).sum(axis=1)
                top_k = _top_k_positions(scores, ids[candidates], k, min_candidates)
                rows = candidates[top_k]
                probes = np.argsort(pivot_order)[permutations[rows, 0]] + 1
                matches.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[rows],
                        scores[top_k],
                        footrule[rows],
                        probes,
                    )
                )
        columns = [np.concatenate(column) for column in zip(*matches, strict=True)]
        return pa.table(
            columns, names=["query_id", "vec_id", "score", "footrule", "probes"]
        )

    return search_tile


def _top_k_positions(
    scores: np.ndarray, ids: np.ndarray, k: int, top_n: int
) -> np.ndarray:
    """Return the positions of the top ``k`` distinct ids, which must be among the ``top_n`` best scores or tie them."""
    shortlist = np.flatnonzero(
        scores
        >= (np.partition(scores, -top_n)[-top_n] if len(scores) > top_n else -np.inf)
    )
    ranked = shortlist[np.lexsort((ids[shortlist], -scores[shortlist]))]
    return ranked[np.sort(np.unique(ids[ranked], return_index=True)[1])[:k]]


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: (F.abs(value) < math.inf).eqNullSafe(True)
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return embeddings.where(is_valid).select(col("vec_id").cast("long"), "embedding")


def _bincount(df: DataFrame, column: Column, n_bins: int) -> np.ndarray:
    """Count the rows for each value of ``column`` in ``range(n_bins)``."""
    counts = dict(df.groupBy(column).count().collect())
    return np.array([counts.get(value, 0) for value in range(n_bins)], np.int64)


def _array_lookup(values: np.ndarray, position: Column) -> Column:
    return complex_literal(values.tolist(), "array<int>")[position]


def _hash_bucket(n_buckets: Column) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), n_buckets).cast("int")


def _explode_buckets(n_buckets: Column) -> Column:
    return explode(sequence(lit(0), n_buckets - 1))


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    components = Ragged.of(embeddings)
    mask = np.arange(components.sizes().max(initial=0)) < components.sizes()[:, None]
    matrix = np.zeros(mask.shape)
    matrix[mask] = components.items.to_numpy()
    return matrix

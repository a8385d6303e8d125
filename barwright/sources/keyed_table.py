"""A merge-on-read Parquet table that supports upserts and deletes without a full rewrite.

Rows are hash-partitioned into buckets, one directory each. A commit appends one batch of changes and records the
modified buckets and a deletion vector of superseded row positions. Readers scan only the requested buckets and filter
out those positions. Deletion vectors use one bit per row, so Spark can broadcast them instead of shuffling by key.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    collect_set,
    expr,
    floor,
    get,
    getbit,
    lit,
    map_from_entries,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from barwright.functions.values import all_of
from barwright.operators.sizing import can_broadcast
from barwright.sources import files
from barwright.sources.scratch import materialize, staging_scope
from barwright.sources.versions import VersionLog

# Config key for the number of buckets in a new table. Defaults to one per core in the cluster.
NUM_BUCKETS_KEY = "spark.barwright.tableBuckets"

# Compaction runs at MAX_BATCHES batches. They are merged into a single batch, or into the base files once their
# size reaches COMPACTION_THRESHOLD times the base size of the modified buckets.
MAX_BATCHES = 16
COMPACTION_THRESHOLD = 0.25

# Above this many buckets, shuffle rows by bucket to avoid every task writing one file per bucket.
MAX_FILES_PER_TASK = 32

CODEC = "zstd"

# Deletion vectors are stored per block of a file, as a bitmap of this many 64-bit words.
WORDS_PER_BLOCK = 32

_BLOCK_KEY = ("_file", "_file_bucket", "_block")
_DELETION_VECTOR_SCHEMA = (
    "_file string, _file_bucket int, _block bigint, _words array<bigint>"
)
_BUCKET = "_bucket"
_VERSION = "_version"
_LIVE = "_live"


class KeyedTable:
    """A versioned table with one row per ``key``.

    ``bucket_by`` defaults to the first key column and must be functionally dependent on the key. Each bucket's files
    are sorted by ``sort_by``, so that filters on that column can skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        bucket_by: str | None = None,
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._bucket_by = bucket_by or self.key[0]
        self._sort_by = sort_by or self._bucket_by
        self._versions = VersionLog(spark, path)

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._versions.latest()

    def source_version(self) -> int:
        """Return the upstream table version that the last commit was derived from, or 0 if there is none."""
        return self._versions.record().get("source_version", 0)

    def bucket(self) -> Column:
        """Return a column expression for a row's bucket ID."""
        return self._bucket(self._record())

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of the rows in ``df``."""
        return df.agg(collect_set(self.bucket())).first()[0]

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read a snapshot of the given buckets (all by default). Later commits do not affect the result."""
        manifest = self._record()
        return self._read(
            manifest, set(range(manifest["buckets"]) if buckets is None else buckets)
        )

    def changed_since(self, version: int) -> DataFrame:
        """Return the rows upserted and the keys deleted by commits after ``version``."""
        if not version:
            return self.read()
        batch_dirs = [
            self._versions.record(v)["written"]
            for v in range(version + 1, self.version() + 1)
        ]
        return self._scan(self._record(), batch_dirs).drop(_VERSION, _LIVE)

    def commit(
        self, df: DataFrame, deleted: DataFrame | None = None, source_version: int = 0
    ) -> None:
        """Atomically delete the keys in ``deleted``, then upsert ``df``. The first commit creates the table."""
        version = self.version() + 1
        manifest = self._versions.record(version - 1)
        if manifest:
            if "outdated" not in manifest and _get_modified_buckets(manifest):
                manifest |= self._fold(manifest, version)
            batch = df.withColumn(_LIVE, lit(True))
            if deleted is not None:
                tombstones = deleted.select(
                    *{*self.key, self._bucket_by}, lit(False).alias(_LIVE)
                )
                batch = batch.unionByName(tombstones, allowMissingColumns=True)
            batch_dir, modified_buckets = self._write_batch(
                manifest, batch.withColumn(_VERSION, lit(version)), version
            )
            if modified_buckets:
                manifest |= {
                    "outdated": self._write_outdated(
                        manifest, batch_dir, set(modified_buckets), version
                    )
                }
            manifest |= {
                "written": batch_dir,
                "batches": manifest["batches"] | {batch_dir: modified_buckets},
            }
            if len(manifest["batches"]) >= MAX_BATCHES:
                manifest |= self._fold(manifest, version)
        else:
            num_buckets = int(
                self.spark.conf.get(
                    NUM_BUCKETS_KEY, str(self.spark.sparkContext.defaultParallelism)
                )
            )
            manifest = {
                "schema": df.schema.jsonValue(),
                "buckets": num_buckets,
                "base": [None] * num_buckets,
                "batches": {},
            }
            manifest["base"] = self._write_base(
                manifest, df, set(range(num_buckets)), version
            )
        self._versions.publish(version, manifest | {"source_version": source_version})

    def _record(self) -> dict:
        if manifest := self._versions.record():
            return manifest
        raise FileNotFoundError(f"No table has been committed at {self.path}")

    def _bucket(self, manifest: dict) -> Column:
        return pmod(xxhash64(self._bucket_by), lit(manifest["buckets"])).cast("int")

    def _read(self, manifest: dict, buckets: set[int]) -> DataFrame:
        return self._placed(manifest, buckets).select(
            StructType.fromJson(manifest["schema"]).names
        )

    def _placed(self, manifest: dict, buckets: set[int]) -> DataFrame:
        """Read the current rows of ``buckets`` with their deletion vector positions (block, ``_word``, ``_bit``)."""
        batch_dirs = [
            batch_dir
            for batch_dir, modified_buckets in manifest["batches"].items()
            if buckets.intersection(modified_buckets)
        ]
        row_index = col("_metadata.row_index")
        position_columns = {
            "_file": col("_metadata.file_name"),
            "_file_bucket": self._bucket(manifest),
            "_block": floor(row_index / (64 * WORDS_PER_BLOCK)),
            "_word": (shiftright(row_index, 6) % WORDS_PER_BLOCK).cast("int"),
            "_bit": (row_index % 64).cast("int"),
        }
        base_df = self._scan(
            manifest, _get_base_folders(manifest, buckets)
        ).withColumns(position_columns)
        if not batch_dirs:
            return base_df
        changes = (
            self._scan(manifest, batch_dirs)
            .withColumns(position_columns)
            .where(col("_file_bucket").isin(buckets))
        )
        if "outdated" not in manifest:
            # Fall back to merging the batches by key when the manifest has no deletion vectors.
            latest_df = self._newest(changes, len(batch_dirs)).where(_LIVE)
            return self._by_key(base_df, changes, "left_anti").unionByName(latest_df)
        joined_df = base_df.unionByName(changes.where(_LIVE)).join(
            self._outdated(manifest), list(_BLOCK_KEY), "left"
        )
        return joined_df.where(
            zeroifnull(getbit(get("_words", "_word"), "_bit")) == 0
        ).drop("_words")

    def _by_key(self, df: DataFrame, changes: DataFrame, how: str) -> DataFrame:
        keys = changes.select(
            *(col(column).alias(f"_key_{column}") for column in self.key)
        )
        return df.join(
            keys,
            all_of(
                col(column).eqNullSafe(col(f"_key_{column}")) for column in self.key
            ),
            how,
        )

    def _outdated(self, manifest: dict) -> DataFrame:
        return self.spark.read.schema(_DELETION_VECTOR_SCHEMA).parquet(
            f"{self.path}/{manifest['outdated']}"
        )

    def _write_outdated(
        self, manifest: dict, batch_dir: str, buckets: set[int], version: int
    ) -> str:
        """Write deletion vectors covering already superseded rows and current rows whose keys are in the batch."""
        output_dir = VersionLog.folder_name(version)
        changes = self._scan(manifest, [batch_dir])
        with staging_scope():
            matched_df = self._by_key(
                self._within_reach(self._placed(manifest, buckets), changes),
                changes,
                "left_semi",
            )
            bitmasks = matched_df.select(
                *_BLOCK_KEY, "_word", expr("shiftleft(1L, _bit)").alias("_bits")
            )
            if _get_modified_buckets(manifest):
                bitmasks = bitmasks.union(
                    self._outdated(manifest).select(*_BLOCK_KEY, posexplode("_words"))
                )
            words = bitmasks.groupBy(*_BLOCK_KEY, "_word").agg(
                bit_or("_bits").alias("_bits")
            )
            words_by_index = map_from_entries(
                collect_list(struct("_word", "_bits"))
            ).alias("_words")
            word_indices = sequence(lit(0), lit(WORDS_PER_BLOCK - 1))
            bitmap = transform(
                word_indices, lambda index: zeroifnull(try_element_at("_words", index))
            )
            deletion_vectors = (
                words.groupBy(*_BLOCK_KEY)
                .agg(words_by_index)
                .withColumn("_words", bitmap)
            )
            deletion_vectors.write.parquet(
                f"{self.path}/{output_dir}", compression="snappy"
            )
        return output_dir

    def _within_reach(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        """Prune rows that sort before every change with the same ``bucket_by`` value, if no shuffle is required."""
        if (
            self._sort_by == self._bucket_by
            or self._sort_by not in self.key
            or can_broadcast(changes)
        ):
            return df
        min_sort_value = F.min(self._sort_by).alias("_first")
        lower_bounds = materialize(
            changes.groupBy(col(self._bucket_by).alias("_changed")).agg(min_sort_value)
        )
        if not can_broadcast(lower_bounds):
            return df
        is_below_bound = (col(self._sort_by) < col("_first")).eqNullSafe(True)
        return df.join(
            lower_bounds,
            col(self._bucket_by).eqNullSafe(col("_changed")) & ~is_below_bound,
            "left_semi",
        )

    def _fold(self, manifest: dict, version: int) -> dict:
        batch_dirs = list(manifest["batches"])
        modified_buckets = _get_modified_buckets(manifest)
        if self._size(batch_dirs) < COMPACTION_THRESHOLD * self._size(
            _get_base_folders(manifest, modified_buckets)
        ):
            latest_df = self._newest(self._scan(manifest, batch_dirs), len(batch_dirs))
            compacted_dir, buckets = self._write_batch(manifest, latest_df, version)
            deletion_vector_dir = self._write_outdated(
                manifest | {"batches": {}}, compacted_dir, modified_buckets, version
            )
            return {
                "batches": {compacted_dir: buckets},
                "outdated": deletion_vector_dir,
            }
        return {
            "base": self._write_base(
                manifest,
                self._read(manifest, modified_buckets),
                modified_buckets,
                version,
            ),
            "batches": {},
        }

    def _newest(self, changes: DataFrame, num_batches: int) -> DataFrame:
        if num_batches == 1:
            return changes
        latest_row = max_by(struct("*"), struct(_VERSION, _LIVE)).alias("newest")
        return changes.groupBy(*self.key).agg(latest_row).select("newest.*")

    def _scan(self, manifest: dict, directories: list[str]) -> DataFrame:
        storage_schema = (
            StructType.fromJson(manifest["schema"])
            .add(_VERSION, "integer")
            .add(_LIVE, "boolean")
        )
        df = self.spark.read.schema(storage_schema).parquet(
            *(f"{self.path}/{directory}" for directory in directories)
        )
        return df if directories else df.limit(0)

    def _write_batch(
        self, manifest: dict, changes: DataFrame, version: int
    ) -> tuple[str, list[int]]:
        output_dir = VersionLog.folder_name(version)
        changes.write.parquet(f"{self.path}/{output_dir}", compression=CODEC)
        return (
            output_dir,
            self._scan(manifest, [output_dir])
            .agg(collect_set(self._bucket(manifest)))
            .first()[0],
        )

    def _write_base(
        self, manifest: dict, df: DataFrame, buckets: set[int], version: int
    ) -> list[str | None]:
        """Write ``df`` as the full contents of ``buckets``, and return every bucket's directory (``None`` if empty)."""
        output_dir = VersionLog.folder_name(version)
        bucketed_df = df.withColumn(_BUCKET, self._bucket(manifest))
        if len(buckets) > MAX_FILES_PER_TASK:
            bucketed_df = bucketed_df.hint("rebalance", _BUCKET)
        writer = bucketed_df.sortWithinPartitions(
            _BUCKET, self._sort_by
        ).write.partitionBy(_BUCKET)
        writer.parquet(f"{self.path}/{output_dir}", compression=CODEC)
        partition_names = files.list_matching_names(
            self.spark, f"{self.path}/{output_dir}/{_BUCKET}=*"
        )
        new_dirs = {
            int(name.partition("=")[2]): f"{output_dir}/{name}"
            for name in partition_names
        }
        return [
            new_dirs.get(bucket) if bucket in buckets else old_dir
            for bucket, old_dir in enumerate(manifest["base"])
        ]

    def _size(self, directories: list[str]) -> int:
        return sum(
            files.size_bytes(self.spark, f"{self.path}/{directory}")
            for directory in directories
        )


def _get_modified_buckets(manifest: dict) -> set[int]:
    return set().union(*manifest["batches"].values())


def _get_base_folders(manifest: dict, buckets: set[int]) -> list[str]:
    return [
        base_dir for bucket in sorted(buckets) if (base_dir := manifest["base"][bucket])
    ]

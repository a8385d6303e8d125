"""Size-bounded document shards, staged so that only small records need to be shuffled to them.

Shards are split by row position rather than by key, so a hot source, id or duplicate group cannot cause skew.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftright
from pyspark.sql.types import StructType

from barwright.llm.columns import pack_other_columns, sanitize_text
from barwright.llm.texts import ROW_BYTES, CHUNK_BYTES, iter_chunks
from barwright.sources.scratch import create_staging_folder


def stage_shards(
    documents: DataFrame,
    shard_bytes: int,
    preprocess: Callable[[pa.ChunkedArray], Mapping[str, ArrayLike]],
    schema: str,
) -> DataFrame:
    """Split documents into shards and write them to the shared staging folder, bucketed by shard.

    Each document becomes a row with ``shard``, ``slot`` (its index in the shard), ``carried`` (a struct of all
    columns except ``text``) and the columns in ``schema``, which ``preprocess`` computes from the shard's texts.
    Grouping the result by ``shard`` needs no shuffle, and shards are stable across task retries.
    """
    packed_df = documents.select(
        pack_other_columns(documents, "text").alias("carried"),
        sanitize_text().alias("text"),
    )
    output_schema = StructType(
        [
            packed_df.schema["carried"],
            *StructType.fromDDL(f"shard long, slot long, {schema}"),
        ]
    )

    def build_shard_table(shard_id: int, shard: pa.Table) -> pa.Table:
        index_columns = {
            "shard": np.full(len(shard), shard_id),
            "slot": np.arange(len(shard)),
        }
        return pa.table(
            {"carried": shard["carried"], **index_columns, **preprocess(shard["text"])}
        )

    def shard_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard in enumerate(
            _coalesce_batches(batches, shard_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            yield from build_shard_table(shard_id, shard).to_batches()
            release_memory()

    return _stage_bucketed(
        packed_df.mapInArrow(shard_partition, output_schema), "shard"
    )


def source_partition_id(shard_id: Column) -> Column:
    """Extract the input partition id from a shard id."""
    return shiftright(shard_id, 32)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Spark reuses workers, which would otherwise stay at peak memory usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for chunk in iter_chunks(batch["text"], min(CHUNK_BYTES, shard_bytes)):
            buffer.append(batch[chunk])
            buffered_bytes += buffer[-1].nbytes + ROW_BYTES * len(buffer[-1])
            if buffered_bytes >= shard_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _stage_bucketed(df: DataFrame, bucket_col: str) -> DataFrame:
    spark = df.sparkSession
    table_name = f"shards_{uuid.uuid4().hex}"
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(key)) for key in conf_keys)
    # Disable dictionary encoding: its bit-packed codes would hide the skewed value distribution from zstd.
    writer = df.write.bucketBy(num_buckets, bucket_col).option(
        "parquet.enable.dictionary", "false"
    )
    writer.saveAsTable(
        table_name,
        format="parquet",
        path=create_staging_folder(spark).path,
        compression="zstd",
    )
    try:
        return spark.table(table_name)
    finally:
        # The plan has already resolved the files and bucket spec. Dropping an external table affects neither.
        spark.sql(f"DROP TABLE {table_name}")

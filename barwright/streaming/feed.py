"""Streaming file source backed by a landing folder."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from barwright.sources import files
from barwright.sources.csv import add_file_name, write_lines
from barwright.sources.parquet import write_parquet

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Feed:
    """A landing folder with its micro-batch size and trigger settings.

    A job processes the available files and stops, unless ``poll_seconds`` is set to poll for new ones.
    Restarting with the same output folder resumes from the checkpoint.
    """

    folder: str
    files_per_batch: int | None = None
    poll_seconds: int | None = None

    def rows(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read incoming Parquet files as a streaming DataFrame."""
        return (
            self._reader(spark)
            .schema(schema)
            .parquet(self.folder, recursiveFileLookup=True)
        )

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read incoming text files as a streaming DataFrame with columns ``file_name, line_text``."""
        return add_file_name(
            self._reader(spark).text(self.folder, recursiveFileLookup=True)
        )

    def run(self, writer: DataStreamWriter, output: str) -> None:
        """Run a streaming query until it terminates, checkpointing under ``output``."""
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{output}/checkpoint")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def for_each_batch(
        self, stream: DataFrame, batch_fn: Callable[[DataFrame], None], output: str
    ) -> None:
        """Call ``batch_fn`` on each micro-batch. It must be idempotent, since a restart can replay a batch."""
        self.run(
            stream.writeStream.outputMode("update").foreachBatch(
                lambda batch_df, _: batch_fn(batch_df)
            ),
            output,
        )

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        files.require_path(spark, self.folder, "the folder to watch")
        reader = spark.readStream
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )


def replay_rows(
    df: DataFrame, order_col: str, folder: str, num_batches: int = REPLAY_BATCHES
) -> Feed:
    """Replay a DataFrame as a feed of about ``num_batches`` micro-batches, by the arrival ID in ``order_col``."""
    spark = df.sparkSession
    if not _feed_files_exist(spark, folder):
        boundaries = df.approxQuantile(
            order_col, [batch_id / num_batches for batch_id in range(num_batches)], 0.01
        )[1:]
        for batch_id, (start, end) in enumerate(
            pairwise([-(2**63), *map(int, boundaries), 2**63])
        ):
            write_parquet(
                df.where(col(order_col).between(start, end - 1)), f"{folder}/{batch_id}"
            )
        files.write_text(spark, f"{folder}/_SUCCESS", "")
    return _create_batched_feed(spark, folder, num_batches)


def replay_lines(
    lines_df: DataFrame, folder: str, num_batches: int = REPLAY_BATCHES
) -> Feed:
    """Replay a DataFrame of raw lines as a file feed of about ``num_batches`` micro-batches."""
    if not _feed_files_exist(lines_df.sparkSession, folder):
        write_lines(lines_df, folder)
    return _create_batched_feed(lines_df.sparkSession, folder, num_batches)


def _create_batched_feed(spark: SparkSession, folder: str, num_batches: int) -> Feed:
    input_files = spark.read.text(folder, recursiveFileLookup=True).inputFiles()
    return Feed(folder, max(1, math.ceil(len(input_files) / num_batches)))


def _feed_files_exist(spark: SparkSession, folder: str) -> bool:
    """Check for the ``_SUCCESS`` marker. Rewritten files get new names, so a resumed stream would reprocess them."""
    return files.exists(spark, f"{folder}/_SUCCESS")

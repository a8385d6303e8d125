"""Streaming jobs that maintain the bar, price and feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barwright.jobs.updates import PriceStore
from barwright.operators.bars import filter_keyed_bars
from barwright.operators.csv_lines import ACCEPTED, get_parse_results
from barwright.operators.features import add_features
from barwright.operators.revisions import revise_features
from barwright.schema import BAR_COLUMNS, BAR_KEY, STORED_BAR_SCHEMA, UPDATE_SCHEMA
from barwright.sources.keyed_table import KeyedTable
from barwright.sources.scratch import cached, staging_scope, create_summary_df
from barwright.streaming.feed import Feed


def ingest_files(spark: SparkSession, feed: Feed, output: str) -> DataFrame:
    """Append bars from incoming CSV files to ``bars/outcome=accepted`` with exactly-once semantics.

    Invalid lines are written to ``bars/outcome=rejected`` in the same commit, with file name and rejection reason.
    """
    parsed_df = get_parse_results(feed.lines(spark))
    table_path = f"{output}/bars"
    feed.run(
        parsed_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", table_path),
        output,
    )
    ingested_df = spark.read.schema(parsed_df.schema).parquet(table_path)
    return ingested_df.where(col("outcome") == ACCEPTED).select(
        *BAR_COLUMNS, "file_name"
    )


def maintain_prices(
    spark: SparkSession, bars: str, feed: Feed, output: str
) -> DataFrame:
    """Merge each micro-batch of updates into the price table. An older version never overwrites a newer one."""
    store = PriceStore(spark, output)
    store.start_from(bars)
    feed.for_each_batch(feed.rows(spark, UPDATE_SCHEMA), store.merge, output)
    return store.read()


def maintain_features(spark: SparkSession, feed: Feed, output: str) -> DataFrame:
    """Build the feature table incrementally, recomputing the rows affected by late-arriving bars."""
    feature_table = IncrementalFeatureTable(spark, output)
    feed.for_each_batch(feed.rows(spark, STORED_BAR_SCHEMA), feature_table.add, output)
    return feature_table.read()


class IncrementalFeatureTable:
    """A feature table that starts empty and supports out-of-order bars."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/features", (*BAR_KEY, "bar_id"), sort_by="date"
        )

    def add(self, bars: DataFrame) -> None:
        """Upsert bars and recompute the features of neighbouring rows. Re-adding a bar is idempotent."""
        with staging_scope(), cached(filter_keyed_bars(bars)) as incoming_df:
            if self.table.version():
                existing_df = self.table.read(self.table.buckets_of(incoming_df))
                self.table.commit(
                    *revise_features(existing_df, incoming_df, "bar_id", self.table.key)
                )
            else:
                self.table.commit(add_features(incoming_df))

    def read(self) -> DataFrame:
        """Read the latest version of the table, or return an empty DataFrame if nothing has been committed."""
        if self.table.version():
            return self.table.read()
        return add_features(create_summary_df(self.table.spark, [], STORED_BAR_SCHEMA))

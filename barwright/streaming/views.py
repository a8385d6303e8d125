"""Streaming jobs that maintain small materialized views: snapshots, alerts, statistics and monitors.

Each view records the source table version it was computed from. If a job stops between the source commit
and the view commit, the view catches up on the next micro-batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barwright.functions.values import utc_day
from barwright.jobs.updates import FeatureStore
from barwright.models.store import load_models
from barwright.operators.accuracy import (
    daily_errors,
    error_sums,
    compute_residuals,
    latest_snapshot,
)
from barwright.operators.joins import lookup_join
from barwright.operators.profiling import close_statistics, profile_feed
from barwright.operators.revisions import SOURCE_KEY, Revision, revise_crossovers
from barwright.operators.series import as_series
from barwright.operators.signals import detect_crossovers
from barwright.schema import STORED_BAR_SCHEMA, UPDATE_SCHEMA
from barwright.sources.keyed_table import KeyedTable
from barwright.sources.scratch import materialize, staging_scope, create_summary_df
from barwright.streaming.feed import Feed
from barwright.streaming.tables import IncrementalFeatureTable


class IncrementalView:
    """A materialized view that recomputes only the groups containing changed source rows.

    Groups are defined by the view's key, and each must fall within a single bucket of the source table.
    """

    def __init__(
        self,
        table: KeyedTable,
        source: KeyedTable,
        derive: Callable[[DataFrame], DataFrame],
    ):
        self.table = table
        self.source = source
        self.derive = derive

    def catch_up(self) -> None:
        """Refresh the view with the source changes committed since the last refresh."""
        processed_version = self.table.source_version()
        latest_version = self.source.version()
        if processed_version == latest_version:
            return
        with staging_scope():
            changes_df = self.source.changed_since(processed_version)
            if processed_version:
                revision = self._revise(
                    self.source.read(self.source.buckets_of(changes_df)), changes_df
                )
            else:
                revision = Revision(self.derive(self._with_key(changes_df)))
            self.table.commit(*revision, source_version=latest_version)

    def _with_key(self, rows: DataFrame) -> DataFrame:
        return rows

    def _revise(self, rows: DataFrame, changes_df: DataFrame) -> Revision:
        # Materialize the changed keys so Spark knows this side of the join is small before it shuffles the source rows.
        keys_df = materialize(
            self._with_key(changes_df).select(*self.table.key).distinct()
        )
        id_col = self.source.key[-1]
        affected_df = lookup_join(
            self._with_key(rows), keys_df, self.table.key, id_col, "left_semi"
        )
        return Revision(self.derive(affected_df), deleted=keys_df)


class _BucketView(IncrementalView):
    """A view whose key includes the source ``bucket``, so cross-ticker groups are stored as partial aggregates."""

    def _with_key(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", self.source.bucket())


class _AlertView(IncrementalView):
    """A view that recomputes a ticker's alerts from the changed date onward, since alerts depend on earlier rows."""

    def _revise(self, rows: DataFrame, changes_df: DataFrame) -> Revision:
        return revise_crossovers(
            self.table.read(self.table.buckets_of(changes_df)),
            rows,
            changes_df,
            "source_id",
        )


def maintain_snapshots(
    spark: SparkSession, bars: str, models: str, feed: Feed, output: str
) -> DataFrame:
    """Maintain a snapshot of each ticker's latest key indicators and predictions as updates arrive."""
    loaded_models = load_models(spark, models)
    store = FeatureStore(spark, output)
    view = IncrementalView(
        KeyedTable(spark, f"{output}/snapshots", ["name"]),
        store.table,
        lambda features_df: latest_snapshot(
            features_df, loaded_models, "source_id"
        ).drop("source_id"),
    )
    return _maintain_view(store, view, bars, feed, output)


def maintain_alerts(
    spark: SparkSession, bars: str, feed: Feed, output: str
) -> DataFrame:
    """Emit crossover alerts as updates arrive, and update or retract alerts invalidated by corrections."""
    store = FeatureStore(spark, output)
    view = _AlertView(
        KeyedTable(spark, f"{output}/alerts", SOURCE_KEY),
        store.table,
        lambda features_df: detect_crossovers(
            as_series(features_df, order=("date", "source_id"))
        ),
    )
    return _maintain_view(store, view, bars, feed, output)


def maintain_statistics(spark: SparkSession, feed: Feed, output: str) -> DataFrame:
    """Maintain running close price statistics, using one row of streaming state per ticker."""
    table = KeyedTable(spark, f"{output}/statistics", ["name"])
    feed.for_each_batch(
        close_statistics(feed.rows(spark, STORED_BAR_SCHEMA)), table.commit, output
    )
    return (
        table.read()
        if table.version()
        else close_statistics(create_summary_df(spark, [], STORED_BAR_SCHEMA))
    )


def monitor_feed(spark: SparkSession, feed: Feed, output: str) -> DataFrame:
    """Count the feed's distinct updates, tickers, late bars and invalid rows per UTC day.

    Duplicates can arrive arbitrarily late, so a watermark cannot safely expire the deduplication state. Update
    IDs are stored in a table instead, which unlike streaming state does not have to fit on the executors.
    """
    updates_table = KeyedTable(
        spark, f"{output}/updates", ["update_id"], bucket_by="sent_day"
    )
    view = IncrementalView(
        KeyedTable(spark, f"{output}/profile", ["sent_day"]),
        updates_table,
        profile_feed,
    )

    def add_sent_day(updates_df: DataFrame) -> DataFrame:
        return updates_df.withColumn("sent_day", utc_day("sent_at"))

    def process_batch(updates_df: DataFrame) -> None:
        updates_table.commit(add_sent_day(updates_df.distinct()))
        view.catch_up()

    feed.for_each_batch(feed.rows(spark, UPDATE_SCHEMA), process_batch, output)
    return (
        view.table.read()
        if updates_table.version()
        else profile_feed(add_sent_day(create_summary_df(spark, [], UPDATE_SCHEMA)))
    )


def monitor_errors(
    spark: SparkSession, models: str, feed: Feed, output: str
) -> DataFrame:
    """Keep the saved models' daily errors current as bars, and with them the next closes, arrive.

    Errors are summed per date and bucket of tickers first, so a late bar has only its own bucket scored again.
    """
    loaded_models = load_models(spark, models)
    feature_table = IncrementalFeatureTable(spark, output)
    sums_view = _BucketView(
        KeyedTable(spark, f"{output}/error_sums", ["date", "bucket"]),
        feature_table.table,
        lambda rows: error_sums(
            compute_residuals(rows, loaded_models), "date", "bucket"
        ),
    )
    daily_view = IncrementalView(
        KeyedTable(spark, f"{output}/daily_errors", ["date"]),
        sums_view.table,
        daily_errors,
    )

    def process_batch(bars: DataFrame) -> None:
        feature_table.add(bars)
        sums_view.catch_up()
        daily_view.catch_up()

    feed.for_each_batch(feed.rows(spark, STORED_BAR_SCHEMA), process_batch, output)
    if feature_table.table.version():
        return daily_view.table.read()
    return daily_errors(
        error_sums(compute_residuals(feature_table.read(), loaded_models), "date")
    )


def _maintain_view(
    store: FeatureStore, view: IncrementalView, bars: str, feed: Feed, output: str
) -> DataFrame:
    def process_batch(updates_df: DataFrame) -> None:
        store.merge(updates_df)
        view.catch_up()

    store.start_from(bars)
    view.catch_up()
    feed.for_each_batch(feed.rows(store.spark, UPDATE_SCHEMA), process_batch, output)
    return view.table.read()

"""Streaming jobs run as backfills by replaying a stored table in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from barwright.plans.inputs import bars_path, models_path
from barwright.sources.catalog import read_table
from barwright.sources.scratch import resolve_output_folder
from barwright.streaming import tables, views
from barwright.streaming.feed import Feed, replay_lines, replay_rows

ARRIVAL_ORDER = {"price_bars": "bar_id", "bar_updates": "update_id"}


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each raw CSV file exactly once as it arrives."""
    output = resolve_output_folder(spark, output)
    feed = replay_lines(read_table(spark, data_dir, "bar_lines"), f"{output}/landing")
    return tables.ingest_files(spark, feed, output)


def stream_bar_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert a feed with late, duplicate and corrected bars into the price table."""
    return tables.maintain_prices(
        spark,
        bars_path(data_dir),
        *_create_replay_feed(spark, data_dir, "bar_updates", output),
    )


def stream_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the feature table from a stream of bars that may arrive out of order."""
    return tables.maintain_features(
        spark, *_create_replay_feed(spark, data_dir, "price_bars", output)
    )


def stream_latest_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a snapshot of each ticker's latest metrics as updates arrive."""
    feed, output = _create_replay_feed(spark, data_dir, "bar_updates", output)
    return views.maintain_snapshots(
        spark, bars_path(data_dir), models_path(data_dir), feed, output
    )


def stream_crossover_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit crossover alerts as updates arrive, and retract those invalidated by corrections."""
    return views.maintain_alerts(
        spark,
        bars_path(data_dir),
        *_create_replay_feed(spark, data_dir, "bar_updates", output),
    )


def stream_ticker_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running statistics of each ticker's close over a stream of bars."""
    return views.maintain_statistics(
        spark, *_create_replay_feed(spark, data_dir, "price_bars", output)
    )


def stream_feed_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the feed's distinct updates, tickers, late bars and invalid rows per day."""
    return views.monitor_feed(
        spark, *_create_replay_feed(spark, data_dir, "bar_updates", output)
    )


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep daily error figures for the saved models as bars arrive."""
    return views.monitor_errors(
        spark,
        models_path(data_dir),
        *_create_replay_feed(spark, data_dir, "price_bars", output),
    )


def _create_replay_feed(
    spark: SparkSession, data_dir: str, table: str, output: str | None
) -> tuple[Feed, str]:
    output = resolve_output_folder(spark, output)
    return (
        replay_rows(
            read_table(spark, data_dir, table),
            ARRIVAL_ORDER[table],
            f"{output}/landing",
        ),
        output,
    )

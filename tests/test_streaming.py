"""Tests that streaming jobs match batch results despite out-of-order input and mid-batch failures."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barwright.plans.inputs import bars_path, models_path, updates_path
from barwright.plans.inputs_sql import FEATURE_TABLE, MERGED_BARS
from barwright.plans.profiles_sql import TICKER_STATS
from barwright.plans.streams import stream_ticker_stats
from barwright.plans.streams_sql import (
    DAILY_ERRORS,
    FEED_PROFILE,
    MERGED_CROSSOVERS,
    MERGED_SNAPSHOT,
)
from barwright.streaming import tables, views
from barwright.streaming.feed import Feed
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_bar,
    make_timestamp,
    setting,
    stopping_at,
    update,
)

# Keyed by the table whose write fails: (job, static inputs, streaming source, expected SQL, failure point).
STREAM_CASES = {
    "prices": (
        tables.maintain_prices,
        [bars_path],
        updates_path,
        MERGED_BARS,
        (3, "after"),
    ),
    "features": (tables.maintain_features, [], bars_path, FEATURE_TABLE, (2, "after")),
    "snapshots": (
        views.maintain_snapshots,
        [bars_path, models_path],
        updates_path,
        MERGED_SNAPSHOT,
        (4, "before"),
    ),
    "alerts": (
        views.maintain_alerts,
        [bars_path],
        updates_path,
        MERGED_CROSSOVERS,
        (3, "before"),
    ),
    "statistics": (
        views.maintain_statistics,
        [],
        bars_path,
        TICKER_STATS,
        (2, "after"),
    ),
    "profile": (views.monitor_feed, [], updates_path, FEED_PROFILE, (2, "before")),
    "daily_errors": (
        views.monitor_errors,
        [models_path],
        bars_path,
        DAILY_ERRORS,
        (3, "before"),
    ),
}


def make_shuffled_feed(source_path, landing_dir):
    table = pq.read_table(source_path)
    shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
    landing_dir.mkdir()
    for batch in range(3):
        pq.write_table(
            table.take(shuffled_indices[batch::3]), landing_dir / f"{batch}.parquet"
        )
    return Feed(str(landing_dir), files_per_batch=1)


@pytest.mark.parametrize("table", STREAM_CASES)
def test_out_of_order_stream_recovers_from_mid_batch_failure(
    spark, awkward_dir, tmp_path, output, table
):
    job, static_inputs, stream_source, expected_sql, (version, failure_timing) = (
        STREAM_CASES[table]
    )
    feed = make_shuffled_feed(stream_source(awkward_dir), tmp_path / "landing")
    run_job = partial(
        job, spark, *(get_path(awkward_dir) for get_path in static_inputs), feed, output
    )
    with stopping_at(f"{output}/{table}", version, after=failure_timing == "after"):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_job()
    assert_matches_sql(run_job(), expected_sql, awkward_dir)


def test_backfill_runs_in_multiple_batches_and_is_idempotent(spark, sample_dir, output):
    for _ in range(2):
        assert_matches_sql(
            stream_ticker_stats(spark, sample_dir, output), TICKER_STATS, sample_dir
        )
    assert len(list(Path(output, "statistics", "versions").glob("*.json"))) == 3


def test_csv_files_are_ingested_exactly_once_across_restarts(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    line = "2022-06-01,1,2,0.5,1.5,10,AAA\n"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(line * 2 + "junk\n")
    assert tables.ingest_files(spark, Feed(str(landing_dir)), output).count() == 2

    # Simulate a crash after the batch is written but before it is committed to the checkpoint.
    for commit_file in Path(output, "checkpoint", "commits").iterdir():
        commit_file.unlink()
    (landing_dir / "b.csv").write_text(line)
    loaded_df = tables.ingest_files(spark, Feed(str(landing_dir)), output)
    assert sorted(row.file_name for row in loaded_df.collect()) == [
        "a.csv",
        "a.csv",
        "b.csv",
    ]
    rejected_df = spark.read.parquet(f"{output}/bars").where("outcome = 'rejected'")
    assert [(row.file_name, row.reason) for row in rejected_df.collect()] == [
        ("a.csv", "shape")
    ]


def test_polling_stream_processes_files_added_while_running(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            views.maintain_statistics,
            spark,
            Feed(str(landing_dir), poll_seconds=1),
            output,
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for i, close in enumerate([1.0, 3.0]):
                pq.write_table(
                    make_arrow_table("price_bars", [make_bar(i, "A", i, close)]),
                    tmp_path / "draft",
                )
                (tmp_path / "draft").rename(landing_dir / f"{i}.parquet")
                # The first call can return early if a trigger listed the directory just before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
    assert [(row.close_count, row.close_mean) for row in future.result().collect()] == [
        (2, 2.0)
    ]


def test_feed_dates_use_utc_regardless_of_session_time_zone(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    updates = make_arrow_table(
        "bar_updates", [update(1, 0, "A", 0, 1.0), update(2, 23, "A", 0, 1.0)]
    )
    pq.write_table(updates, landing_dir / "a.parquet")
    with setting(spark, "spark.sql.session.timeZone", "America/Los_Angeles"):
        profile = views.monitor_feed(spark, Feed(str(landing_dir)), output).collect()
    assert [(row.sent_day, row.updates) for row in profile] == [
        (make_timestamp(0).date(), 2)
    ]


@pytest.mark.parametrize(
    "job",
    [
        tables.ingest_files,
        tables.maintain_features,
        views.maintain_statistics,
        views.monitor_feed,
    ],
)
def test_missing_source_dir_raises_and_empty_dir_returns_no_rows(
    spark, tmp_path, output, job
):
    landing_dir = tmp_path / "landing"
    with pytest.raises(FileNotFoundError, match="the folder to watch"):
        job(spark, Feed(str(landing_dir)), output)
    landing_dir.mkdir()
    assert job(spark, Feed(str(landing_dir)), output).collect() == []

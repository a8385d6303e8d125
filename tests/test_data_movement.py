"""Test that merges, views and reports shuffle only the rows they process rather than the whole table."""

import json
import math
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from barwright.plans import predictions
from barwright.plans.inputs import bars_path
from barwright.plans.inputs_sql import FEATURE_TABLE, MERGED_BARS, MERGED_FEATURES
from barwright.plans.predictions_sql import POINT_IN_TIME_FORECASTS
from barwright.plans.streams_sql import MERGED_CROSSOVERS
from barwright.sources.keyed_table import NUM_BUCKETS_KEY, KeyedTable
from barwright.streaming import views
from barwright.streaming.feed import Feed
from barwright.streaming.tables import IncrementalFeatureTable
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_bar,
    make_df,
    setting,
    update,
    write_tables,
)

BARS = [
    make_bar(i, f"T{i % 40}", i // 40, 50 + 9 * math.sin(i / 700)) for i in range(8000)
]
MODELS = [(1, "sma_20", 0.0, [1.0], None)]
CORRECTIONS = [update(i, 0, f"T{i}", 190, 99.0) for i in range(5)]


@pytest.fixture(autouse=True)
def only_small_lookups_are_broadcast(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "20k"), setting(
        spark, NUM_BUCKETS_KEY, "2"
    ):
        yield


@contextmanager
def shuffling_at_most(spark, limit):
    """Assert that jobs run in this context write at most ``limit`` shuffle records in total."""
    sc = spark._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield
    sc.listenerBus().waitUntilEmpty()
    # In long sessions, the status store evicts skipped stages first. They wrote no records, so they are safe to ignore.
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, sc.dagScheduler().nextStageId()),
    )
    stages = map(sc.statusStore().lastStageAttempt, stage_ids)
    assert sum(stage.shuffleWriteRecords() for stage in stages) <= limit


def make_key_value_df(spark, step, value):
    return spark.range(0, 20_000, step, 1).selectExpr(
        "xxhash64(id) AS key", "id", f"{value} AS value"
    )


def test_read_after_upserts_and_deletes_does_not_shuffle(spark, output):
    table = KeyedTable(spark, output, ["key"])
    table.commit(make_key_value_df(spark, 1, 1))
    table.commit(make_key_value_df(spark, 2, 2))
    table.commit(make_key_value_df(spark, 3, 3), deleted=make_key_value_df(spark, 5, 0))
    with shuffling_at_most(spark, 0):
        rows = table.read().select("id", "value").collect()
    expected_ids = (i for i in range(20_000) if i % 5 or not i % 3)
    assert sorted(rows) == [
        (i, max(step for step in (1, 2, 3) if not i % step)) for i in expected_ids
    ]


def test_reads_and_upserts_work_without_outdated_row_metadata(spark, output):
    table = KeyedTable(spark, output, ["key"])
    table.commit(make_key_value_df(spark, 5000, 1))
    table.commit(make_key_value_df(spark, 10_000, 2))
    for path in Path(output, "versions").iterdir():
        if path.suffix == ".json":
            path.write_text(
                json.dumps(
                    {
                        k: v
                        for k, v in json.loads(path.read_text()).items()
                        if k != "outdated"
                    }
                )
            )
        else:
            path.unlink()
    assert [row.value for row in table.read().orderBy("id").collect()] == [2, 1, 2, 1]
    table.commit(make_key_value_df(spark, 15_000, 3))
    assert [row.value for row in table.read().orderBy("id").collect()] == [3, 1, 2, 3]


def test_initial_commit_with_few_buckets_does_not_shuffle(spark, output):
    table = KeyedTable(spark, output, ["key"])
    with shuffling_at_most(spark, 0):
        table.commit(make_key_value_df(spark, 1, 1))
    assert table.read().count() == 20_000


def test_incoming_bars_are_written_only_to_feature_table(spark, tmp_path, output):
    feature_table = IncrementalFeatureTable(spark, output)
    sc = spark._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    for batch in (BARS[:4000], BARS[4000:]):
        feature_table.add(make_df(spark, "price_bars", batch))
    sc.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, sc.dagScheduler().nextStageId()),
    )
    records_written = sum(
        sc.statusStore().lastStageAttempt(stage_id).outputRecords()
        for stage_id in stage_ids
    )
    assert len(BARS) <= records_written <= 1.1 * len(BARS)
    assert_matches_sql(
        feature_table.read(), FEATURE_TABLE, write_tables(tmp_path, price_bars=BARS)
    )


def test_alerts_are_updated_without_shuffling_full_history(spark, tmp_path, output):
    data_dir = write_tables(tmp_path, price_bars=BARS, bar_updates=CORRECTIONS)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    views.maintain_alerts(spark, bars_path(data_dir), Feed(str(landing_dir)), output)
    pq.write_table(
        make_arrow_table("bar_updates", CORRECTIONS), landing_dir / "late.parquet"
    )
    with setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "3k"
    ), shuffling_at_most(spark, len(BARS) / 2):
        alerts_df = views.maintain_alerts(
            spark, bars_path(data_dir), Feed(str(landing_dir)), output
        )
    assert_matches_sql(alerts_df, MERGED_CROSSOVERS, data_dir)


def test_incremental_view_finds_changed_groups_without_shuffling_source(spark, output):
    source = KeyedTable(spark, f"{output}/source", ["value", "key"])
    counts = KeyedTable(spark, f"{output}/counts", ["value"])
    view = views.IncrementalView(counts, source, lambda df: df.groupBy("value").count())
    source.commit(make_key_value_df(spark, 1, 1))
    view.catch_up()
    source.commit(make_key_value_df(spark, 1, 2))
    with shuffling_at_most(spark, 100):
        view.catch_up()
    assert sorted(counts.read().collect()) == [(1, 20_000), (2, 20_000)]


def test_point_in_time_forecasts_do_not_shuffle_daily_snapshots(spark, tmp_path):
    updates = [
        update(n, 24 * (n // 40), f"T{n % 40}", 200 + n // 40, 50.0 + n % 7)
        for n in range(1200)
    ]
    data_dir = write_tables(
        tmp_path, price_bars=BARS, bar_updates=updates, saved_models=MODELS
    )
    with shuffling_at_most(spark, 3 * (len(BARS) + len(updates))):
        assert_matches_sql(
            predictions.point_in_time_forecasts(spark, data_dir),
            POINT_IN_TIME_FORECASTS,
            data_dir,
        )

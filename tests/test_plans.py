"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from barwright.models.moments import grouped_moments
from barwright.operators.features import add_features
from barwright.plans import datasets, indicators, predictions, profiles
from barwright.sources.catalog import read_bars
from tests.support import setting


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        yield


def get_physical_plan(df):
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"- (?:\*\(\d+\) )?{node_name}\b", plan))


@pytest.mark.usefixtures("as_if_large")
def test_features_use_single_scan_shuffle_and_sort_when_segmented(spark, sample_dir):
    plan = get_physical_plan(add_features(read_bars(spark, sample_dir)))
    assert re.search(r"hashpartitioning\(name#\d+, _segment#\d+", plan)
    assert [
        count_plan_nodes(plan, name)
        for name in ("FileScan", "Exchange", "Sort", "Window")
    ] == [1, 1, 1, 2]
    assert "Python" not in plan


def test_unused_columns_and_indicators_are_pruned(spark, sample_dir):
    assert "ReadSchema: struct<close:double,name:string>" in get_physical_plan(
        profiles.ticker_stats(spark, sample_dir)
    )
    assert "RowFrame, -9" not in get_physical_plan(
        datasets.split_summary(spark, sample_dir)
    )
    assert "Python" not in get_physical_plan(
        predictions.top_predicted_movers(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "query", [indicators.latest_indicators, predictions.top_predicted_movers]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(query(spark, sample_dir))
    )


def test_grouped_moments_use_partial_aggregation_in_jvm(spark, sample_dir):
    plan = get_physical_plan(
        grouped_moments(read_bars(spark, sample_dir), ["name"], ["open", "close"])
    )
    assert "partial_covar_pop" in plan
    assert not re.search("Python|Pandas|Arrow", plan)

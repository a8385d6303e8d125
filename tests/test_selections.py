"""Tests for ticker and date filters and their edge cases."""

import pytest
from barwright.plans import predictions
from barwright.plans.predictions_sql import LABELLED_SCORES
from tests.support import day, run_sql

DATE_RANGE_FILTER = f"date BETWEEN '{day(70)}' AND '{day(95)}'"


def test_residual_histogram_filters_by_ticker_and_date_range(spark, awkward_dir):
    bins = predictions.residual_histogram(
        spark, awkward_dir, "AAA", day(70), day(95)
    ).toPandas()
    expected_count = run_sql(
        f"FROM ({LABELLED_SCORES}) WHERE name = 'AAA' AND {DATE_RANGE_FILTER}",
        awkward_dir,
    ).num_rows
    row_counts = bins.groupby(["name", "model"]).row_count.sum()
    assert row_counts.to_dict() == {
        ("AAA", "boosted"): expected_count,
        ("AAA", "linear"): expected_count,
    }

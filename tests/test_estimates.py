"""Test that sketches and samples match exact results within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from barwright.operators.accuracy import ERROR_BAND
from barwright.plans.datasets import approx_feature_quantiles
from barwright.plans.datasets_sql import ORDERED_SPLIT
from barwright.plans.predictions import actual_vs_predicted, approx_residual_quantiles
from barwright.plans.predictions_sql import LABELLED_SCORES, RESIDUALS_BY_MODEL
from barwright.plans.profiles import approx_monthly_profile
from barwright.plans.profiles_sql import EXACT_MONTHLY_PROFILE
from tests.support import run_sql_to_pandas


def assert_quantiles(row, values, probabilities, rank_error):
    values = np.sort(values)
    assert row.row_count == len(values)
    for name, probability in probabilities.items():
        ranks = np.flatnonzero(np.isclose(values, row[name], rtol=0, atol=1e-9)) + 1
        assert (
            np.abs(ranks - probability * len(values)).min()
            <= rank_error * len(values) + 1
        )
    assert [row[name] for name in probabilities] == sorted(
        row[name] for name in probabilities
    )


def test_approx_monthly_counts_are_within_tolerance(spark, data_dir):
    exact = run_sql_to_pandas(EXACT_MONTHLY_PROFILE, data_dir).set_index("month_start")
    rows = approx_monthly_profile(spark, data_dir).collect()
    assert sorted(row.month_start for row in rows) == sorted(exact.index)
    for month, row_count, *estimates in rows:
        assert row_count == exact.row_count[month]
        assert estimates == pytest.approx(
            [exact.tickers[month], exact.ticker_days[month]], rel=0.05, abs=2
        )


def test_approx_residual_quantiles_are_within_rank_error(spark, data_dir):
    groups = (
        run_sql_to_pandas(RESIDUALS_BY_MODEL, data_dir)
        .groupby(["name", "model"])
        .residual
    )
    rows = approx_residual_quantiles(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        assert_quantiles(row, groups.get_group((row.name, row.model)), ERROR_BAND, 0.01)


@pytest.mark.parametrize("size", [2_000, 50_000])
def test_scatter_sample_is_representative_and_correctly_scored(spark, data_dir, size):
    scored = run_sql_to_pandas(LABELLED_SCORES, data_dir).set_index("bar_id")
    sample = actual_vs_predicted(spark, data_dir, size).toPandas().set_index("bar_id")
    assert sample.index.is_unique and len(sample) == min(size, len(scored))
    for key_fn in (lambda df: df.name, lambda df: pd.to_datetime(df.date).dt.year):
        sample_freqs, population_freqs = (
            key_fn(df).value_counts(normalize=True) for df in (sample, scored)
        )
        assert sample_freqs.sub(population_freqs, fill_value=0).abs().max() < 0.04
    for model_type in ("linear", "boosted"):
        axis_cols = ["next_close", f"{model_type}_prediction"]
        points = sample[axis_cols].to_numpy()
        assert points == pytest.approx(scored.loc[sample.index, axis_cols].to_numpy())
        assert (set(sample[f"{model_type}_min"]), set(sample[f"{model_type}_max"])) == (
            {points.min()},
            {points.max()},
        )

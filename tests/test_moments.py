"""Tests that table moments are computed in one pass with whole-stage codegen, even for many column pairs."""

import re
from unittest import mock

import numpy as np
import pytest

from barwright.models.moments import table_moments
from barwright.operators.splits import MODEL_COLUMNS


@pytest.fixture
def rows(spark):
    varying_exprs = (
        f"1e6 + sin({i} * id) AS {column}"
        for i, column in enumerate(MODEL_COLUMNS[1:], 1)
    )
    return spark.range(0, 500, numPartitions=3).selectExpr(
        f"0.1D AS {MODEL_COLUMNS[0]}", *varying_exprs
    )


def test_moments_use_single_pass_with_whole_stage_codegen(rows):
    with mock.patch.object(
        type(rows), "collect", autospec=True, side_effect=type(rows).collect
    ) as collect_spy:
        moments = table_moments(rows, MODEL_COLUMNS)
    (call,) = collect_spy.call_args_list
    plan, _, _ = (
        call.args[0]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")
    )
    assert plan.count("Range (") == 1
    assert (
        len(re.findall(r"\*\(\d+\) HashAggregate", plan))
        == plan.count("Aggregate(")
        == 2
    )

    values = rows.toPandas().to_numpy()
    assert (moments.count, moments.mean[0], moments.scatter[0].any()) == (
        500,
        0.1,
        False,
    )
    np.testing.assert_allclose(moments.mean, values.mean(axis=0), rtol=1e-12)
    np.testing.assert_allclose(
        moments.scatter, 500 * np.cov(values.T, ddof=0), atol=1e-6
    )


def test_empty_input_returns_empty_moments(rows):
    moments = table_moments(rows.where("close < 0"), MODEL_COLUMNS)
    assert (moments.count, moments.scatter.shape, moments.scatter.any()) == (
        0,
        (9, 9),
        False,
    )

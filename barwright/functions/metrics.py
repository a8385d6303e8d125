"""Aggregate expressions for evaluating predictions. All support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    isnotnull,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from barwright.functions.values import as_column

# A column whose range is below this is treated as constant, so its correlation is undefined.
MIN_LABEL_RANGE = 1e-9


def mse(error: Column | str) -> Column:
    """Compute the mean squared error."""
    error = as_column(error)
    return avg(error * error)


def rmse(error: Column | str) -> Column:
    """Compute the root mean squared error."""
    return sqrt(mse(error))


def mae(error: Column | str) -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(error))


def r2(label: Column | str, error: Column | str) -> Column:
    """Compute R-squared as ``1 - SSE/SST``.

    Return null for fewer than two rows. For a constant label, return 1 if the fit is perfect and 0 otherwise.
    """
    return (
        when(count(error) < 2, None)
        .when(F.min(label) == F.max(label), (mse(error) == 0).cast("double"))
        .otherwise(1 - try_divide(mse(error), var_pop(label)))
    )


def regression_metrics(label: Column | str, prediction: Column | str) -> list[Column]:
    """Return the ``rmse``, ``mae`` and ``r2`` aggregates for a prediction column."""
    error = as_column(label) - as_column(prediction)
    return [
        rmse(error).alias("rmse"),
        mae(error).alias("mae"),
        r2(label, error).alias("r2"),
    ]


def correlation(left: Column | str, right: Column | str) -> Column:
    """Compute Pearson correlation over rows where both values are non-null. Return null if either is constant."""
    both_not_null = isnotnull(left) & isnotnull(right)
    x = when(both_not_null, as_column(left))
    y = when(both_not_null, as_column(right))
    both_vary = (F.max(x) - F.min(x) >= MIN_LABEL_RANGE) & (
        F.max(y) - F.min(y) >= MIN_LABEL_RANGE
    )
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))

"""Sufficient statistics (counts, means and co-moments) for least squares and correlation.

These are built-in aggregates with map-side partial aggregation, so a single pass handles any number of groups
regardless of skew. Products are mean-centred for numerical stability with nearly collinear prices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, expr, posexplode, struct

# Rounding noise cutoff for standard deviations (relative to the mean) and singular values (relative to the largest).
NOISE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (sums of products of deviations from the means)."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, num_columns: int) -> "Moments":
        """Return the moments of an empty dataset."""
        return cls(0, np.zeros(num_columns), np.zeros((num_columns, num_columns)))

    @classmethod
    def of(cls, aggregate: Row | Mapping) -> "Moments":
        """Build from a ``moments_aggregate`` result. Constant columns get an exact mean and zero variance."""
        count = aggregate["size"]
        num_columns = len(aggregate["means"])
        if not count:
            return cls.empty(num_columns)
        mins = np.array(aggregate["lows"])
        maxs = np.array(aggregate["highs"])
        upper = np.zeros((num_columns, num_columns))
        upper[np.triu_indices(num_columns)] = aggregate["covariances"]
        covariances = (upper + np.triu(upper, 1).T) * np.outer(mins < maxs, mins < maxs)
        return cls(count, np.clip(aggregate["means"], mins, maxs), count * covariances)

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        delta = other.mean - self.mean
        weight = other.count / max(count, 1)
        between_scatter = np.outer(delta, delta) * self.count * weight
        return Moments(
            count,
            self.mean + delta * weight,
            self.scatter + other.scatter + between_scatter,
        )

    def select(self, indices: Sequence[int]) -> "Moments":
        """Return the moments of the columns at the given indices."""
        return Moments(
            self.count, self.mean[list(indices)], self.scatter[np.ix_(indices, indices)]
        )

    def correlation(self, i: int, j: int) -> float:
        """Return the Pearson correlation of two non-constant columns."""
        norms = np.sqrt(np.diag(self.scatter))
        return float(np.clip(self.scatter[i, j] / norms[i] / norms[j], -1, 1))

    def standardised(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the unit-variance scale factors (0 for constant columns) and the correlation matrix."""
        stddev = np.sqrt(np.diag(self.scatter) / self.count)
        scale = np.divide(
            1,
            stddev,
            out=np.zeros_like(stddev),
            where=stddev > NOISE_TOLERANCE * abs(self.mean),
        )
        return scale, self.scatter / self.count * np.outer(scale, scale)

    def regress(self) -> tuple[float, np.ndarray]:
        """Regress the last column on the others and return the intercept and coefficients.

        Uses the minimum-norm solution if the system is rank deficient.
        """
        scale, correlations = self.select(range(len(self.mean) - 1)).standardised()
        target = self.scatter[:-1, -1] / self.count * scale
        coefficients = (
            np.linalg.lstsq(correlations, target, rcond=NOISE_TOLERANCE)[0] * scale
        )
        return float(self.mean[-1] - coefficients @ self.mean[:-1]), coefficients

    def regression_rmse(self) -> float:
        """Return the training RMSE of the fit from ``regress``."""
        weights = np.append(self.regress()[1], -1.0)
        return float(np.sqrt(max(weights @ self.scatter @ weights, 0.0) / self.count))


def moments_aggregate(columns: Sequence[str]) -> Column:
    """Build the aggregate expression consumed by ``Moments.of``. The columns must not contain nulls."""
    values = [f"double(`{column}`)" for column in columns]
    agg_functions = {"means": "avg", "lows": "min", "highs": "max"}
    fields = {
        name: [f"{function}({value})" for value in values]
        for name, function in agg_functions.items()
    }
    fields["covariances"] = [
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(values, 2)
    ]
    arrays = (
        expr(f"array({', '.join(exprs)})").alias(name) for name, exprs in fields.items()
    )
    return struct(F.count("*").alias("size"), *arrays)


def grouped_moments(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Group by ``keys`` and aggregate ``columns`` into a ``moments`` struct."""
    return df.groupBy(*keys).agg(moments_aggregate(columns).alias("moments"))


def table_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of the whole DataFrame in a single pass.

    An aggregate over all column pairs is too wide for whole-stage codegen and runs many times slower.
    Instead, unpivot to one group per column and compute its covariances with all columns.
    """
    values = [col(f"`{column}`").cast("double") for column in columns]
    value = col("_value")
    agg_exprs = F.count("*"), avg(value), F.min(value), F.max(value)
    by_column = df.select(
        "*", posexplode(array(values)).alias("_column", "_value")
    ).groupBy("_column")
    stats = sorted(
        by_column.agg(
            *agg_exprs, array([covar_pop(value, other) for other in values])
        ).collect()
    )
    if not stats:
        return Moments.empty(len(columns))
    _, counts, means, mins, maxs, matrix = zip(*stats)
    covariances = np.array(matrix)[np.triu_indices(len(columns))]
    return Moments.of(
        {
            "size": counts[0],
            "means": means,
            "lows": mins,
            "highs": maxs,
            "covariances": covariances,
        }
    )

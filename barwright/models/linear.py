"""Least-squares models with an intercept and no penalty."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from barwright.models.moments import Moments, table_moments
from barwright.schema import FEATURES, LABEL


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature, in the features' own units."""

    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.features) != len(self.coefficients):
            raise ValueError(
                f"{len(self.coefficients)} coefficients do not fit the features {self.features}"
            )

    @classmethod
    def from_moments(cls, features: Sequence[str], moments: Moments) -> "LinearModel":
        """The fit to rows with these moments of the features and, last, the label."""
        intercept, coefficients = moments.regress()
        return cls(tuple(features), intercept, tuple(coefficients.tolist()))

    def prediction(self) -> Column:
        """The prediction as plain arithmetic on the feature columns."""
        terms = (
            col(feature) * float(weight)
            for feature, weight in zip(self.features, self.coefficients)
        )
        return sum(terms, lit(float(self.intercept)))

    def predict(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        """Add the prediction to rows that have all the features."""
        return rows.withColumn(name, self.prediction())


def fit_linear(
    rows: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
) -> LinearModel | None:
    """Fit complete rows in one pass; ``None`` if there are none."""
    moments = table_moments(rows, [*features, label])
    return LinearModel.from_moments(features, moments) if moments.count else None

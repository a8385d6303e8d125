"""Scoring with the linear and boosted models shown on the dashboard."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from barwright.models.linear import LinearModel
from barwright.models.trees import TreeEnsemble
from barwright.operators.splits import filter_complete_rows, is_complete

MODEL_KINDS = ("linear", "boosted")
PREDICTIONS = tuple(f"{kind}_prediction" for kind in MODEL_KINDS)


@dataclass(frozen=True)
class ModelSet:
    """A linear model and an optional boosted model."""

    linear: LinearModel
    boosted: TreeEnsemble | None = None

    @property
    def features(self) -> tuple[str, ...]:
        """The union of both models' feature columns."""
        return tuple(
            dict.fromkeys(
                [*self.linear.features, *(self.boosted or self.linear).features]
            )
        )

    def scorable(self, features_df: DataFrame) -> DataFrame:
        """Filter to rows that have all model features. A label is not required."""
        return filter_complete_rows(features_df, self.features)

    def predictions(self) -> dict[str, Column]:
        """Return prediction expressions by model kind, falling back to linear if there is no boosted model."""
        return {
            "linear": self.linear.prediction(),
            "boosted": (self.boosted or self.linear).prediction(),
        }

    def score(self, features_df: DataFrame) -> DataFrame:
        """Filter to scorable rows and add ``linear_prediction`` and ``boosted_prediction``."""
        return self.scorable(features_df).withColumns(
            dict(zip(PREDICTIONS, self.predictions().values()))
        )

    def score_all(self, features_df: DataFrame) -> DataFrame:
        """Add both prediction columns to every row, with nulls where features are incomplete."""
        exprs = (
            when(is_complete(self.features), prediction)
            for prediction in self.predictions().values()
        )
        return features_df.withColumns(dict(zip(PREDICTIONS, exprs)))

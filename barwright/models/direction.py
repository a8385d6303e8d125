"""Logistic regression that predicts whether the next close will be higher."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    when,
)

from barwright.models.evaluation import SIZE_FIELDS
from barwright.models.linear import LinearModel
from barwright.models.moments import NOISE_TOLERANCE, table_moments
from barwright.operators.splits import Holdout
from barwright.schema import FEATURES, LABEL
from barwright.sources.scratch import create_summary_df

TOLERANCE = 1e-10

REPORT_FIELDS = f"{SIZE_FIELDS}, train_log_loss double, test_log_loss double, accuracy double, baseline_accuracy double"


def fit_logistic_regression(df: DataFrame, label_col: str) -> LinearModel | None:
    """Fit the log-odds of a boolean column by maximum likelihood. Return ``None`` unless both classes are present.

    The six price features are highly collinear, which stalls gradient-based solvers. The features are
    therefore PCA-whitened first, so that MLlib converges in a few iterations.
    """
    moments = table_moments(df, [*FEATURES, label_col])
    positive_rate = moments.mean[-1]
    if not 0 < positive_rate < 1:
        return None
    scale, correlations = moments.select(range(len(FEATURES))).standardised()
    eigenvalues, eigenvectors = np.linalg.eigh(correlations)
    component_mask = eigenvalues > NOISE_TOLERANCE
    if not component_mask.any():
        return LinearModel(
            FEATURES,
            float(np.log(positive_rate / (1 - positive_rate))),
            (0.0,) * len(FEATURES),
        )
    basis = (
        scale[:, None]
        * eigenvectors[:, component_mask]
        / np.sqrt(eigenvalues[component_mask])
    )

    def build_centred_model(weights: np.ndarray, offset: float = 0.0) -> LinearModel:
        return LinearModel(
            FEATURES,
            float(offset - weights @ moments.mean[:-1]),
            tuple(weights.tolist()),
        )

    components = array_to_vector(
        array(*(build_centred_model(weights).prediction() for weights in basis.T))
    )
    train_df = df.select(
        components.alias("features"), col(label_col).cast("double").alias("label")
    )
    lr_model = LogisticRegression(family="binomial", regParam=0.0, tol=TOLERANCE).fit(
        train_df
    )
    return build_centred_model(
        basis @ lr_model.coefficients.toArray(), lr_model.intercept
    )


def direction_study(holdout: Holdout) -> DataFrame:
    """Fit the classifier and report its log loss and accuracy, with the majority training class as a baseline."""
    is_up, log_odds = col("up"), col("log_odds")
    labelled_df = holdout.rows.withColumn("up", col(LABEL) > col("close"))
    model = fit_logistic_regression(labelled_df.where(~col("is_test")), "up")
    if model is None:
        return create_summary_df(
            labelled_df.sparkSession, [holdout.sizes], REPORT_FIELDS
        )

    negative_margin = when(is_up, -log_odds).otherwise(log_odds)
    log_loss = greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(negative_margin)))
    is_test = col("is_test")
    is_train = ~col("is_test")
    test_up_rate = avg(when(is_test, is_up.cast("double")))
    majority_is_up = count_if(is_train & is_up) > count_if(is_train & ~is_up)
    metrics_df = model.predict(labelled_df, "log_odds").agg(
        avg(when(is_train, log_loss)).alias("train_log_loss"),
        avg(when(is_test, log_loss)).alias("test_log_loss"),
        avg(when(is_test, ((log_odds > 0) == is_up).cast("double"))).alias("accuracy"),
        when(majority_is_up, test_up_rate)
        .otherwise(1 - test_up_rate)
        .alias("baseline_accuracy"),
    )
    return create_summary_df(
        labelled_df.sparkSession,
        [holdout.sizes | metrics_df.first().asDict()],
        REPORT_FIELDS,
    )

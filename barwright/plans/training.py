"""Training and explaining next-close models, and evaluating the features on other prediction targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barwright.jobs import training
from barwright.jobs.scoring import predict_published
from barwright.models import evaluation, studies
from barwright.models.boosting import BoostedFit, BoostingSettings, fit_boosted
from barwright.models.direction import direction_study
from barwright.models.forest import ForestSettings, fit_forest
from barwright.models.linear import fit_linear
from barwright.models.scoring import PREDICTIONS, ModelSet
from barwright.models.store import ModelFolder
from barwright.operators.accuracy import build_scatter_data
from barwright.operators.sampling import exact_sample
from barwright.operators.splits import TEST_FRACTION, training_rows
from barwright.plans.inputs import bars_path, models_path, read_features, updates_path
from barwright.schema import LABEL
from barwright.sources.catalog import read_bars
from barwright.sources.scratch import resolve_output_folder, materialize


def train_linear(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    output: str | None = None,
) -> DataFrame:
    """Train, evaluate and save one least-squares model for all tickers."""
    return training.train_linear_model(
        spark, bars_path(data_dir), resolve_output_folder(spark, output), test_share
    )


def train_forest(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = ForestSettings(),
    test_share: float = TEST_FRACTION,
    output: str | None = None,
) -> DataFrame:
    """Train, evaluate and save a random forest."""
    output = resolve_output_folder(spark, output)
    return training.train_forest_model(
        spark, bars_path(data_dir), output, settings, test_share
    )


def train_boosted(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = BoostingSettings(),
    validation_bars: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train, evaluate and save gradient-boosted trees, with early stopping."""
    output = resolve_output_folder(spark, output)
    return training.train_boosted_model(
        spark, bars_path(data_dir), output, settings, TEST_FRACTION, validation_bars
    )


def train_and_publish_models(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = BoostingSettings(),
    output: str | None = None,
) -> DataFrame:
    """Build features, train and compare the linear and boosted models, and publish the scoring artifacts."""
    return training.train_and_publish(
        spark, bars_path(data_dir), resolve_output_folder(spark, output), settings
    )


def retrain_after_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the updates, retrain the linear model, and publish it only if it outperforms the saved model."""
    paths = bars_path(data_dir), updates_path(data_dir), models_path(data_dir)
    return training.retrain(spark, *paths, resolve_output_folder(spark, output))


def tune_tree_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune forest and boosting hyperparameters, and save the model with the lowest validation error."""
    return training.tune_trees(
        spark, bars_path(data_dir), resolve_output_folder(spark, output)
    )


def reload_and_predict(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = ForestSettings(),
    output: str | None = None,
) -> DataFrame:
    """Train and save a linear model and a random forest, then reload them and score every bar."""
    model_folder = ModelFolder(spark, f"{resolve_output_folder(spark, output)}/models")
    with training_rows(read_features(spark, data_dir)) as holdout:
        model_folder.publish(
            {
                "linear": fit_linear(holdout.train),
                "forest": fit_forest(holdout.train, settings),
            },
            {},
        )
    return predict_published(spark, bars_path(data_dir), model_folder.path).drop(
        "boosted_prediction"
    )


def holdout_scatter(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Return predicted vs. actual test-set closes for new linear and boosted models, flagging a sample to plot."""
    with training_rows(read_features(spark, data_dir)) as holdout:
        if fit := fit_boosted(holdout.train, holdout.test, settings):
            scored = ModelSet(fit_linear(holdout.train), fit.model).score(holdout.test)
        else:
            scored = holdout.train.withColumns(
                dict.fromkeys(PREDICTIONS, lit(None).cast("double"))
            )
        scored = materialize(
            scored.select("bar_id", "name", "date", "close", LABEL, *PREDICTIONS)
        )
    return build_scatter_data(scored, exact_sample(scored.select("bar_id")))


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's coefficients and their shares of the total magnitude."""
    with training_rows(read_features(spark, data_dir)) as holdout:
        return evaluation.coefficient_table(spark, fit_linear(holdout.train))


def forest_importance(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Rank the features of the random forest by importance (error reduction)."""
    with training_rows(read_features(spark, data_dir)) as holdout:
        return evaluation.forest_importance_table(
            spark, fit_forest(holdout.train, settings)
        )


def boosted_importance(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Rank the features of the boosted model by total gain and by number of splits."""
    return evaluation.boosted_importance_table(
        spark, _train_boosted_model(spark, data_dir, settings)
    )


def boosting_curve(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Return training and validation error per boosting round, flagging the round selected by early stopping."""
    return evaluation.learning_curve(
        spark, _train_boosted_model(spark, data_dir, settings)
    )


def train_linear_per_ticker(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a linear model for each ticker and test it on that ticker's latest rows."""
    return training.train_ticker_models(
        spark, bars_path(data_dir), resolve_output_folder(spark, output)
    )


def train_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next percentage return instead of the price, and compare with a zero-return baseline."""
    with training_rows(read_features(spark, data_dir)) as holdout:
        return studies.return_study(holdout)


def train_direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify whether the next close will be higher, and compare with a majority-class baseline."""
    with training_rows(read_features(spark, data_dir)) as holdout:
        return direction_study(holdout)


def train_multi_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate models of the close at forecast horizons of 1, 5 and 20 rows."""
    return studies.horizon_study(read_bars(spark, data_dir))


def train_lag_model(
    spark: SparkSession, data_dir: str, lags: int = studies.LAGS
) -> DataFrame:
    """Predict the next close from a ticker's last ``lags`` closes (ten by default)."""
    return studies.lag_study(read_bars(spark, data_dir), lags)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model chronologically, refitting it on prior data before each quarter."""
    return studies.walk_forward(read_bars(spark, data_dir))


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run forward selection, adding features to the linear model one at a time."""
    with training_rows(read_features(spark, data_dir)) as holdout:
        return studies.forward_selection(holdout)


def _train_boosted_model(
    spark: SparkSession, data_dir: str, settings: BoostingSettings
) -> BoostedFit | None:
    with training_rows(read_features(spark, data_dir)) as holdout:
        return fit_boosted(holdout.train, holdout.test, settings)

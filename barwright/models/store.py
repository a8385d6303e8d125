"""Versioned model storage and loading of externally supplied models from a table.

A published version contains ``feature_columns.txt``, ``metrics.json`` and any of ``linear.json``,
``boosted.json`` and ``forest/``. It becomes visible only after all of its files are written. Model kinds it
does not include are carried over from the last version that had them.
"""

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_except,
    coalesce,
    desc,
    lit,
    regexp_replace,
    size,
    split,
)

from barwright.models.forest import ForestModel
from barwright.models.linear import LinearModel
from barwright.models.scoring import ModelSet
from barwright.models.trees import Node, TreeEnsemble
from barwright.schema import FEATURES
from barwright.sources import files
from barwright.sources.catalog import read_with_schema
from barwright.sources.versions import VersionLog

log = logging.getLogger(__name__)

Model = LinearModel | TreeEnsemble | ForestModel
Metrics = dict[str, Any]

FEATURE_FILE = "feature_columns.txt"
METRICS_FILE = "metrics.json"
METRIC_NAMES = ("rmse", "mae", "r2")

# Exceptions raised when reading a missing or corrupt file.
READ_ERRORS = (FileNotFoundError, Py4JJavaError, ValueError, LookupError, TypeError)


class NoModelError(ValueError):
    """Raised when no trained or loadable model is available for prediction."""


class ModelFolder:
    """A directory of published model versions. The latest version is the current one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = VersionLog(spark, path)

    def publish(
        self,
        models: Mapping[str, Model | None],
        metrics: Mapping[str, Metrics],
        trained_on: str | None = None,
    ) -> None:
        """Publish the given ``linear``, ``boosted`` and ``forest`` models as a new version.

        Current models of other kinds are carried over with their metrics. Skipped if no model was trained.
        """
        models = {kind: model for kind, model in models.items() if model}
        if not models:
            log.warning(
                "Nothing was published to %s, as there were no rows to train on",
                self.path,
            )
            return
        (features,) = {model.features for model in models.values()}
        version = self._versions.latest() + 1
        name = VersionLog.folder_name(version)
        folder = f"{self.path}/{name}"
        for kind, model in models.items():
            self._save(model, f"{folder}/{kind}")
        files.write_text(
            self.spark, f"{folder}/{FEATURE_FILE}", "\n".join(features) + "\n"
        )
        previous = self._folders()
        retained = {
            kind: scores
            for kind in previous
            if kind not in models and (scores := self._own_metrics(kind))
        }
        files.write_json(
            self.spark, f"{folder}/{METRICS_FILE}", retained | dict(metrics)
        )
        record = {
            "folder": name,
            "models": previous | dict.fromkeys(models, name),
            "trained_on": trained_on,
        }
        self._versions.publish(version, record)

    def version(self) -> int:
        """Return the current version number (starting at 1), or 0 if nothing is published."""
        return self._versions.latest()

    def kinds(self) -> list[str]:
        """List the model kinds available in the current version."""
        return list(self._folders())

    def trained_on(self) -> str | None:
        """Return the description of the training inputs recorded with the current version."""
        return self._versions.record().get("trained_on")

    def metrics_path(self) -> str:
        """Return the path of the current version's metrics file."""
        record = self._versions.record()
        if not record:
            raise NoModelError(f"No model is published at {self.path}; train one first")
        return f"{self.path}/{record['folder']}/{METRICS_FILE}"

    def metrics(self) -> dict[str, Metrics]:
        """Read the current version's metrics, keyed by model."""
        return files.read_json(self.spark, self.metrics_path())

    def load(self, kind: str) -> Model:
        """Load the current model of the given kind, defaulting to ``FEATURES`` if it has no feature file."""
        if kind not in self.kinds():
            raise NoModelError(
                f"No {kind} model is published at {self.path}; train one first"
            )
        folder = f"{self.path}/{self._folders()[kind]}"
        path = f"{folder}/{FEATURE_FILE}"
        features = (
            tuple(files.read_text(self.spark, path).split())
            if files.exists(self.spark, path)
            else FEATURES
        )
        if kind == "forest":
            return ForestModel(features, PipelineModel.load(f"{folder}/{kind}"))
        content = files.read_json(self.spark, f"{folder}/{kind}.json")
        if kind == "linear":
            return LinearModel(
                features, content["intercept"], tuple(content["coefficients"])
            )
        return TreeEnsemble(features, _as_nodes(content["trees"]))

    def load_pair(self) -> ModelSet:
        """Load the linear and boosted models, falling back to linear if the boosted model cannot be loaded."""
        linear = self.load("linear")
        try:
            return ModelSet(linear, self.load("boosted"))
        except READ_ERRORS as error:
            log.warning(
                "Using the linear model in place of the boosted one at %s: %s",
                self.path,
                error,
            )
            return ModelSet(linear)

    def _folders(self) -> dict[str, str]:
        return self._versions.record().get("models", {})

    def _own_metrics(self, kind: str) -> Metrics | None:
        return (
            read_metrics(self.spark, self.metrics_path(), [kind])
            and self.metrics()[kind]
        )

    def _save(self, model: Model, path: str) -> None:
        match model:
            case ForestModel(pipeline=pipeline):
                pipeline.save(path)
            case LinearModel(intercept=intercept, coefficients=coefficients):
                files.write_json(
                    self.spark,
                    f"{path}.json",
                    {"intercept": intercept, "coefficients": coefficients},
                )
            case TreeEnsemble(trees=trees):
                files.write_json(
                    self.spark,
                    f"{path}.json",
                    {"node": Node._fields, "trees": trees},
                    indent=None,
                )


def filter_valid_models(saved_models: DataFrame) -> DataFrame:
    """Parse ``features`` and keep the saved models that list only known features, one per coefficient."""
    parsed = split(regexp_replace("feature_columns", r"(?U)\A\s+|\s+\z", ""), r"\r?\n")
    known_features = lit(list(FEATURES))
    return saved_models.withColumn("features", coalesce(parsed, known_features)).where(
        (size("features") == size("coefficients"))
        & (size(array_except("features", known_features)) == 0)
    )


def as_model_set(row: Row) -> ModelSet:
    """Convert a row from ``filter_valid_models`` to a ``ModelSet``."""
    features = tuple(row.features)
    linear = LinearModel(features, row.intercept, tuple(row.coefficients))
    return ModelSet(
        linear, TreeEnsemble(features, _as_nodes(row.trees)) if row.trees else None
    )


def get_latest_models(saved_models: DataFrame) -> ModelSet:
    """Return the valid saved models with the highest ``model_id``."""
    latest_row = filter_valid_models(saved_models).orderBy(desc("model_id")).first()
    if latest_row is None:
        raise NoModelError(
            "No saved model is usable: none lists known features, one per coefficient"
        )
    return as_model_set(latest_row)


def load_models(spark: SparkSession, path: str) -> ModelSet:
    """Load the current models from ``path``, either a published model folder or a saved models table."""
    folder = ModelFolder(spark, files.require_path(spark, path, "the saved models"))
    return (
        folder.load_pair()
        if folder.version()
        else get_latest_models(read_with_schema(spark, path, "saved_models"))
    )


def read_metrics(
    spark: SparkSession,
    path: str,
    models: Sequence[str],
    metric_names: Sequence[str] = METRIC_NAMES,
) -> dict[str, Metrics] | None:
    """Read the requested metrics per model. Return ``None`` if the file is missing, malformed or incomplete."""
    try:
        stored = files.read_json(spark, path)
        metrics = {
            model: {name: stored[model][name] for name in metric_names}
            for model in models
        }
    except READ_ERRORS:
        return None
    values = (
        value for model_metrics in metrics.values() for value in model_metrics.values()
    )
    return (
        metrics
        if all(value is None or type(value) in (int, float) for value in values)
        else None
    )


def _as_nodes(trees: Sequence[Sequence[Sequence]]) -> list[list[Node]]:
    return [[Node(*node) for node in tree] for tree in trees]

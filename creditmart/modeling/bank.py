"""Model registry that stores fitted models by name, with training metadata in model cards."""

import re
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditmart.modeling.boosting import DefaultRiskModel, Hyperparameters
from creditmart.modeling.dataset import (
    TrainingWindow,
    get_unique_label_definition,
    split_stats,
)
from creditmart.modeling.evaluation import auc_gini
from creditmart.modeling.scaling import Scaler
from creditmart.modeling.search import HYPERPARAMETER_SCHEMA
from creditmart.session import create_literal_df, run_concurrently
from creditmart.sources.listing import list_partition_values
from creditmart.sources.versioned import VersionedDirectory

MODEL_CARD_SCHEMA = f"""
    model_version string,
    train_date date,
    fit_start_date date,
    oot_start_date date,
    label_def string,
    fit_months int,
    oot_months int,
    train_ratio double,
    setting struct<{HYPERPARAMETER_SCHEMA}>,
    splits map<string, struct<
        start_date date, end_date date, row_count bigint, label_rate double, auc double, gini double
    >>
"""


class UnknownModelError(LookupError):
    """Raised when the requested model is not in the registry."""


def validate_model_name(name: str) -> str:
    """Return `name` if it is a safe directory name, otherwise raise ValueError."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_.-]*", name):
        raise ValueError(f"{name!r} is not a valid model name")
    return name


def build_model_card(
    model: DefaultRiskModel,
    params: Hyperparameters,
    split_df: DataFrame,
    window: TrainingWindow,
) -> DataFrame:
    """Build a one-row model card: window, label definition, hyperparameters and split metrics."""
    metrics = split_stats(split_df).join(
        auc_gini(model.score(split_df), ["split_name"]), "split_name"
    )
    splits = {
        row.split_name: (
            *(window.oot_period if row.split_name == "oot" else window.fit_period),
            *(row.row_count, row.label_rate, row.auc, row.gini),
        )
        for row in metrics.collect()
    }
    dates = (window.train_date, window.fit_start, window.oot_start)
    config = (
        get_unique_label_definition(split_df),
        window.fit_months,
        window.oot_months,
        window.train_ratio,
    )
    card = (window.model_version, *dates, *config, astuple(params), splits)
    return create_literal_df(split_df.sparkSession, [card], MODEL_CARD_SCHEMA)


@dataclass(frozen=True)
class ModelRegistry:
    """Versioned model storage under `<path>/model=<name>`.

    Saving an existing name creates a new revision, committed by writing its model card last. While
    the save is in progress, or if it fails, scoring jobs keep loading the previous revision.
    """

    spark: SparkSession
    path: str

    def names(self) -> list[str]:
        """List the names of all models with a committed revision."""
        candidates = list_partition_values(self.spark, self.path, "model")
        return sorted(name for name in candidates if self._part(name, "card").newest())

    def save(self, name: str, model: DefaultRiskModel, card: DataFrame) -> None:
        """Register `model` as `name`, superseding any previous revision."""
        scaler_dir, trees_dir, card_dir = (
            self._part(name, artifact) for artifact in ("scaler", "trees", "card")
        )
        revision = max(scaler_dir.next_version(), trees_dir.next_version())
        run_concurrently(
            self.spark,
            partial(model.scaler.save, self.spark, scaler_dir.folder(revision)),
            partial(
                model.trees.write().session(self.spark).save, trees_dir.folder(revision)
            ),
        )
        card_dir.write(card.withColumn("model_version", lit(name)), revision)

    def load(self, name: str) -> DefaultRiskModel:
        """Load the scaler and tree ensemble registered as `name`."""
        revision = self._revision(name)
        scaler_path, trees_path = (
            self._part(name, artifact).folder(revision)
            for artifact in ("scaler", "trees")
        )
        reader = GBTClassificationModel.read().session(self.spark)
        return DefaultRiskModel(
            Scaler.load(self.spark, scaler_path), reader.load(trees_path)
        )

    def cards(self, *names: str) -> DataFrame:
        """Read the model cards for `names`, or for all models if none are given."""
        paths = [
            self._part(name, "card").folder(self._revision(name))
            for name in names or self.names()
        ]
        return self.spark.read.load(paths, "parquet", MODEL_CARD_SCHEMA)

    def choose(self, name: str) -> None:
        """Promote the registered model `name` to champion, preserving the promotion history."""
        history = VersionedDirectory(self.spark, f"{self.path}/chosen")
        history.write(self.cards(name), history.next_version())

    def chosen(self) -> str:
        """Return the name of the current champion model."""
        history = VersionedDirectory(self.spark, f"{self.path}/chosen")
        if (latest_version := history.newest()) is None:
            raise UnknownModelError(f"no model has been chosen in {self.path}")
        return history.read([latest_version]).first().model_version

    def _revision(self, name: str) -> int:
        revision = self._part(name, "card").newest()
        if revision is None:
            known_models = ", ".join(self.names()) or "none"
            raise UnknownModelError(
                f"no model {name!r} in {self.path}; known models: {known_models}"
            )
        return revision

    def _part(self, name: str, artifact: str) -> VersionedDirectory:
        return VersionedDirectory(
            self.spark, f"{self.path}/model={validate_model_name(name)}/{artifact}"
        )

"""Default risk model: gradient-boosted trees on standardised clickstream features."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit

from creditmart.modeling.dataset import SEED, content_hash
from creditmart.modeling.scaling import Scaler
from creditmart.operators.copies import number_duplicates
from creditmart.operators.ranks import assign_rank_bands
from creditmart.schemas import MEASURES
from creditmart.session import checkpoint, run_concurrently

# Each level of each tree runs two tasks per training partition. Small partitions cost more to
# schedule than to scan, so small inputs get only a few, enough for some parallelism. As the input
# grows, partitions reach the target size and then a maximum that fits well within executor memory.
# The partition count is independent of cluster size because partitioning affects the fitted model.
MIN_PARTITION_ROWS = 25_000
TARGET_PARTITION_ROWS = 250_000
MAX_PARTITION_ROWS = 1_000_000
SMALL_INPUT_PARTITIONS = 6
SOFT_MAX_PARTITIONS = 1000

# Converts `min_split_gain` to MLlib's gain, the reduction in a node's residual variance.
GAIN_UNIT = 0.01

# Smaller gains are floating-point error, which would make MLlib split even pure nodes.
NOISE_GAIN = 1e-12


@dataclass(frozen=True)
class Hyperparameters:
    """GBT hyperparameters. The `*_share` fields subsample rows per tree and columns per split."""

    trees: int = 25
    max_depth: int = 3
    learning_rate: float = 0.1
    row_share: float = 0.8
    column_share: float = 0.8
    min_leaf_weight: int = 5
    min_split_gain: float = 0.0


DEFAULT_HYPERPARAMETERS = Hyperparameters()


@dataclass(frozen=True)
class DefaultRiskModel:
    """A fitted GBT ensemble and its feature scaler."""

    scaler: Scaler
    trees: GBTClassificationModel

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add each row's probability of default. Scoring is stateless and supports streaming."""
        features_df = df.withColumn("features", self.scaler.vector())
        return predict(self.trees, features_df, output_col).drop("features")


@dataclass(frozen=True)
class TrainingData:
    """Checkpointed training rows (`label`, `fold`, `features`, `draw`), reusable across fits."""

    scaler: Scaler
    vectors: DataFrame
    row_count: int

    def at_most(self, max_rows: int | None) -> DataFrame:
        """Downsample to at most `max_rows`, stratified by label, keeping the lowest `draw`s."""
        if max_rows is None or self.row_count <= max_rows:
            return self.vectors
        fraction = max_rows / self.row_count
        banded = assign_rank_bands(
            self.vectors, ["draw"], ["label"], lambda n: [floor(n * fraction)]
        )
        return _repartition_for_training(
            banded.filter(col("band") == 0).drop("band"), max_rows
        )


def prepare_examples(
    train_df: DataFrame,
    features: Sequence[str] = MEASURES,
    categorical: Sequence[str] = (),
) -> TrainingData:
    """Fit a scaler on `train_df`, which needs `label` and `fold`, and checkpoint the scaled rows.

    Each row gets a sampling key, `draw`: a seeded hash of its content and its duplicate index.
    """
    row_count, scaler = run_concurrently(
        train_df.sparkSession,
        train_df.count,
        partial(Scaler.fit, train_df, features, categorical),
    )
    if not row_count:
        raise ValueError("there are no train rows to fit a model on")
    scaler = scaler.steadied()
    columns = ["label", "fold", *features, *categorical]
    numbered = number_duplicates(train_df.select(*columns))
    vectors = numbered.select(
        "label",
        "fold",
        scaler.vector().alias("features"),
        content_hash(numbered).alias("draw"),
    )
    return TrainingData(
        scaler, _repartition_for_training(vectors, row_count), row_count
    )


def _repartition_for_training(vectors: DataFrame, row_count: int) -> DataFrame:
    """Partition and sort using only `draw` and the row count, since MLlib samples by position.

    Checkpointing truncates the lineage, which hundreds of boosting stages would otherwise carry.
    """
    num_partitions = max(
        min(math.ceil(row_count / MIN_PARTITION_ROWS), SMALL_INPUT_PARTITIONS),
        min(math.ceil(row_count / TARGET_PARTITION_ROWS), SOFT_MAX_PARTITIONS),
        math.ceil(row_count / MAX_PARTITION_ROWS),
    )
    return checkpoint(
        vectors.repartition(num_partitions, "draw").sortWithinPartitions("draw")
    )


def fit_trees(
    vectors: DataFrame, params: Hyperparameters, seed: int = SEED
) -> GBTClassificationModel:
    """Fit a GBT classifier on `label` and `features` with log loss."""
    return GBTClassifier(
        maxIter=params.trees,
        maxDepth=params.max_depth,
        stepSize=params.learning_rate,
        subsamplingRate=params.row_share,
        featureSubsetStrategy=str(float(params.column_share)),
        minInstancesPerNode=params.min_leaf_weight,
        minInfoGain=max(params.min_split_gain * GAIN_UNIT, NOISE_GAIN),
        seed=seed,
    ).fit(vectors)


def truncate_ensemble(
    model: GBTClassificationModel, num_trees: int
) -> GBTClassificationModel:
    """Return a model containing only the first `num_trees` trees."""
    if num_trees == model.getNumTrees:
        return model
    # The constructor is only available on the JVM.
    gateway = SparkContext._gateway
    ml = gateway.jvm.org.apache.spark.ml
    trees = gateway.new_array(ml.regression.DecisionTreeRegressionModel, num_trees)
    weights = gateway.new_array(gateway.jvm.double, num_trees)
    trees[:], weights[:] = (
        list(model._java_obj.trees())[:num_trees],
        model.treeWeights[:num_trees],
    )
    dimensions = (model.numFeatures, model.numClasses)
    return GBTClassificationModel(
        ml.classification.GBTClassificationModel(model.uid, trees, weights, *dimensions)
    )


def predict(
    model: GBTClassificationModel, vectors: DataFrame, output_col: str
) -> DataFrame:
    """Add the positive-class probability to a DataFrame with a `features` column."""
    param_overrides = {
        model.rawPredictionCol: "",
        model.predictionCol: "",
        model.probabilityCol: output_col,
    }
    return model.transform(vectors, param_overrides).withColumn(
        output_col, vector_to_array(col(output_col))[1]
    )


def train_gbt(
    train_df: DataFrame,
    params: Hyperparameters = DEFAULT_HYPERPARAMETERS,
    features: Sequence[str] = MEASURES,
    categorical: Sequence[str] = (),
    seed: int = SEED,
) -> DefaultRiskModel:
    """Fit the scaler and GBT classifier on the training split."""
    training_data = prepare_examples(train_df, features, categorical)
    return DefaultRiskModel(
        training_data.scaler, fit_trees(training_data.vectors, params, seed)
    )


def batch_score(
    clickstream: DataFrame, model: DefaultRiskModel, model_name: str
) -> DataFrame:
    """Score each typed clickstream row and return it in the prediction store schema."""
    return model.score(clickstream, "model_predictions").select(
        "customer_id",
        "snapshot_date",
        lit(model_name).alias("model_name"),
        "model_predictions",
    )

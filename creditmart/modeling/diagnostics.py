"""Loss curves and feature importance for fitted default risk models."""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from creditmart.modeling.boosting import DefaultRiskModel
from creditmart.session import create_literal_df, run_concurrently

CURVE_SCHEMA = "split_name string, tree_count int, row_count bigint, log_loss double"
IMPORTANCE_SCHEMA = "feature_name string, importance double, rank_no int"


def compute_loss_curve(model: DefaultRiskModel, split_df: DataFrame) -> DataFrame:
    """Compute the mean log loss after each boosting iteration for every non-empty split."""

    def compute_split_curve(name: str, row_count: int) -> list[tuple]:
        losses = _staged_losses(model, split_df.filter(col("split_name") == name))
        return [
            (name, num_trees, row_count, loss)
            for num_trees, loss in enumerate(losses, 1)
        ]

    split_counts = split_df.groupBy("split_name").count().collect()
    curves = run_concurrently(
        split_df.sparkSession,
        *(partial(compute_split_curve, *row) for row in split_counts)
    )
    points = [point for curve in curves for point in curve]
    return create_literal_df(split_df.sparkSession, points, CURVE_SCHEMA)


def feature_importance(model: DefaultRiskModel, train_df: DataFrame) -> DataFrame:
    """Rank features by their share of the training log loss reduction; ties keep feature order.

    Each tree's loss reduction is attributed to its splits in proportion to gain. MLlib's built-in
    importance ignores tree weights, so weak, noisy splits in later trees can outweigh strong ones.
    """
    base_rate = train_df.agg(avg("label")).first()[0]
    baseline_loss = -sum(
        prob * math.log(prob) for prob in (base_rate, 1 - base_rate) if prob
    )
    reductions = np.maximum(
        -np.diff([baseline_loss, *_staged_losses(model, train_df)]), 0
    )
    gains = reductions @ np.array(
        [tree.featureImportances.toArray() for tree in model.trees.trees]
    )
    importances = gains / gains.sum() if gains.any() else gains
    ranked = sorted(
        zip(model.scaler.features, importances.tolist()), key=lambda pair: -pair[1]
    )
    rows = [
        (name, importance, rank) for rank, (name, importance) in enumerate(ranked, 1)
    ]
    return create_literal_df(train_df.sparkSession, rows, IMPORTANCE_SCHEMA)


def _staged_losses(model: DefaultRiskModel, df: DataFrame) -> list[float]:
    """Compute the mean log loss after each boosting iteration in a single pass over `df`."""
    vectors = df.select("label", model.scaler.vector().alias("features"))
    # MLlib reports the deviance, which is twice the log loss.
    return [deviance / 2 for deviance in model.trees.evaluateEachIteration(vectors)]

"""Random hyperparameter search for the default risk model, with stratified cross-validation."""

import itertools
import random
from collections import ChainMap, defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial
from statistics import fmean
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from creditmart.functions.common import flag
from creditmart.modeling.boosting import (
    DefaultRiskModel,
    Hyperparameters,
    truncate_ensemble,
    fit_trees,
    predict,
    prepare_examples,
)
from creditmart.modeling.evaluation import auc_per_score
from creditmart.schemas import MEASURES
from creditmart.session import create_literal_df, run_concurrently

Metric = Literal["auc", "balanced_accuracy"]

SEARCH_SEED = 42

# Candidate values for each hyperparameter.
SEARCH_SPACE = {
    "trees": (25, 50),
    "max_depth": (2, 3),
    "learning_rate": (0.01, 0.1),
    "row_share": (0.6, 0.8),
    "column_share": (0.6, 0.8),
    "min_leaf_weight": (1, 3, 5),
    "min_split_gain": (0.0, 0.1),
}

HYPERPARAMETER_SCHEMA = (
    "trees int, max_depth int, learning_rate double, row_share double, column_share double, "
    "min_leaf_weight int, min_split_gain double"
)


@dataclass(frozen=True)
class SearchResult:
    """The `trials` table, the `best` hyperparameters, and the `model` refitted with them."""

    trials: DataFrame
    best: Hyperparameters
    model: DefaultRiskModel


def draw_settings(
    count: int, space: Mapping[str, Sequence] = SEARCH_SPACE, seed: int = SEARCH_SEED
) -> list[Hyperparameters]:
    """Sample up to `count` distinct hyperparameter combinations from `space`.

    Each sample is paired with every tree count, since one fit scores them all. `min_split_gain`
    matters least, so it is assigned round-robin; a sample only gets another value once the rest of
    the grid is exhausted.
    """
    base_space = dict(space)
    tree_counts = base_space.pop("trees", [Hyperparameters.trees])
    gains = base_space.pop("min_split_gain", [Hyperparameters.min_split_gain])
    grid = [
        dict(zip(base_space, values))
        for values in itertools.product(*base_space.values())
    ]
    random.Random(seed).shuffle(grid)
    candidates = (
        Hyperparameters(
            trees=num_trees, min_split_gain=gains[(i + offset) % len(gains)], **values
        )
        for offset in range(len(gains))
        for i, values in enumerate(grid)
        for num_trees in tree_counts
    )
    return list(itertools.islice(candidates, count))


def random_search_cv(
    train_df: DataFrame,
    candidates: Sequence[Hyperparameters],
    metric: Metric = "auc",
    features: Sequence[str] = MEASURES,
    max_trial_rows: int | None = None,
    parallelism: int = 8,
) -> SearchResult:
    """Cross-validate each candidate on the folds of `train_df` and refit the best one.

    Folds missing a class are excluded from the mean score. Ties go to the earliest trial. Trials
    use all rows unless `max_trial_rows` limits them to a stratified sample based on a seeded hash.
    Candidates that differ only in tree count share one fit of the largest ensemble and one scoring
    pass over the validation fold.
    """
    if not candidates:
        raise ValueError("there are no settings to search")
    spark = train_df.sparkSession
    training_data = prepare_examples(train_df, features)
    sampled_df = training_data.at_most(max_trial_rows)
    folds = _usable_folds(sampled_df)
    param_groups = defaultdict(set)
    # Schedule the most expensive fits first to avoid stragglers.
    for params in sorted(
        candidates, key=lambda params: -params.trees * params.max_depth
    ):
        param_groups[_without_tree_count(params)].add(params)
    fit_tasks = [
        partial(_score_fold, sampled_df, training_data.vectors, group, fold, metric)
        for group, fold in itertools.product(param_groups.values(), folds)
    ]
    fold_scores = ChainMap(*run_concurrently(spark, *fit_tasks, at_once=parallelism))
    scores = [
        fmean(fold_scores[params, fold] for fold in folds) if folds else None
        for params in candidates
    ]
    best_index = scores.index(max(scores)) if folds else 0
    model = DefaultRiskModel(
        training_data.scaler, fit_trees(training_data.vectors, candidates[best_index])
    )

    rows = [
        (
            index + 1,
            *astuple(params),
            training_data.row_count,
            score,
            int(index == best_index),
        )
        for index, (params, score) in enumerate(zip(candidates, scores))
    ]
    schema = f"trial int, {HYPERPARAMETER_SCHEMA}, train_rows bigint, cv_{metric} double, is_best int"
    return SearchResult(
        create_literal_df(spark, rows, schema), candidates[best_index], model
    )


def _usable_folds(vectors: DataFrame) -> list[int]:
    """Return the folds that contain both classes and leave at least one other fold for training."""
    num_classes = dict(vectors.groupBy("fold").agg(count_distinct("label")).collect())
    return [
        fold
        for fold in sorted(num_classes)
        if num_classes[fold] == 2 and len(num_classes) > 1
    ]


def _without_tree_count(params: Hyperparameters) -> Hyperparameters:
    return replace(params, trees=0)


def _score_fold(
    fitting: DataFrame,
    vectors: DataFrame,
    alike: Collection[Hyperparameters],
    fold: int,
    metric: Metric,
) -> dict[tuple[Hyperparameters, int], float]:
    """Score the `alike` candidates, which differ only in tree count, on one `fold` of `vectors`."""
    is_validation = col("fold") == fold
    full_model = fit_trees(
        fitting.filter(~is_validation), max(alike, key=lambda params: params.trees)
    )

    params_by_col = {f"score_{params.trees}": params for params in alike}
    scored_df = vectors.filter(is_validation)
    for score_col, params in params_by_col.items():
        scored_df = predict(
            truncate_ensemble(full_model, params.trees), scored_df, score_col
        )
        if metric == "balanced_accuracy":
            # The ROC AUC of binary predictions equals their balanced accuracy.
            scored_df = scored_df.withColumn(score_col, flag(col(score_col) > 0.5))
    metric_rows = auc_per_score(scored_df, "fold", list(params_by_col)).collect()
    return {(params_by_col[row.score_name], fold): row.auc for row in metric_rows}

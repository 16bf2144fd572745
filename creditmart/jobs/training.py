"""Train models on labels and clickstream features and save them to the model registry."""

import logging
import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit

from creditmart.datamart import Datamart
from creditmart.modeling.bank import build_model_card
from creditmart.modeling.boosting import (
    DEFAULT_HYPERPARAMETERS,
    Hyperparameters,
    train_gbt,
)
from creditmart.modeling.dataset import (
    TrainingWindow,
    get_unique_label_definition,
    stratified_split,
    train_rows,
    build_training_set,
)
from creditmart.modeling.evaluation import auc_gini
from creditmart.modeling.search import Metric, draw_settings, random_search_cv
from creditmart.session import create_literal_df, run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TuningConfig:
    """Hyperparameter search options: trial count, ranking metric and optional row cap per trial."""

    trials: int = 100
    metric: Metric = "auc"
    max_trial_rows: int | None = None


def run_training(
    mart: Datamart,
    clickstream: DataFrame,
    window: TrainingWindow,
    tuning: TuningConfig = TuningConfig(),
) -> DataFrame:
    """Tune, evaluate and register a model on the stored labels. Returns one row per split.

    The job fails if the window contains more than one label definition, or if the model reloaded
    from the registry does not reproduce the recorded out-of-time AUC.
    """
    return _tune_and_register(
        mart, _load_and_split_dataset(mart, clickstream, window), window, tuning
    )


def challenge_model(
    mart: Datamart,
    clickstream: DataFrame,
    incumbent: str,
    window: TrainingWindow,
    tuning: TuningConfig = TuningConfig(),
) -> DataFrame:
    """Train a challenger, compare it with the `incumbent`, and record the champion in the registry.

    Both are loaded by name and evaluated on the challenger's out-of-time holdout, which neither was
    trained on. Promotion requires a strictly higher AUC. Returns one row per model.
    """
    challenger = window.model_version
    if challenger == incumbent:
        raise ValueError(
            f"a challenger trained at {window.train_date} would replace {incumbent}"
        )
    if mart.models.cards(incumbent).first().oot_start_date > window.oot_start:
        raise ValueError(
            f"{incumbent} has learned from the holdout that starts {window.oot_start}"
        )
    split = _load_and_split_dataset(mart, clickstream, window)
    _tune_and_register(mart, split, window, tuning)

    eval_tasks = (
        partial(reloaded_oot_auc, mart, name, split) for name in (incumbent, challenger)
    )
    incumbent_auc, challenger_auc = run_concurrently(mart.spark, *eval_tasks)
    should_promote = challenger_auc is not None and challenger_auc > incumbent_auc
    mart.models.choose(challenger if should_promote else incumbent)

    holdout = split.filter(col("period_name") == "oot")
    holdout_counts = holdout.agg(count("*"), count_if(col("label") == 1)).first()
    comparison = create_literal_df(
        mart.spark,
        [
            (
                "incumbent",
                incumbent,
                *holdout_counts,
                incumbent_auc,
                int(not should_promote),
            ),
            (
                "challenger",
                challenger,
                *holdout_counts,
                challenger_auc,
                int(should_promote),
            ),
        ],
        "model_role string, model_version string, "
        "holdout_rows long, holdout_bad_rows long, holdout_auc double, is_chosen int",
    )
    return comparison.join(
        mart.models.cards(incumbent, challenger), "model_version"
    ).select(
        *comparison.columns[:2],
        *("label_def", "fit_months", "oot_months", "train_ratio"),
        *map(_get_split_row_count, ("train", "test")),
        "setting.min_split_gain",
        *comparison.columns[2:],
    )


def _load_and_split_dataset(
    mart: Datamart, clickstream: DataFrame, window: TrainingWindow
) -> DataFrame:
    label_dates = [
        day for day in mart.labels.dates() if window.fit_start <= day <= window.oot_end
    ]
    if not label_dates:
        raise ValueError(
            f"{mart.labels.path} has no date in {window.fit_start}..{window.oot_end}"
        )
    labels = mart.labels.read(label_dates)
    log.info(
        "training on %s labels of %d dates",
        get_unique_label_definition(labels),
        len(label_dates),
    )
    return stratified_split(
        build_training_set(labels, clickstream, window), window.train_ratio
    )


def _tune_and_register(
    mart: Datamart, split: DataFrame, window: TrainingWindow, tuning: TuningConfig
) -> DataFrame:
    search = random_search_cv(
        train_rows(split),
        draw_settings(tuning.trials),
        tuning.metric,
        max_trial_rows=tuning.max_trial_rows,
    )
    name = window.model_version
    mart.models.save(
        name, search.model, build_model_card(search.model, search.best, split, window)
    )
    log.info("registered %s with %s", name, search.best)

    card = mart.models.cards(name)
    recorded_auc = card.select(col("splits")["oot"]["auc"]).first()[0]
    reloaded_auc = reloaded_oot_auc(mart, name, split)
    if recorded_auc is not None and not math.isclose(
        recorded_auc, reloaded_auc, abs_tol=1e-12
    ):
        raise RuntimeError(
            f"{name} gave an out-of-time AUC of {recorded_auc}, but {reloaded_auc} reloaded"
        )
    return card.select(
        "model_version", explode("splits").alias("split_name", "figures")
    ).select("split_name", "model_version", "figures.*")


def register_model(
    mart: Datamart,
    split: DataFrame,
    window: TrainingWindow,
    params: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> str:
    """Fit a model with `params` on the train rows of `split`, register it, and return its name."""
    model = train_gbt(train_rows(split), params)
    mart.models.save(
        window.model_version, model, build_model_card(model, params, split, window)
    )
    return window.model_version


def reloaded_oot_auc(mart: Datamart, name: str, split: DataFrame) -> float | None:
    """Load a registered model and return its out-of-time AUC, or None if a class is missing."""
    scored_df = mart.models.load(name).score(split.filter(col("period_name") == "oot"))
    metrics = auc_gini(scored_df, ["period_name"]).collect()
    return metrics[0].auc if metrics else None


def list_models(mart: Datamart) -> DataFrame:
    """Return one row per registered model with its dates, split sizes and out-of-time AUC."""
    return mart.models.cards().select(
        "model_version",
        "train_date",
        "fit_start_date",
        "oot_start_date",
        *map(_get_split_row_count, ("train", "test", "oot")),
        col("splits")["oot"]["auc"].alias("auc_oot"),
    )


def _get_split_row_count(name: str) -> Column:
    return coalesce(col("splits")[name]["row_count"], lit(0)).alias(f"{name}_rows")

"""Training, tuning, evaluation and scoring queries for the default risk model."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditmart.analysis.distributions import compute_population_stability
from creditmart.datamart import Datamart
from creditmart.jobs import applications, training
from creditmart.jobs.scoring import score_dates
from creditmart.modeling import boosting, dataset, diagnostics, evaluation
from creditmart.modeling.logistic import fit_odds_ratios
from creditmart.modeling.scaling import Scaler
from creditmart.modeling.search import draw_settings, random_search_cv
from creditmart.queries.inputs import RUN_DATES, TRAINING_WINDOW, Inputs
from creditmart.schemas import MEASURES
from creditmart.session import create_literal_df, materialize, run_concurrently

SPLIT_COLUMNS = (
    "loan_id",
    "customer_id",
    "snapshot_date",
    "label",
    "period_name",
    "split_name",
)
RETRAINING_DATES = (date(2024, 6, 1), date(2024, 9, 1), date(2024, 12, 1))
CHALLENGER_WINDOW = dataset.TrainingWindow(
    RETRAINING_DATES[-1], fit_months=9, oot_months=3, train_ratio=0.75
)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training window with their clickstream measures and period."""
    return _build_training_set(Inputs(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split and cross-validation fold assigned to each row of the training set."""
    return _build_split(Inputs(spark, data_dir)).select(*SPLIT_COLUMNS, "fold")


def split_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and default rate of the train, test and out-of-time splits."""
    return dataset.split_stats(_build_split(Inputs(spark, data_dir)))


def standard_scale(
    spark: SparkSession, data_dir: str, fit_on: str = "train_test"
) -> DataFrame:
    """Fit a scaler on period `fit_on`, save it for scoring, and standardise the training set."""
    training_df = _build_training_set(Inputs(spark, data_dir))
    scaler = Scaler.fit(training_df.filter(col("period_name") == fit_on), MEASURES)
    scaler.save(spark, Datamart.scratch(spark).path("scaler"))
    return scaler.transform(training_df).drop("label_def")


def auc_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC and Gini per period, treating each clickstream measure as a score."""
    return evaluation.auc_per_score(
        _build_training_set(Inputs(spark, data_dir)), "period_name", MEASURES
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised logistic regression on standardised measures and return its odds ratios."""
    train_test_df = _build_training_set(Inputs(spark, data_dir)).filter(
        col("period_name") == "train_test"
    )
    fit_df = materialize(train_test_df.select("label", *MEASURES))
    return fit_odds_ratios(fit_df, Scaler.fit(fit_df, MEASURES))


def train_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the GBT model with the standard hyperparameters and score all three splits."""
    split_df, model = _fit_standard_model(spark, data_dir)
    return model.score(split_df).select(*SPLIT_COLUMNS, "probability")


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's log loss on each split after every boosting iteration."""
    split_df, model = _fit_standard_model(spark, data_dir)
    return diagnostics.compute_loss_curve(model, split_df)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the clickstream measures by feature importance."""
    split_df, model = _fit_standard_model(spark, data_dir)
    return diagnostics.feature_importance(model, dataset.train_rows(split_df))


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's gains table on the out-of-time loans."""
    split_df, model = _fit_standard_model(spark, data_dir)
    scored_oot_df = model.score(split_df.filter(col("period_name") == "oot"))
    return evaluation.gains_table(scored_oot_df, by="period_name").drop("period_name")


def hyperparameter_search(
    spark: SparkSession, data_dir: str, trials: int = 10
) -> DataFrame:
    """Run a cross-validated random search, refit the best model, and return the trial results."""
    train_df = dataset.train_rows(_build_split(Inputs(spark, data_dir)))
    return random_search_cv(train_df, draw_settings(trials)).trials.drop(
        "min_split_gain"
    )


def training_job(spark: SparkSession, data_dir: str, trials: int = 10) -> DataFrame:
    """Write the label store, then tune, evaluate and register a model from it."""
    inputs = Inputs(spark, data_dir)
    mart = Datamart.scratch(spark)
    mart.labels.write(inputs.labels, RUN_DATES)
    tuning_config = training.TuningConfig(trials)
    return training.run_training(
        mart, inputs.raw_clickstream, TRAINING_WINDOW, tuning_config
    )


def model_promotion(spark: SparkSession, data_dir: str, trials: int = 10) -> DataFrame:
    """Register the standard model, train a challenger on a later window, and select the winner."""
    inputs = Inputs(spark, data_dir)
    mart = Datamart.scratch(spark)
    champion_name, _ = run_concurrently(
        spark,
        partial(register_standard_model, mart, inputs),
        partial(mart.labels.write, inputs.labels, RUN_DATES),
    )
    return training.challenge_model(
        mart,
        inputs.raw_clickstream,
        champion_name,
        CHALLENGER_WINDOW,
        training.TuningConfig(trials),
    )


def application_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a default risk model on features as of loan origination, then score every loan."""
    inputs = Inputs(spark, data_dir)
    mart = Datamart.scratch(spark)
    applications_df = applications.build_application_dataset(
        inputs.loans, inputs.sources, TRAINING_WINDOW
    )
    model_name = applications.train_application_model(
        mart, applications_df, TRAINING_WINDOW
    )
    return applications.score_applications(mart, applications_df, model_name)


def model_bank_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a model per retraining date and list each version with its OOT AUC after reload."""
    inputs = Inputs(spark, data_dir)
    mart = Datamart.scratch(spark)

    def retrain(window: dataset.TrainingWindow) -> tuple[str, float | None]:
        split_df = _build_split(inputs, window)
        model_name = training.register_model(mart, split_df, window)
        return model_name, training.reloaded_oot_auc(mart, model_name, split_df)

    tasks = [
        partial(retrain, dataset.TrainingWindow(train_date))
        for train_date in RETRAINING_DATES
    ]
    reloaded_auc_df = create_literal_df(
        spark,
        run_concurrently(spark, *tasks),
        "model_version string, reloaded_auc_oot double",
    )
    return training.list_models(mart).join(reloaded_auc_df, "model_version")


def score_snapshot(
    spark: SparkSession, data_dir: str, snapshot_date: date = TRAINING_WINDOW.train_date
) -> DataFrame:
    """Register the standard model, then load it by name and score one snapshot date."""
    inputs = Inputs(spark, data_dir)
    mart = Datamart.scratch(spark)
    model_name = register_standard_model(mart, inputs)
    return score_dates(mart, inputs.raw_clickstream, [snapshot_date], model_name)


def scoring_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the standard model, then backfill the prediction store for every run date."""
    inputs = Inputs(spark, data_dir)
    mart = Datamart.scratch(spark)
    model_name = register_standard_model(mart, inputs)
    return score_dates(mart, inputs.raw_clickstream, RUN_DATES, model_name)


def model_backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prediction and label stores, then backtest the predictions by month."""
    inputs = Inputs(spark, data_dir)
    mart = Datamart.scratch(spark)
    model_name, labels_df = run_concurrently(
        spark,
        partial(register_standard_model, mart, inputs),
        partial(mart.labels.write, inputs.labels, RUN_DATES),
    )
    predictions_df = score_dates(mart, inputs.raw_clickstream, RUN_DATES, model_name)
    return evaluation.backtest_by_month(predictions_df, labels_df, TRAINING_WINDOW)


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly population stability index (PSI) of predictions against the fit period.

    Unlike a backtest, this needs no labels, so it covers every scored customer.
    """
    predictions_df = scoring_backfill(spark, data_dir)
    psi_df = compute_population_stability(
        predictions_df, ["model_predictions"], TRAINING_WINDOW.fit_period
    )
    return psi_df.select("snapshot_date", "row_count", "psi")


def register_standard_model(mart: Datamart, inputs: Inputs) -> str:
    """Fit and register a model with the standard hyperparameters and window; return its name."""
    return training.register_model(mart, _build_split(inputs), TRAINING_WINDOW)


def _build_training_set(
    inputs: Inputs, window: dataset.TrainingWindow = TRAINING_WINDOW
) -> DataFrame:
    return dataset.build_training_set(inputs.labels, inputs.raw_clickstream, window)


def _build_split(
    inputs: Inputs, window: dataset.TrainingWindow = TRAINING_WINDOW
) -> DataFrame:
    return dataset.stratified_split(
        _build_training_set(inputs, window), window.train_ratio
    )


def _fit_standard_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, boosting.DefaultRiskModel]:
    split_df = _build_split(Inputs(spark, data_dir))
    return split_df, boosting.train_gbt(dataset.train_rows(split_df))

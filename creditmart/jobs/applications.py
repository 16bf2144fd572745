"""Application scoring: predict default risk from point-in-time features as of the loan start."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from creditmart.datamart import Datamart
from creditmart.features.loans import DEFAULT_DPD, DEFAULT_MOB, format_label_name
from creditmart.modeling.bank import validate_model_name, build_model_card
from creditmart.modeling.boosting import (
    DEFAULT_HYPERPARAMETERS,
    Hyperparameters,
    train_gbt,
)
from creditmart.modeling.dataset import TrainingWindow, train_rows
from creditmart.plans import customers
from creditmart.schemas import MEASURES
from creditmart.session import materialize
from creditmart.sources.raw import SourceCatalog

CATEGORICAL_COLUMNS = ("occupation", "credit_mix")
NUMERIC_PROFILE_COLUMNS = ("annual_income", "outstanding_debt")
SCORE_COLUMNS = (
    *("loan_id", "customer_id", "loan_start_date", "label", "period_name"),
    *("attributes_date", "financials_date", "clickstream_date"),
    *CATEGORICAL_COLUMNS,
    *NUMERIC_PROFILE_COLUMNS,
    "probability",
)


def build_application_dataset(
    loans: DataFrame,
    sources: SourceCatalog,
    window: TrainingWindow,
    dpd: int = DEFAULT_DPD,
    mob: int = DEFAULT_MOB,
) -> DataFrame:
    """Materialize one row per loan with its features, label and label period (or 'unlabelled')."""
    label_date = col("label_date")
    period = when(label_date.isNull(), "unlabelled").otherwise(
        window.period_of(label_date)
    )
    applications = customers.build_applications(loans, dpd, mob).withColumns(
        {"period_name": period, "label_def": lit(format_label_name(dpd, mob))}
    )
    histories = sources.tables(
        "customer_attributes", "customer_financials", "clickstream"
    )
    return materialize(
        customers.join_features_at_loan_start(applications, *histories.values())
    )


def train_application_model(
    mart: Datamart,
    df: DataFrame,
    window: TrainingWindow,
    params: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> str:
    """Train on all loans in the training period, register the model, and return its name."""
    period = col("period_name")
    split = df.filter(period.isin("train_test", "oot")).withColumns(
        {"split_name": when(period == "oot", "oot").otherwise("train"), "fold": lit(0)}
    )
    model = train_gbt(
        train_rows(split),
        params,
        (*NUMERIC_PROFILE_COLUMNS, *MEASURES),
        CATEGORICAL_COLUMNS,
    )
    card = build_model_card(model, params, split, replace(window, train_ratio=1.0))
    name = f"application_model_{window.train_date:%Y_%m_%d}"
    mart.models.save(name, model, card)
    return name


def score_applications(mart: Datamart, df: DataFrame, model_name: str) -> DataFrame:
    """Score every loan, overwrite this model's previous scores, and return the stored table."""
    scores = mart.models.load(model_name).score(df).select(*SCORE_COLUMNS)
    return mart.replace_table(
        f"gold/application_scores/{validate_model_name(model_name)}", scores
    )

"""Point-in-time customer views: the latest state, or the state at loan origination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from creditmart.features.loans import (
    DEFAULT_DPD,
    DEFAULT_MOB,
    build_default_labels,
    is_delinquent,
)
from creditmart.functions.common import flag
from creditmart.functions.parsing import parse_income, parse_number
from creditmart.operators.cleaning import conform_to_schema
from creditmart.operators.filters import filter_not_null
from creditmart.operators.versions import join_as_of, join_latest_versions
from creditmart.schemas import ATTRIBUTES, CLICKSTREAM, FINANCIALS, MEASURES


def latest_profiles(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Return one row per customer with their latest attributes and latest credit profile."""
    histories = _build_profile_histories(attributes, financials)
    return join_latest_versions(histories, "customer_id").select(
        "customer_id", *_profile_columns()
    )


def application_features(
    loans: DataFrame,
    attributes: DataFrame,
    financials: DataFrame,
    clickstream: DataFrame,
    dpd: int = DEFAULT_DPD,
    mob: int = DEFAULT_MOB,
) -> DataFrame:
    """Build labels from the silver ledger and join raw source features as of each loan's start.

    Only features available at the time of the lending decision are included.
    """
    labels_df = build_default_labels(loans, dpd, mob, keep=("loan_start_date",))
    base_df = labels_df.select(
        "loan_id", "customer_id", "loan_start_date", "snapshot_date", "label"
    )
    return join_features_at_loan_start(base_df, attributes, financials, clickstream)


def build_applications(
    loans: DataFrame, dpd: int = DEFAULT_DPD, mob: int = DEFAULT_MOB
) -> DataFrame:
    """Aggregate the silver ledger per loan, with its maximum `label` and earliest `label_date`.

    Both are null if the loan has no row at `mob`. Conflicting rows resolve to the earliest start
    date and the greatest customer ID.
    """
    is_observed = col("mob") == mob
    return (
        filter_not_null(loans, "loan_id")
        .groupBy("loan_id")
        .agg(
            F.max("customer_id").alias("customer_id"),
            F.min("loan_start_date").alias("loan_start_date"),
            F.max(when(is_observed, flag(is_delinquent(dpd)))).alias("label"),
            F.min(when(is_observed, col("snapshot_date"))).alias("label_date"),
        )
    )


def join_features_at_loan_start(
    df: DataFrame, attributes: DataFrame, financials: DataFrame, clickstream: DataFrame
) -> DataFrame:
    """Join customer features from the raw sources as of each row's `loan_start_date`."""
    histories = _build_profile_histories(attributes, financials)
    histories["clickstream"] = conform_to_schema(clickstream, CLICKSTREAM)
    return join_as_of(df, "customer_id", "loan_start_date", histories).select(
        *df.columns,
        *_profile_columns(),
        col("clickstream.snapshot_date").alias("clickstream_date"),
        *(f"clickstream.{name}" for name in MEASURES),
    )


def _build_profile_histories(
    attributes: DataFrame, financials: DataFrame
) -> dict[str, DataFrame]:
    return {
        "attributes": conform_to_schema(attributes, ATTRIBUTES),
        "financials": conform_to_schema(financials, FINANCIALS),
    }


def _profile_columns() -> list[Column]:
    return [
        col("attributes.snapshot_date").alias("attributes_date"),
        col("attributes.occupation"),
        col("financials.snapshot_date").alias("financials_date"),
        parse_income(col("financials.annual_income")).alias("annual_income"),
        parse_number(col("financials.outstanding_debt")).alias("outstanding_debt"),
        col("financials.credit_mix"),
    ]

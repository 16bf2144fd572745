"""Queries for the default label store, label definition analysis and related features."""

from pyspark.sql import DataFrame, SparkSession

from creditmart.analysis import labels
from creditmart.datamart import Datamart
from creditmart.features.loans import build_default_labels
from creditmart.jobs.labels import backfill_labels
from creditmart.plans import bronze, customers
from creditmart.queries.inputs import LAST_RUN_DATE, MATURED_BEFORE, RUN_DATES, Inputs

HEALTH_SCORES = (
    "financial_stress_score",
    "credit_diversity_score",
    "payment_reliability_score",
)


def label_store_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the bronze ledger, silver ledger and label store for every run date."""
    return backfill_labels(
        Datamart.scratch(spark), Inputs(spark, data_dir).raw_ledger, RUN_DATES
    )


def bad_rate_by_mob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of matured loans that are delinquent at each month on book."""
    return labels.bad_rate_by_mob(Inputs(spark, data_dir).loans, MATURED_BEFORE)


def label_definition_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nine label definitions by how well they predict the outcome at installment 10."""
    return labels.evaluate_label_definitions(
        Inputs(spark, data_dir).loans, MATURED_BEFORE
    )


def ever_delinquent_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each loan was delinquent at MOB 6 and whether it ever was by MOB 6."""
    return labels.flag_ever_delinquent(Inputs(spark, data_dir).loans)


def dpd_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between arrears-based and schedule-based days past due."""
    history_df = bronze.ledger_history(
        Inputs(spark, data_dir).raw_ledger, LAST_RUN_DATE
    )
    return labels.compare_delinquency_definitions(history_df)


def label_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans whose month-start and month-end labels differ."""
    inputs = Inputs(spark, data_dir)
    return labels.reconcile_labels(
        inputs.labels, build_default_labels(inputs.month_end_loans)
    )


def label_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels per month that have features in each source."""
    inputs = Inputs(spark, data_dir)
    clickstream_df = bronze.clickstream(inputs.raw_clickstream, RUN_DATES)
    return labels.compute_feature_coverage(
        inputs.labels, clickstream_df, inputs.raw_attributes, inputs.raw_financials
    )


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by age bucket, occupation and credit mix."""
    inputs = Inputs(spark, data_dir)
    return labels.default_rate_by_segment(
        inputs.labels, inputs.attributes, inputs.financials
    )


def approx_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly AUC of each heuristic financial score against the default label.

    The exact AUC is returned as the estimate: it costs little more and is robust to outliers.
    """
    inputs = Inputs(spark, data_dir)
    metrics_df = labels.compute_profile_score_auc(
        inputs.labels, inputs.extended_financials, HEALTH_SCORES
    )
    return metrics_df.withColumnRenamed("auc", "auc_estimate").drop("gini")


def application_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each label to point-in-time customer features as of loan origination."""
    inputs = Inputs(spark, data_dir)
    return customers.application_features(
        inputs.loans,
        inputs.raw_attributes,
        inputs.raw_financials,
        inputs.raw_clickstream,
    )


def latest_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest attributes and credit profile for each customer."""
    inputs = Inputs(spark, data_dir)
    return customers.latest_profiles(inputs.raw_attributes, inputs.raw_financials)

"""Queries that build the month-end silver tables, feature store and label store."""

from pyspark.sql import DataFrame, SparkSession

from creditmart.datamart import Datamart
from creditmart.features.loans import build_default_labels
from creditmart.jobs.monthly import TABLES, backfill_monthly
from creditmart.queries.inputs import MONTH_END_RUN_DATES, Inputs
from creditmart.sources.raw import SourceCatalog


def monthly_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full month-end job and return one feature row per loan and month."""
    return backfill_monthly(
        Datamart.scratch(spark), SourceCatalog(spark, data_dir), MONTH_END_RUN_DATES
    )


def monthly_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write default labels derived from each loan's month-end snapshot."""
    labels_df = build_default_labels(Inputs(spark, data_dir).month_end_loans)
    return Datamart.scratch(spark).monthly_labels.write(labels_df, MONTH_END_RUN_DATES)


def monthly_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each loan's latest snapshot per month, with delinquency columns."""
    return _write_silver_table(spark, data_dir, "ledger")


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write web activity aggregated by customer and month."""
    return _write_silver_table(spark, data_dir, "activity")


def monthly_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's latest age, income and credit score per month."""
    return _write_silver_table(spark, data_dir, "attributes")


def monthly_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's latest balance sheet per month, with net worth and savings rate."""
    return _write_silver_table(spark, data_dir, "financials")


def _write_silver_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    source_name, aggregate, enrich = TABLES[name]
    silver_df = enrich(
        aggregate(
            SourceCatalog(spark, data_dir).table(source_name), MONTH_END_RUN_DATES
        )
    )
    return (
        Datamart.scratch(spark)
        .monthly_silver[name]
        .write(silver_df, MONTH_END_RUN_DATES)
    )

"""Loan portfolio reports."""

from pyspark.sql import DataFrame, SparkSession

from creditmart.analysis import portfolio
from creditmart.plans import bronze, silver
from creditmart.queries.inputs import LAST_RUN_DATE, RUN_DATES, Inputs


def mob_values_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct months-on-book values for each run date."""
    return portfolio.list_months_on_book(Inputs(spark, data_dir).loans)


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current and cumulative bad rates by origination month and month on book."""
    return portfolio.vintage_curves(Inputs(spark, data_dir).loans)


def roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month transition rates between delinquency buckets."""
    return portfolio.roll_rates(Inputs(spark, data_dir).loans)


def delinquency_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the delinquency distribution twelve months ahead from the last run date."""
    return portfolio.project_delinquency(Inputs(spark, data_dir).loans, LAST_RUN_DATE)


def ledger_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans whose ledger history has gaps or inconsistencies."""
    return portfolio.find_continuity_issues(Inputs(spark, data_dir).loans)


def portfolio_risk_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer count, balance and loan health by risk level and run date."""
    ledger_df = bronze.ledger(Inputs(spark, data_dir).raw_ledger, RUN_DATES)
    return portfolio.summarize_risk_by_month(silver.ledger_extended(ledger_df))


def customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan exposure by customer and run date, with the worst recent delinquency."""
    return portfolio.customer_exposure(Inputs(spark, data_dir).loans)

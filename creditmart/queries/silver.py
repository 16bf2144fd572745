"""Queries that build individual silver tables directly from their sources."""

from pyspark.sql import DataFrame, SparkSession

from creditmart.datamart import Datamart
from creditmart.plans import bronze, silver
from creditmart.plans.gold import PERSONAL_IDENTIFIERS
from creditmart.queries.inputs import LAST_RUN_DATE, RUN_DATES, Inputs
from creditmart.schemas import FINANCIALS

FINANCIAL_FEATURES = (
    "debt_to_income",
    "payment_to_income",
    "disposable_income",
    "does_min_payment",
    "payment_behaviour_score",
    "num_loan_types",
    "credit_mix_score",
)
HEALTH_FIGURES = (
    "loan_amt",
    "installment_num",
    "overdue_amt",
    "balance",
    "installments_missed",
    "financial_stress_score",
    "credit_diversity_score",
    "payment_reliability_score",
)


def silver_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed ledger for every run date, with months on book and days past due."""
    return Datamart.scratch(spark).silver_ledger.write(
        Inputs(spark, data_dir).loans, RUN_DATES
    )


def silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clickstream for every run date, with missing values imputed and totals added."""
    clickstream_df = Inputs(spark, data_dir).clicks
    return Datamart.scratch(spark).silver_clickstream.write(clickstream_df, RUN_DATES)


def silver_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer attributes for every run date, with ages imputed and occupations encoded."""
    attributes_df = Inputs(spark, data_dir).attributes
    return Datamart.scratch(spark).silver_attributes.write(attributes_df, RUN_DATES)


def silver_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write credit profiles for every run date and return their cleaned source columns."""
    financials_df = Inputs(spark, data_dir).financials
    written_df = Datamart.scratch(spark).silver_financials.write(
        financials_df, RUN_DATES
    )
    return written_df.select(
        *FINANCIALS.names, "processing_date", "credit_history_months"
    )


def silver_financial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return affordability ratios and behaviour scores per customer and run date."""
    financials_df = Inputs(spark, data_dir).financials
    return financials_df.select("customer_id", "processing_date", *FINANCIAL_FEATURES)


def silver_ledger_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full ledger history with repayment progress, payment discipline and loan health."""
    history_df = bronze.ledger_history(
        Inputs(spark, data_dir).raw_ledger, LAST_RUN_DATE
    )
    table = Datamart.scratch(spark).extended_ledger_history
    written_df = table.write(
        silver.ledger_extended(history_df), [LAST_RUN_DATE], regroup=False
    )
    return written_df.drop("processing_date")


def silver_clickstream_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the imputed clickstream with dispersion, sign and engagement features."""
    bronze_df = bronze.clickstream(Inputs(spark, data_dir).raw_clickstream, RUN_DATES)
    table = Datamart.scratch(spark).extended_clickstream
    return table.write(silver.clickstream_extended(bronze_df), RUN_DATES)


def silver_attributes_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer attributes with life-stage flags and occupation risk.

    Names and SSNs are dropped from the returned DataFrame only.
    """
    bronze_df = bronze.attributes(Inputs(spark, data_dir).raw_attributes, RUN_DATES)
    table = Datamart.scratch(spark).extended_attributes
    written_df = table.write(silver.attributes_extended(bronze_df), RUN_DATES)
    return _reorder_columns(written_df.drop(*PERSONAL_IDENTIFIERS))


def silver_financials_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write credit profiles with leniently parsed income, loan-type flags and extended ratios."""
    financials_df = Inputs(spark, data_dir).extended_financials
    written_df = Datamart.scratch(spark).extended_financials.write(
        financials_df, RUN_DATES
    )
    return _reorder_columns(written_df.drop(*HEALTH_FIGURES))


def financial_health_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stress, diversity and reliability scores and proxy loan fields per run date."""
    financials_df = Inputs(spark, data_dir).extended_financials
    return financials_df.select("customer_id", "processing_date", *HEALTH_FIGURES)


def _reorder_columns(profiles: DataFrame) -> DataFrame:
    leading_columns = ("customer_id", "snapshot_date", "processing_date")
    return profiles.select(*leading_columns, *profiles.drop(*leading_columns).columns)

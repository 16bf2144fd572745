"""Default run dates and shared query inputs, built lazily from the raw sources."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from creditmart.features.loans import build_default_labels
from creditmart.modeling.dataset import TrainingWindow
from creditmart.plans import bronze, gold, monthly, silver
from creditmart.run_dates import month_starts
from creditmart.sources.raw import SourceCatalog

RUN_DATES = month_starts("2023-01-01", "2024-12-01")
LAST_RUN_DATE = RUN_DATES[-1]
# A month-end run processes the previous month, so December 2024 needs one extra run date.
MONTH_END_RUN_DATES = month_starts("2023-01-01", "2025-01-01")
# Loans originated before this date have had time to reach their final installments.
MATURED_BEFORE = date(2024, 1, 1)
TRAINING_WINDOW = TrainingWindow(date(2024, 9, 1))


class Inputs:
    """Lazy access to the raw sources in `data_dir` and their derived tables; nothing is written."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.sources = SourceCatalog(spark, data_dir)

    @cached_property
    def raw_ledger(self) -> DataFrame:
        return self.sources.table("loan_ledger")

    @cached_property
    def raw_clickstream(self) -> DataFrame:
        return self.sources.table("clickstream")

    @cached_property
    def raw_attributes(self) -> DataFrame:
        return self.sources.table("customer_attributes")

    @cached_property
    def raw_financials(self) -> DataFrame:
        return self.sources.table("customer_financials")

    @cached_property
    def loans(self) -> DataFrame:
        return silver.ledger(bronze.ledger(self.raw_ledger, RUN_DATES))

    @cached_property
    def month_end_loans(self) -> DataFrame:
        return monthly.month_end_delinquency(
            monthly.ledger(self.raw_ledger, MONTH_END_RUN_DATES)
        )

    @cached_property
    def clicks(self) -> DataFrame:
        return silver.clickstream(bronze.clickstream(self.raw_clickstream, RUN_DATES))

    @cached_property
    def attributes(self) -> DataFrame:
        return silver.attributes(bronze.attributes(self.raw_attributes, RUN_DATES))

    @cached_property
    def financials(self) -> DataFrame:
        return bronze.financials(
            self.raw_financials, RUN_DATES, derive=silver.financials
        )

    @cached_property
    def extended_financials(self) -> DataFrame:
        return bronze.financials(
            self.raw_financials, RUN_DATES, derive=silver.financials_extended
        )

    @cached_property
    def labels(self) -> DataFrame:
        return build_default_labels(self.loans)

    @cached_property
    def features(self) -> DataFrame:
        return gold.core_features(
            self.clicks, self.loans, self.attributes, self.financials
        )

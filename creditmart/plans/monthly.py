"""Month-end tables built from daily feeds. Each run date covers the previous calendar month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide
from pyspark.sql.types import StructType

from creditmart import schemas
from creditmart.features.loans import add_loan_delinquency
from creditmart.operators.cleaning import conform_to_schema
from creditmart.operators.columns import select_features
from creditmart.operators.filters import filter_previous_month
from creditmart.operators.joins import join_on_keys
from creditmart.operators.rollups import monthly_activity, monthly_last_state
from creditmart.plans.gold import CUSTOMER_MONTH

LOAN_KEY = ("loan_id", *CUSTOMER_MONTH)
LOAN_FEATURES = ("loan_amt", "tenure", "mob", "dpd")


def ledger(source: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the latest ledger row per loan, customer and month."""
    daily_df = _previous_month_rows(source, schemas.LEDGER, dates)
    return monthly_last_state(daily_df, ["loan_id", "customer_id"])


def activity(source: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Aggregate web activity per customer and month."""
    return monthly_activity(
        _previous_month_rows(source, schemas.DAILY_ACTIVITY, dates)
    ).drop("row_count")


def attributes(source: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the latest age, income and credit score per customer and month."""
    return monthly_last_state(
        _previous_month_rows(source, schemas.DAILY_ATTRIBUTES, dates), ["customer_id"]
    )


def financials(source: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the latest balance sheet per customer and month."""
    return monthly_last_state(
        _previous_month_rows(source, schemas.DAILY_FINANCIALS, dates), ["customer_id"]
    )


def _previous_month_rows(
    source: DataFrame, schema: StructType, dates: Sequence[date]
) -> DataFrame:
    if any(run_date.day != 1 for run_date in dates):
        raise ValueError("month-end tables are built for the first of a month only")
    return conform_to_schema(filter_previous_month(source, dates), schema)


def month_end_delinquency(loans: DataFrame) -> DataFrame:
    """Add days past due as of the run date, leaving missing amounts null."""
    return add_loan_delinquency(loans, fill=False)


def add_net_worth_and_savings_rate(balance_sheets: DataFrame) -> DataFrame:
    """Add `net_worth` and `savings_rate`. The rate is null when income is zero or missing."""
    monthly_savings = col("monthly_income") - col("monthly_expenses")
    return balance_sheets.withColumns(
        {
            "net_worth": col("total_assets") - col("total_liabilities"),
            "savings_rate": try_divide(monthly_savings, "monthly_income"),
        }
    )


def features(loans: DataFrame, feeds: Sequence[DataFrame]) -> DataFrame:
    """Left-join each feed to loans on customer and month, keeping one row per loan and month."""
    base_df = select_features(loans, LOAN_KEY + LOAN_FEATURES)
    joined_df = join_on_keys(base_df, CUSTOMER_MONTH, lookups=feeds)
    feed_columns = joined_df.drop(*base_df.columns).columns
    return select_features(joined_df, [*LOAN_KEY, *feed_columns, *LOAN_FEATURES])

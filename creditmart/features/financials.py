"""Cleaning and feature engineering for customer credit profiles."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    regexp_extract,
    replace,
    when,
)

from creditmart.functions.common import case_when, flag, safe_divide
from creditmart.functions.parsing import parse_income, parse_number
from creditmart.schemas import FINANCIAL_NUMERIC_COLUMNS

NO_LOANS = "None"

# Mapping from flag column to loan type.
LOAN_TYPES = {
    "has_personal_loan": "Personal Loan",
    "has_home_equity_loan": "Home Equity Loan",
    "has_credit_builder_loan": "Credit-Builder Loan",
    "has_payday_loan": "Payday Loan",
    "has_mortgage_loan": "Mortgage Loan",
    "has_student_loan": "Student Loan",
    "has_auto_loan": "Auto Loan",
}

# Scores by spending level, credit mix and credit utilization threshold (percent, exclusive).
SPENDING_SCORES = {"High_spent": 3, "Medium_spent": 2, "Low_spent": 1}
CREDIT_MIX_SCORES = {"Good": 2, "Standard": 1, "Bad": 0}
UTILIZATION_STRESS = ((80, 2), (50, 1))

# Payment reliability parameters: the base score, delayed payments per penalty point, and the
# bonus for paying the minimum amount.
BASE_RELIABILITY = 5
DELAYS_PER_POINT = 5
MINIMUM_PAYMENT_BONUS = 2

# Heuristics for estimating the loan amount and arrears as multiples of the outstanding debt.
LOAN_AMOUNT_TO_DEBT_RATIO = 1.2
ARREARS_TO_DEBT_RATIO = 0.1


def clean_numeric_text(profiles: DataFrame, lenient_income: bool = False) -> DataFrame:
    """Parse the numeric columns as doubles. Only `annual_income` is cleaned before parsing."""
    parsed_columns = {
        name: parse_number(col(name)) for name in FINANCIAL_NUMERIC_COLUMNS
    }
    parsed_columns["annual_income"] = parse_income(col("annual_income"), lenient_income)
    return profiles.withColumns(parsed_columns)


def normalize_sentinels(
    profiles: DataFrame, loans_column: str = "type_of_loan"
) -> DataFrame:
    """Map a credit mix of '_' to 'Unknown', and a null loan list to 'None' in `loans_column`."""
    normalized = profiles.replace("_", "Unknown", "credit_mix")
    return normalized.withColumn(loans_column, coalesce("type_of_loan", lit(NO_LOANS)))


def credit_history_months(profiles: DataFrame) -> DataFrame:
    """Add the length of a history like '10 Years and 9 Months', '3 Years' or '7 Months'.

    Text that names neither unit gives 0. A unit without its number gives null.
    """
    text = col("credit_history_age")
    has_years = text.contains("Years")
    has_months = text.contains("Months")

    def extract_number(pattern: str) -> Column:
        return regexp_extract(text, pattern, 1).try_cast("double")

    years = when(has_years, extract_number(r"(?<!\d)(\d++) Years")).otherwise(0)
    months = case_when(
        [
            (has_months & has_years, extract_number(r"and (\d++) Months")),
            (has_months, extract_number(r"(?<!\d)(\d++) Months")),
        ],
        0,
    )
    return profiles.withColumn(
        "credit_history_months", (12 * years + months).try_cast("int")
    )


def add_affordability_ratios(profiles: DataFrame, extended: bool = False) -> DataFrame:
    """Add the ratios of debt and installments to monthly income, plus disposable income.

    With `extended`, also add investment-to-income and suffix each ratio's name with '_ratio'.
    """
    salary = col("monthly_inhand_salary")
    installments = col("total_emi_per_month")
    suffix = "_ratio" if extended else ""
    columns = {
        f"debt_to_income{suffix}": safe_divide(
            col("outstanding_debt"), col("annual_income") / 12
        ),
        f"payment_to_income{suffix}": safe_divide(installments, salary),
        "disposable_income": salary - installments,
    }
    if extended:
        columns["investment_to_income_ratio"] = safe_divide(
            col("amount_invested_monthly"), salary
        )
    return profiles.withColumns(columns)


def add_minimum_payment_flag(profiles: DataFrame) -> DataFrame:
    """Flag customers who pay the minimum amount."""
    return profiles.withColumn(
        "does_min_payment", flag(col("payment_of_min_amount") == "Yes")
    )


def add_late_payment_flags(profiles: DataFrame) -> DataFrame:
    """Add flags for being past due and for having any delayed payments."""
    return profiles.withColumns(
        {
            "has_overdue_amt": flag(col("delay_from_due_date") > 0),
            "has_missed_payment": flag(col("num_of_delayed_payment") > 0),
        }
    )


def payment_behaviour_score(profiles: DataFrame) -> DataFrame:
    """Add the score of the highest spending level in `payment_behaviour`, or 0 if none matches."""
    behaviour = col("payment_behaviour")
    cases = [
        (behaviour.contains(level), score) for level, score in SPENDING_SCORES.items()
    ]
    return profiles.withColumn("payment_behaviour_score", case_when(cases, 0))


def credit_mix_score(profiles: DataFrame) -> DataFrame:
    """Add the credit mix score, treating unknown values as 'Standard'."""
    cases = [
        (col("credit_mix") == mix, score) for mix, score in CREDIT_MIX_SCORES.items()
    ]
    score = case_when(cases, CREDIT_MIX_SCORES["Standard"])
    return profiles.withColumn("credit_mix_score", score)


def add_loan_type_count(
    profiles: DataFrame, loans_column: str = "type_of_loan"
) -> DataFrame:
    """Add the number of entries in the comma-separated loan list, including duplicates."""
    loans = col(loans_column)
    comma_count = octet_length(loans) - octet_length(replace(loans, lit(",")))
    return profiles.withColumn(
        "num_loan_types", when(loans != NO_LOANS, comma_count + 1).otherwise(0)
    )


def multi_hot_encode_loan_types(
    profiles: DataFrame, vocabulary: Mapping[str, str] = LOAN_TYPES
) -> DataFrame:
    """Add one flag per loan type in `vocabulary`, set when `type_of_loan` contains that type."""
    loans = col("type_of_loan")
    return profiles.withColumns(
        {
            column: flag(loans.contains(loan_type))
            for column, loan_type in vocabulary.items()
        }
    )


def add_proxy_loan_fields(profiles: DataFrame) -> DataFrame:
    """Approximate ledger columns from the credit profile. Requires `add_late_payment_flags`."""
    debt = col("outstanding_debt")
    is_overdue = col("has_overdue_amt") == 1
    return profiles.withColumns(
        {
            "loan_amt": LOAN_AMOUNT_TO_DEBT_RATIO * debt,
            "installment_num": col("credit_history_months") / 12,
            "overdue_amt": when(is_overdue, ARREARS_TO_DEBT_RATIO * debt).otherwise(
                0.0
            ),
            "balance": col("monthly_balance"),
            "installments_missed": col("num_of_delayed_payment"),
        }
    )


def add_financial_health_scores(profiles: DataFrame) -> DataFrame:
    """Add unclamped stress, credit diversity and reliability scores to extended profiles."""
    utilization = col("credit_utilization_ratio")
    stress = case_when(
        [(utilization > limit, points) for limit, points in UTILIZATION_STRESS], 0
    )
    debt_burden = col("debt_to_income_ratio") + col("payment_to_income_ratio")
    delay_penalty = col("num_of_delayed_payment") / DELAYS_PER_POINT
    bonus = MINIMUM_PAYMENT_BONUS * col("does_min_payment")
    return profiles.withColumns(
        {
            "financial_stress_score": debt_burden + stress,
            "credit_diversity_score": col("num_credit_card") + col("num_loan_types"),
            "payment_reliability_score": BASE_RELIABILITY - delay_penalty + bonus,
        }
    )

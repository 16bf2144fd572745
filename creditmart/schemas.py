"""Schema definitions for the source tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()

# The 20 anonymised web-behaviour measures in the clickstream.
MEASURES = tuple(f"fe_{i}" for i in range(1, 21))

# Numeric and string columns of a credit profile, in table order.
FINANCIAL_NUMERIC_COLUMNS = (
    "annual_income",
    "monthly_inhand_salary",
    "num_bank_accounts",
    "num_credit_card",
    "interest_rate",
    "num_of_loan",
    "delay_from_due_date",
    "num_of_delayed_payment",
    "changed_credit_limit",
    "num_credit_inquiries",
    "outstanding_debt",
    "credit_utilization_ratio",
    "total_emi_per_month",
    "amount_invested_monthly",
    "monthly_balance",
)
FINANCIAL_TEXT_COLUMNS = (
    "type_of_loan",
    "credit_mix",
    "credit_history_age",
    "payment_of_min_amount",
    "payment_behaviour",
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def amend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Copy `schema`, overriding the types of matching columns and appending new ones."""
    return build_schema(**{field.name: field.dataType for field in schema} | columns)


LEDGER = build_schema(
    loan_id=TEXT,
    customer_id=TEXT,
    loan_start_date=DATE,
    tenure=INT,
    installment_num=INT,
    loan_amt=DOUBLE,
    due_amt=DOUBLE,
    paid_amt=DOUBLE,
    overdue_amt=DOUBLE,
    balance=DOUBLE,
    snapshot_date=DATE,
)
LATE_LEDGER = amend_schema(LEDGER, received_at=TimestampType())
CLICKSTREAM = build_schema(
    customer_id=TEXT, snapshot_date=DATE, **dict.fromkeys(MEASURES, DOUBLE)
)

# Customer fields remain strings until silver so that bronze preserves the raw values.
ATTRIBUTES = build_schema(
    customer_id=TEXT,
    customer_name=TEXT,
    age=TEXT,
    ssn=TEXT,
    occupation=TEXT,
    snapshot_date=DATE,
)
FINANCIALS = build_schema(
    customer_id=TEXT,
    **dict.fromkeys(FINANCIAL_NUMERIC_COLUMNS + FINANCIAL_TEXT_COLUMNS, TEXT),
    snapshot_date=DATE,
)

DAILY_ACTIVITY = build_schema(
    customer_id=TEXT,
    snapshot_date=DATE,
    session_duration=DOUBLE,
    page_views=DOUBLE,
    time_on_site=DOUBLE,
)
DAILY_ATTRIBUTES = build_schema(
    customer_id=TEXT, snapshot_date=DATE, age=INT, income=DOUBLE, credit_score=INT
)
DAILY_FINANCIALS = build_schema(
    customer_id=TEXT,
    snapshot_date=DATE,
    total_assets=DOUBLE,
    total_liabilities=DOUBLE,
    monthly_income=DOUBLE,
    monthly_expenses=DOUBLE,
)

# Parquet schemas of the streaming sources. Dates and all daily feed columns arrive as strings.
SOURCE_SCHEMAS = {
    "loan_ledger": amend_schema(LEDGER, loan_start_date=TEXT, snapshot_date=TEXT),
    "clickstream": amend_schema(CLICKSTREAM, snapshot_date=TEXT),
    "customer_financials": amend_schema(FINANCIALS, snapshot_date=TEXT),
    "daily_activity": build_schema(**dict.fromkeys(DAILY_ACTIVITY.names, TEXT)),
}

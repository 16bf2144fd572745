"""Gold tables: the feature stores, and features joined to labels.

The stores include ledger columns such as `dpd`, from which the label is derived. These describe the
loan portfolio and must not be used to predict that label, as they would cause target leakage.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from creditmart.features import combined
from creditmart.features.attributes import CORE_OCCUPATIONS
from creditmart.features.loans import DEFAULT_MOB
from creditmart.operators.cleaning import fill_defaults
from creditmart.operators.columns import (
    resolve_collisions,
    select_features,
    add_metadata_columns,
)
from creditmart.operators.filters import filter_mob, filter_snapshot
from creditmart.operators.joins import join_on_keys, prefilter_by_keys
from creditmart.operators.versions import latest_per_key, repeat_on_later_dates
from creditmart.schemas import FINANCIAL_NUMERIC_COLUMNS

CUSTOMER_MONTH = ("customer_id", "snapshot_date")
PERSONAL_IDENTIFIERS = ("customer_name", "ssn")

# Columns selected from each silver table for the core feature store.
CORE_LOAN_FEATURES = (
    "loan_id",
    "loan_amt",
    "balance",
    "overdue_amt",
    "paid_amt",
    "due_amt",
    "tenure",
    "installment_num",
    "mob",
    "dpd",
)
CORE_ATTRIBUTE_FEATURES = ("age", "age_bucket", *CORE_OCCUPATIONS, "ssn_valid")
CORE_FINANCIAL_FEATURES = (
    *FINANCIAL_NUMERIC_COLUMNS,
    "credit_mix_score",
    "credit_history_months",
    "does_min_payment",
    "payment_behaviour_score",
    "debt_to_income",
    "payment_to_income",
    "disposable_income",
    "num_loan_types",
)

# Ledger columns selected for the extended feature store.
EXTENDED_LOAN_FEATURES = (
    "loan_id",
    "customer_id",
    "snapshot_date",
    "mob",
    "dpd",
    "installment_completion_pct",
    "payment_completion_pct",
    "has_missed_payment",
    "has_overdue_amt",
    "paid_to_due_ratio",
    "debt_burden_pct",
    "loan_health_score",
    "risk_level",
    "loan_amt",
    "installment_num",
    "overdue_amt",
    "balance",
)


def by_customer_month(profiles: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` from an as-of table, keyed by customer and date like the monthly facts.

    Spark estimates the table's size before its versions are exploded over run dates, and would
    broadcast millions of rows through the driver. The hint forces a sort-merge join instead.
    """
    selected_df = select_features(
        profiles, ["customer_id", "processing_date", *columns]
    )
    return selected_df.withColumnRenamed("processing_date", "snapshot_date").hint(
        "merge"
    )


def core_features(
    clickstream: DataFrame,
    loans: DataFrame,
    attributes: DataFrame,
    financials: DataFrame,
    mob: int = DEFAULT_MOB,
) -> DataFrame:
    """Join clickstream rows to profiles and loans at `mob` months on book, by customer and date.

    Each clickstream row yields one row per matching loan, or a single row if none match. Numeric
    columns are cast to double, with nulls filled with 0. The date is the first join key, so each
    output partition is sorted by date.
    """
    joined_df = join_on_keys(
        clickstream,
        ["snapshot_date", "customer_id"],
        many=select_features(
            filter_mob(loans, mob), CUSTOMER_MONTH + CORE_LOAN_FEATURES
        ),
        lookups=[
            by_customer_month(attributes, CORE_ATTRIBUTE_FEATURES),
            by_customer_month(financials, CORE_FINANCIAL_FEATURES),
        ],
    )
    return (
        joined_df.transform(combined.add_combined_risk_score)
        .transform(combined.add_digital_engagement)
        .transform(combined.add_income_to_age_ratio)
        .transform(combined.add_loan_usage_ratios)
        .transform(fill_defaults, widen=True)
        .transform(add_metadata_columns, "snapshot_date")
    )


def extended_features(
    loans: DataFrame,
    dates: Sequence[date],
    clickstream: DataFrame | None = None,
    attributes: DataFrame | None = None,
    financials: DataFrame | None = None,
    *,
    mob: int = DEFAULT_MOB,
    cumulative: bool = False,
    point_in_time: bool = True,
    keep_identifiers: bool = False,
) -> DataFrame:
    """Join loans at `mob` months on book to all features from the given extended silver tables.

    Ledger columns take precedence on name collisions, and omitted tables add no columns. With
    `cumulative`, each loan is repeated for every later date in `dates`, stored in `run_date`.
    Without `point_in_time`, every date uses the customer's latest profile, which can leak future
    data.
    """
    base_df = select_features(filter_mob(loans, mob), EXTENDED_LOAN_FEATURES)
    # Put the date first so each output partition is sorted by date.
    join_keys = ["run_date", "customer_id"]
    excluded_columns = () if keep_identifiers else PERSONAL_IDENTIFIERS

    def prepare_for_join(df: DataFrame, date_column: str) -> DataFrame:
        keyed_df = df.withColumnRenamed(date_column, "run_date").drop(*excluded_columns)
        return resolve_collisions(base_df, keyed_df, join_keys, "drop")

    visits_df = (
        None if clickstream is None else prepare_for_join(clickstream, "snapshot_date")
    )
    source_dfs = [df for df in (attributes, financials) if df is not None]
    profile_dfs = [prepare_for_join(df, "processing_date") for df in source_dfs]
    if not point_in_time:
        # The same profile applies to all dates, so join it before exploding rows over run dates.
        latest_dfs = [
            latest_per_key(df, ["customer_id"], ["run_date"]) for df in profile_dfs
        ]
        lookup_dfs = [df.drop("run_date") for df in latest_dfs]
        base_df, profile_dfs = (
            join_on_keys(base_df, ["customer_id"], lookups=lookup_dfs),
            [],
        )
    if cumulative:
        base_df = repeat_on_later_dates(base_df, dates, "run_date")
    else:
        base_df = filter_snapshot(base_df, dates).withColumn(
            "run_date", col("snapshot_date")
        )
        # A loan reaches `mob` only once, so most customer-months can be dropped before the shuffle.
        visits_df = (
            None
            if visits_df is None
            else prefilter_by_keys(visits_df, base_df, join_keys)
        )
        profile_dfs = [prefilter_by_keys(df, base_df, join_keys) for df in profile_dfs]

    features_df = (
        join_on_keys(base_df, join_keys, many=visits_df, lookups=profile_dfs)
        .transform(combined.comprehensive_risk_score)
        .transform(fill_defaults, text="Unknown", exclude=["loan_id", "customer_id"])
        .transform(add_metadata_columns, "run_date")
    )
    if cumulative:
        return features_df
    # The two dates are equal, but Spark only tracks the sort order of the join key, `run_date`.
    return features_df.withColumn("snapshot_date", col("run_date")).drop("run_date")


def join_features_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join features to labels on customer and date, prefixing colliding label columns.

    Intended for features with one row per customer and date. For loan-level features use
    `labelled_features`, which avoids matching a loan to the labels of the customer's other loans.
    """
    renamed_labels_df = resolve_collisions(features, labels, CUSTOMER_MONTH, "prefix")
    return join_on_keys(features, CUSTOMER_MONTH, many=renamed_labels_df, how="inner")


def labelled_features(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join features to their own loan's label, treating conflicting labels as a default."""
    join_keys = ["loan_id", *CUSTOMER_MONTH]
    deduped_labels_df = latest_per_key(labels, join_keys, order=["label"])
    # Labels are unique per key, so AQE can handle skew in the features without salting.
    joined_df = features.join(deduped_labels_df, join_keys)
    return select_features(
        joined_df, features.columns + deduped_labels_df.drop(*join_keys).columns
    )


def label_counts(labels: DataFrame) -> DataFrame:
    """Count `label_rows` and `bad_rows` per customer and date to avoid skew in downstream joins."""
    return labels.groupBy(*CUSTOMER_MONTH).agg(
        count("*").alias("label_rows"), F.sum("label").alias("bad_rows")
    )

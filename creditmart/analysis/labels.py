"""Reports for choosing a label definition and validating labels."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from creditmart.features.loans import (
    DEFAULT_DPD,
    DEFAULT_MOB,
    is_delinquent,
    format_label_name,
    add_loan_delinquency,
)
from creditmart.functions.common import sum_columns, case_when, flag, zero_if_null
from creditmart.modeling.evaluation import auc_per_score
from creditmart.operators.cleaning import conform_to_schema
from creditmart.operators.filters import filter_matured_loans, filter_not_null
from creditmart.plans import silver
from creditmart.plans.gold import CUSTOMER_MONTH, by_customer_month, label_counts
from creditmart.schemas import DATE, TEXT, build_schema


def bad_rate_by_mob(
    loans_df: DataFrame, started_before: date, dpd: int = DEFAULT_DPD
) -> DataFrame:
    """Compute the fraction of delinquent rows per month on book for matured loans."""
    counts_df = (
        filter_matured_loans(loans_df, started_before)
        .groupBy("mob")
        .agg(
            count("*").alias("row_count"),
            count_if(is_delinquent(dpd)).alias("bad_rows"),
        )
    )
    return counts_df.withColumn("bad_rate", col("bad_rows") / col("row_count"))


def evaluate_label_definitions(
    loans_df: DataFrame,
    started_before: date,
    thresholds: Sequence[int] = (30, 60, 90),
    mobs: Sequence[int] = (3, 6, 9),
    final_mob: int = 10,
    final_dpd: int = DEFAULT_DPD,
) -> DataFrame:
    """Measure how well each label definition predicts a matured loan's status at `final_mob`."""
    observed_mobs = sorted({*mobs, final_mob})
    dpd_by_mob = {
        mob: when(col("mob") == mob, zero_if_null("dpd")) for mob in observed_mobs
    }
    per_loan_df = (
        filter_not_null(filter_matured_loans(loans_df, started_before), "loan_id")
        .filter(col("mob").isin(observed_mobs))
        .groupBy("loan_id")
        .agg(*(F.max(dpd).alias(f"dpd_{mob}") for mob, dpd in dpd_by_mob.items()))
    )

    def evaluate_candidate(threshold: int, mob: int) -> Column:
        dpd_at_mob = col(f"dpd_{mob}")
        dpd_at_final_mob = col(f"dpd_{final_mob}")
        is_observed = dpd_at_mob.isNotNull() & dpd_at_final_mob.isNotNull()
        predicted_bad = dpd_at_mob >= threshold
        actual_bad = dpd_at_final_mob >= final_dpd
        return struct(
            lit(threshold).alias("dpd_threshold"),
            lit(mob).alias("mob"),
            lit(format_label_name(threshold, mob)).alias("label_def"),
            count_if(is_observed).alias("loan_count"),
            count_if(is_observed & predicted_bad).alias("flagged_loans"),
            count_if(is_observed & actual_bad).alias("final_bad_loans"),
            count_if(predicted_bad & actual_bad).alias("caught_loans"),
        )

    grid = array(
        *(
            evaluate_candidate(threshold, mob)
            for threshold in thresholds
            for mob in mobs
        )
    )
    return (
        per_loan_df.agg(grid.alias("grid"))
        .select(inline("grid"))
        .withColumns(
            {
                "hit_rate": try_divide("caught_loans", "flagged_loans"),
                "capture_rate": try_divide("caught_loans", "final_bad_loans"),
            }
        )
    )


def flag_ever_delinquent(
    loans_df: DataFrame, dpd: int = DEFAULT_DPD, mob: int = DEFAULT_MOB
) -> DataFrame:
    """For each loan that reached `mob`, flag delinquency in that month and in any month so far."""
    is_bad = is_delinquent(dpd)
    at_mob = col("mob") == mob
    snapshot_date = col("snapshot_date")
    months_seen = sum_columns(
        F.max(flag(col("mob") == month)) for month in range(1, mob + 1)
    )
    labels_df = (
        filter_not_null(loans_df, "loan_id")
        .filter(col("mob").between(1, mob))
        .groupBy("loan_id")
        .agg(
            F.min(when(at_mob, snapshot_date)).alias("snapshot_date"),
            F.max(flag(at_mob & is_bad)).alias("label_at_mob"),
            F.max(flag(is_bad)).alias("label_ever"),
            F.min(when(is_bad, snapshot_date)).alias("first_bad_date"),
            months_seen.alias("months_seen"),
        )
    )
    return filter_not_null(labels_df, "snapshot_date")


def compare_delinquency_definitions(
    ledger_history_df: DataFrame, dpd: int = DEFAULT_DPD
) -> DataFrame:
    """Compare arrears-based and schedule-based loan age and delinquency per month on book."""
    comparison_df = silver.ledger(
        ledger_history_df.withColumn(
            "schedule", struct("mob", is_delinquent(dpd).alias("bad"))
        )
    )
    bad_by_arrears = is_delinquent(dpd)
    bad_by_schedule = col("schedule.bad")
    return comparison_df.groupBy("mob").agg(
        count("*").alias("row_count"),
        count_if(~col("schedule.mob").eqNullSafe(col("mob"))).alias("mob_differs"),
        count_if(bad_by_arrears & bad_by_schedule).alias("bad_both"),
        count_if(bad_by_arrears & ~bad_by_schedule).alias("bad_arrears_only"),
        count_if(~bad_by_arrears & bad_by_schedule).alias("bad_schedule_only"),
    )


def reconcile_labels(
    core_labels_df: DataFrame, monthly_labels_df: DataFrame
) -> DataFrame:
    """Return loans that are in only one label store or whose maximum label differs between them."""

    def aggregate_by_loan(labels_df: DataFrame, store_name: str) -> DataFrame:
        grouped = filter_not_null(labels_df, "loan_id").groupBy("loan_id")
        return grouped.agg(
            F.max("label").alias(f"{store_name}_label"),
            F.min("snapshot_date").alias(f"{store_name}_date"),
        )

    core_label = col("core_label")
    monthly_label = col("monthly_label")
    finding = case_when(
        [(monthly_label.isNull(), "core_only"), (core_label.isNull(), "monthly_only")],
        "label_differs",
    )
    return (
        aggregate_by_loan(core_labels_df, "core")
        .join(aggregate_by_loan(monthly_labels_df, "monthly"), "loan_id", "full")
        .filter(~core_label.eqNullSafe(monthly_label))
        .select(
            "loan_id",
            finding.alias("finding"),
            core_label,
            monthly_label,
            "core_date",
            "monthly_date",
        )
    )


def compute_feature_coverage(
    labels_df: DataFrame,
    clickstream_df: DataFrame,
    attributes_df: DataFrame,
    financials_df: DataFrame,
) -> DataFrame:
    """Count labels per date with features in each source, and labels with later feature versions.

    Joining the latter to the latest feature version would leak future data.
    """
    key_schema = build_schema(customer_id=TEXT, snapshot_date=DATE)

    def get_date_range(versions_df: DataFrame, source: str) -> DataFrame:
        grouped = conform_to_schema(versions_df, key_schema).groupBy("customer_id")
        return grouped.agg(
            F.min("snapshot_date").alias(f"{source}_from"),
            F.max("snapshot_date").alias(f"{source}_to"),
        )

    visits_df = (
        conform_to_schema(clickstream_df, key_schema)
        .distinct()
        .withColumn("visited", lit(True))
    )
    snapshot_date = col("snapshot_date")
    has_clickstream = col("visited")
    has_attributes = col("attributes_from") <= snapshot_date
    has_financials = col("financials_from") <= snapshot_date
    coverage_checks = {
        "with_clickstream": has_clickstream,
        "with_attributes": has_attributes,
        "with_financials": has_financials,
        "with_all": has_clickstream & has_attributes & has_financials,
        "with_future_version": greatest("attributes_to", "financials_to")
        > snapshot_date,
    }
    return (
        label_counts(labels_df)
        .join(visits_df, list(CUSTOMER_MONTH), "left")
        .join(get_date_range(attributes_df, "attributes"), "customer_id", "left")
        .join(get_date_range(financials_df, "financials"), "customer_id", "left")
        .groupBy(snapshot_date)
        .agg(
            F.sum("label_rows").alias("label_rows"),
            *(
                F.sum(col("label_rows") * flag(check)).alias(name)
                for name, check in coverage_checks.items()
            ),
        )
    )


def default_rate_by_segment(
    labels_df: DataFrame, attributes_df: DataFrame, financials_df: DataFrame
) -> DataFrame:
    """Compute default rate and lift over the base rate by age bucket, occupation and credit mix."""
    counts_df = label_counts(labels_df)
    join_keys = list(CUSTOMER_MONTH)
    segments_df = (
        counts_df.join(
            by_customer_month(attributes_df, ["age_bucket", "occupation"]),
            join_keys,
            "left",
        )
        .join(by_customer_month(financials_df, ["credit_mix"]), join_keys, "left")
        .drop(*join_keys)
        .unpivot(["label_rows", "bad_rows"], None, "dimension_name", "segment")
        .fillna("Unknown", "segment")
        .groupBy("dimension_name", "segment")
        .agg(
            F.sum("label_rows").alias("label_rows"), F.sum("bad_rows").alias("bad_rows")
        )
    )
    overall_rate = counts_df.agg(F.sum("bad_rows") / F.sum("label_rows")).scalar()
    segment_rate = col("bad_rows") / col("label_rows")
    return segments_df.withColumns(
        {"bad_rate": segment_rate, "lift": try_divide(segment_rate, overall_rate)}
    )


def compute_profile_score_auc(
    labels_df: DataFrame, profiles_df: DataFrame, score_columns: Sequence[str]
) -> DataFrame:
    """Compute the AUC of each profile score against the default label, per date."""
    scores_df = by_customer_month(profiles_df, score_columns)
    scored_labels_df = label_counts(labels_df).join(
        scores_df, list(CUSTOMER_MONTH), "left"
    )
    return auc_per_score(
        scored_labels_df,
        "snapshot_date",
        score_columns,
        label="bad_rows",
        weight="label_rows",
    )


def find_label_changes(
    labels_df: DataFrame,
    corrected_ledger_df: DataFrame,
    dpd: int = DEFAULT_DPD,
    mob: int = DEFAULT_MOB,
) -> DataFrame:
    """Return the loans and dates whose label the corrected ledger would change, add or remove.

    `corrected_ledger_df` must have one row per loan and date and contain every key in `labels_df`.
    If a key has multiple existing labels, the maximum is used.
    """
    join_keys = ["loan_id", "snapshot_date"]
    old_labels_df = labels_df.groupBy(*join_keys).agg(F.max("label").alias("old_label"))
    new_labels_df = add_loan_delinquency(corrected_ledger_df).withColumn(
        "new_label", when(col("mob") == mob, flag(is_delinquent(dpd)))
    )
    old_label = col("old_label")
    new_label = col("new_label")
    cases = [(old_label.isNull(), "label_added"), (new_label.isNull(), "label_removed")]
    finding = case_when(cases, "label_changed").alias("finding")
    return (
        new_labels_df.join(old_labels_df, join_keys, "left")
        .filter(~old_label.eqNullSafe(new_label))
        .select(
            "loan_id",
            "customer_id",
            "snapshot_date",
            old_label,
            new_label,
            finding,
            "change_type",
        )
    )

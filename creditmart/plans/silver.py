"""Silver transformations that cast, clean and enrich bronze tables without changing their grain."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditmart.features import attributes as person
from creditmart.features import clicks, loans
from creditmart.features import financials as credit
from creditmart.functions.parsing import parse_integer
from creditmart.operators.cleaning import (
    enforce_schema,
    impute_mean,
    impute_median_range,
)
from creditmart.schemas import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LEDGER, MEASURES


def ledger(bronze: DataFrame) -> DataFrame:
    """Fill numeric nulls in the ledger with 0 and add months on book and days past due."""
    # Drop the ledger history's schedule-based MOB and DPD; silver derives delinquency from arrears.
    typed_df = enforce_schema(bronze, LEDGER).drop("months_diff", "mob", "dpd")
    return loans.add_loan_delinquency(typed_df)


def ledger_extended(bronze: DataFrame) -> DataFrame:
    """Build the silver ledger with repayment progress, payment discipline and health features."""
    return (
        ledger(bronze)
        .transform(loans.add_loan_progress)
        .transform(loans.add_loan_payment_discipline)
        .transform(loans.add_loan_burden)
        .transform(loans.add_loan_health)
    )


def clickstream(bronze: DataFrame) -> DataFrame:
    """Impute missing measures with per-date means, then add totals and an interaction term."""
    return _impute_clickstream(bronze).transform(
        clicks.add_click_interactions, [(1, 2)]
    )


def clickstream_extended(bronze: DataFrame) -> DataFrame:
    """Build the silver clickstream with dispersion, sign and engagement features."""
    return (
        _impute_clickstream(bronze)
        .transform(clicks.add_click_dispersion)
        .transform(clicks.add_click_interactions, [(1, 2), (3, 4)])
        .transform(clicks.add_click_sign_stats)
        .transform(clicks.add_click_engagement)
    )


def _impute_clickstream(bronze: DataFrame) -> DataFrame:
    return clicks.add_click_totals(
        impute_mean(enforce_schema(bronze, CLICKSTREAM), MEASURES)
    )


def attributes(bronze: DataFrame) -> DataFrame:
    """Impute invalid ages, add age buckets, validate SSNs and one-hot encode occupations."""
    return person.one_hot_encode_occupation(
        _clean_attributes(bronze), person.CORE_OCCUPATIONS
    )


def attributes_extended(bronze: DataFrame) -> DataFrame:
    """Clean attributes and add life-stage flags, extended occupation flags and occupation risk."""
    return (
        _clean_attributes(bronze)
        .transform(person.add_life_stage_flags)
        .transform(person.one_hot_encode_occupation, person.EXTENDED_OCCUPATIONS)
        .transform(person.add_occupation_risk)
    )


def _clean_attributes(bronze: DataFrame) -> DataFrame:
    typed_df = enforce_schema(bronze, ATTRIBUTES).withColumn(
        "age", parse_integer(col("age"))
    )
    imputed_df = impute_median_range(
        typed_df, "age", person.MIN_AGE, person.MAX_AGE, person.FALLBACK_AGE
    )
    return imputed_df.transform(person.validate_ssn).transform(person.age_bucket)


def cleaned_financials(bronze: DataFrame) -> DataFrame:
    """Parse numeric columns, normalise sentinel values and add credit history length in months."""
    return (
        enforce_schema(bronze, FINANCIALS)
        .transform(credit.clean_numeric_text)
        .transform(credit.normalize_sentinels)
        .transform(credit.credit_history_months)
    )


def financials(bronze: DataFrame) -> DataFrame:
    """Clean credit profiles and add affordability ratios and behaviour scores."""
    return (
        cleaned_financials(bronze)
        .transform(credit.add_affordability_ratios)
        .transform(credit.add_minimum_payment_flag)
        .transform(credit.payment_behaviour_score)
        .transform(credit.add_loan_type_count)
        .transform(credit.credit_mix_score)
    )


def financials_extended(bronze: DataFrame) -> DataFrame:
    """Clean credit profiles and add loan-type flags, extended ratios and health scores.

    Income is parsed leniently.
    """
    return (
        enforce_schema(bronze, FINANCIALS)
        .transform(credit.clean_numeric_text, lenient_income=True)
        .transform(credit.normalize_sentinels, loans_column="type_of_loan_clean")
        .transform(credit.multi_hot_encode_loan_types)
        .transform(credit.credit_history_months)
        .transform(credit.add_affordability_ratios, extended=True)
        .transform(credit.add_minimum_payment_flag)
        .transform(credit.payment_behaviour_score)
        .transform(credit.add_loan_type_count, loans_column="type_of_loan_clean")
        .transform(credit.credit_mix_score)
        .transform(credit.add_late_payment_flags)
        .transform(credit.add_proxy_loan_fields)
        .transform(credit.add_financial_health_scores)
    )

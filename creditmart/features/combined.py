"""Cross-source features, added after the sources are joined."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from creditmart.features.attributes import FALLBACK_AGE
from creditmart.functions.common import sum_columns, flag, safe_divide, zero_if_null

# Score columns summed into the comprehensive risk score.
RISK_COMPONENTS = (
    "credit_mix_score",
    "payment_behaviour_score",
    "occupation_risk_score",
)


def add_combined_risk_score(features: DataFrame) -> DataFrame:
    """Add the sum of the credit mix and behaviour scores, minus 1 if any payment was delayed."""
    base_score = zero_if_null("credit_mix_score") + zero_if_null(
        "payment_behaviour_score"
    )
    delay_penalty = flag(col("num_of_delayed_payment") > 0)
    return features.withColumn("combined_risk_score", base_score - delay_penalty)


def comprehensive_risk_score(features: DataFrame) -> DataFrame:
    """Add the sum of the available risk components, or return the input unchanged if none exist."""
    scores = [
        zero_if_null(name) for name in RISK_COMPONENTS if name in features.columns
    ]
    return (
        features.withColumn("comprehensive_risk_score", sum_columns(scores))
        if scores
        else features
    )


def add_digital_engagement(features: DataFrame) -> DataFrame:
    """Flag rows whose clickstream measures have a positive sum."""
    return features.withColumn("digital_engagement_score", flag(col("fe_sum") > 0))


def add_income_to_age_ratio(features: DataFrame) -> DataFrame:
    """Add annual income divided by age, using `FALLBACK_AGE` for null or non-positive ages."""
    age = when(col("age") > 0, col("age")).otherwise(FALLBACK_AGE)
    return features.withColumn(
        "income_to_age_ratio", zero_if_null("annual_income") / age
    )


def add_loan_usage_ratios(features: DataFrame) -> DataFrame:
    """Add the balance and this month's payment as fractions of the loan amount."""
    loan_amount = col("loan_amt")
    return features.withColumns(
        {
            "loan_utilization_ratio": safe_divide(zero_if_null("balance"), loan_amount),
            "payment_completion_ratio": safe_divide(
                zero_if_null("paid_amt"), loan_amount
            ),
        }
    )

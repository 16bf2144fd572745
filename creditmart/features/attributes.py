"""Features derived from customer demographic attributes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditmart.functions.common import case_when, flag

# Ages outside this range are treated as invalid. The fallback is used when no age is known.
MIN_AGE = 18
MAX_AGE = 100
FALLBACK_AGE = 30

# Exclusive upper bounds of the age buckets, and inclusive lower bounds of the life stages.
AGE_BUCKETS = (
    (25, "18-24"),
    (35, "25-34"),
    (45, "35-44"),
    (55, "45-54"),
    (65, "55-64"),
)
OLDEST_AGE_BUCKET = "65+"
MIDDLE_AGE = 30
SENIOR_AGE = 50

SSN_PATTERN = r"^\d{3}-\d{2}-\d{4}\z"

# Mappings from flag column to occupation for the core and extended feature sets.
CORE_OCCUPATIONS = {
    "is_lawyer": "Lawyer",
    "is_mechanic": "Mechanic",
    "is_mediamanager": "Media_Manager",
}
EXTENDED_OCCUPATIONS = {
    "is_lawyer": "Lawyer",
    "is_mechanic": "Mechanic",
    "is_media_manager": "Media_Manager",
    "is_doctor": "Doctor",
    "is_engineer": "Engineer",
    "is_teacher": "Teacher",
    "is_manager": "Manager",
}

# Risk scores by occupation, from 1 (low) to 3 (high).
OCCUPATION_RISK = {
    "Lawyer": 1,
    "Doctor": 1,
    "Engineer": 1,
    "Mechanic": 3,
    "Media_Manager": 3,
}
DEFAULT_OCCUPATION_RISK = 2


def validate_ssn(attributes: DataFrame) -> DataFrame:
    """Add `ssn_valid`, flagging SSNs that fully match NNN-NN-NNNN (ASCII digits only)."""
    return attributes.withColumn("ssn_valid", flag(col("ssn").rlike(SSN_PATTERN)))


def age_bucket(attributes: DataFrame) -> DataFrame:
    """Add the ten-year bucket for the cleaned age."""
    cases = [(col("age") < upper_bound, bucket) for upper_bound, bucket in AGE_BUCKETS]
    return attributes.withColumn("age_bucket", case_when(cases, OLDEST_AGE_BUCKET))


def add_life_stage_flags(attributes: DataFrame) -> DataFrame:
    """One-hot encode the cleaned age into three life stage flags."""
    age = col("age")
    return attributes.withColumns(
        {
            "is_young_adult": flag(age < MIDDLE_AGE),
            "is_middle_aged": flag((age >= MIDDLE_AGE) & (age < SENIOR_AGE)),
            "is_senior": flag(age >= SENIOR_AGE),
        }
    )


def one_hot_encode_occupation(
    attributes: DataFrame, vocabulary: Mapping[str, str]
) -> DataFrame:
    """Add one flag per occupation in `vocabulary`. Matching is case- and whitespace-sensitive."""
    occupation = col("occupation")
    return attributes.withColumns(
        {
            column: flag(occupation == category)
            for column, category in vocabulary.items()
        }
    )


def add_occupation_risk(attributes: DataFrame) -> DataFrame:
    """Add the occupation risk score."""
    cases = [
        (col("occupation") == name, score) for name, score in OCCUPATION_RISK.items()
    ]
    return attributes.withColumn(
        "occupation_risk_score", case_when(cases, DEFAULT_OCCUPATION_RISK)
    )

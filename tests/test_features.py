"""Test business rule edge cases. All names, SSNs and amounts are synthetic."""

from collections import Counter

import pytest

from creditmart.features.loans import build_default_labels
from creditmart.plans import bronze, gold, silver
from creditmart.schemas import MEASURES
from tests.tables import (
    attributes,
    collect_multiset,
    make_clickstream,
    column,
    day,
    financials,
    make_ledger,
)

JULY = [day("2023-07-01")]

# Each case pairs (date, due, paid, overdue) with the expected (missed installments, dpd, label, health score).
DELINQUENCY_CASES = {
    "up to date": (("2023-07-01", 1000.0, 1000.0, 0.0), (0, 0, 0, 10)),
    "on the threshold": (("2023-07-01", 1000.0, 0.0, 1000.0), (1, 30, 1, 2)),
    "short February": (("2023-03-01", 1000.0, 0.0, 1000.0), (1, 28, 0, 2)),
    "leap February": (("2024-03-01", 1000.0, 0.0, 1000.0), (1, 29, 0, 2)),
    "part paid": (("2023-07-01", 1000.0, 500.0, 2500.0), (3, 91, 1, 2)),
    "nothing due": (("2023-01-01", 0.0, 0.0, 0.0), (0, 0, 0, 10)),
    "arrears with nothing due": (("2023-07-01", 0.0, 0.0, 500.0), (0, None, 0, 7)),
    "missing amounts": (("2023-07-01", 1000.0, None, float("nan")), (0, 0, 0, 7)),
    "one unit short": (("2023-08-01", 1000.0, 999.0, 1.0), (1, 31, 1, 3)),
    "overpaid": (("2023-08-01", 1000.0, 3500.0, -2500.0), (-2, 0, 0, 10)),
    "back to the year 1": (("2023-07-01", 1.0, 1.0, 24_270.0), (24_270, 738_701, 1, 3)),
    "25 centuries": (
        ("2023-07-01", 1.0, 1.0, 30_000.0),
        (30_000, 6 * 146_097 + 36_525, 1, 3),
    ),
    "absurd arrears": (
        ("2023-07-01", 1e-9, 1.0, float("inf")),
        (None, 2**31 - 1, 1, 3),
    ),
}


def test_delinquency_label_and_health_score(spark, any_ansi_mode):
    input_cols = ("snapshot_date", "due_amt", "paid_amt", "overdue_amt")
    rows = [
        dict(zip(input_cols, inputs), loan_id=case)
        for case, (inputs, _) in DELINQUENCY_CASES.items()
    ]
    loans_df = silver.ledger_extended(make_ledger(spark, *rows))
    labels_df = build_default_labels(
        loans_df, keep=("installments_missed", "dpd", "loan_health_score")
    )
    actual = {
        row.loan_id: (
            row.installments_missed,
            row.dpd,
            row.label,
            row.loan_health_score,
        )
        for row in labels_df.collect()
    }
    assert actual == {
        case: expected for case, (_, expected) in DELINQUENCY_CASES.items()
    }


def test_percentages_handle_zero_tenure_and_null_loan_amount(spark):
    loans_df = silver.ledger_extended(
        make_ledger(spark, {}, {"tenure": 0}, {"loan_amt": None})
    )
    pct_cols = (
        "installment_completion_pct",
        "payment_completion_pct",
        "debt_burden_pct",
    )
    assert loans_df.select(*pct_cols).collect() == [
        (60, 60, 10),
        (0, 60, None),
        (60, 0, 0),
    ]


def test_ledger_history_assumes_thirty_days_per_installment(spark):
    rows = [{}, {"snapshot_date": "2023-07-02"}, {"loan_start_date": ""}]
    rows.append({"installment_num": 2**30})
    overdue_df = make_ledger(spark, *(row | {"overdue_amt": 1.0} for row in rows))
    history_df = bronze.ledger_history(overdue_df, day("2023-12-01"))
    assert history_df.select("mob", "dpd").collect() == [
        (6, 31),
        (7, 32),
        (None, None),
        (6, None),
    ]


def test_clickstream_summary_stats(spark):
    measures = {name: i - 5.0 for i, name in enumerate(MEASURES, 1)}
    row = silver.clickstream_extended(make_clickstream(spark, measures)).first()
    assert (row.fe_sum, row.fe_mean, row.fe_range, row.fe_3_4_interaction) == (
        110,
        5.5,
        19,
        2,
    )
    assert (row.fe_sum_positive, row.fe_count_positive) == (120, 15)
    assert (row.fe_sum_negative, row.fe_count_negative) == (-10, 4)
    assert (row.fe_std, row.engagement_variability) == pytest.approx(
        (5.766281, 1.048415)
    )


def test_age_bucket_and_life_stage_boundaries(spark):
    ages = ["24", "25", "29.9", "30", "50", "64", "65"]
    attributes_df = attributes(
        spark, *({"customer_id": age, "age": age} for age in ages)
    )
    actual = (
        silver.attributes_extended(bronze.attributes(attributes_df, JULY))
        .orderBy("age")
        .collect()
    )
    assert [row.age_bucket for row in actual] == [
        "18-24",
        *["25-34"] * 3,
        "45-54",
        "55-64",
        "65+",
    ]
    assert [row.is_middle_aged + 2 * row.is_senior for row in actual] == [
        0,
        0,
        0,
        1,
        2,
        2,
        2,
    ]


def test_ssn_validation_requires_full_match(spark):
    ssns = [
        "000-12-3456",
        "000123456",
        "000-12-3456\n",
        " 000-12-3456",
        "０００-12-3456",
        None,
    ]
    attributes_df = attributes(
        spark, *({"customer_id": str(ssn), "ssn": ssn} for ssn in ssns)
    )
    validated_df = silver.attributes(bronze.attributes(attributes_df, JULY))
    assert collect_multiset(validated_df, "ssn", "ssn_valid") == Counter(
        zip(ssns, [1, 0, 0, 0, 0, 0])
    )


def test_parses_credit_history_age_to_months(spark, any_ansi_mode):
    expected = {
        "10 Years and 9 Months": 129,
        "3 Years": 36,
        "7 Months": 7,
        "2 Years 3 Months": None,
        "Many Years": None,
        "999999999 Years": None,
        "3 years": 0,
        "NA": 0,
        None: 0,
    }
    financials_df = financials(
        spark, *({"credit_history_age": text} for text in expected)
    )
    assert column(silver.financials(financials_df), "credit_history_months") == list(
        expected.values()
    )


def test_loan_type_count_includes_duplicates_and_empty_entries(spark):
    loan_types = [
        "Auto Loan, Auto Loan, and Payday Loan",
        "Auto Loan,,",
        "auto loan",
        "None",
        "",
        None,
    ]
    financials_df = silver.financials_extended(
        financials(spark, *({"type_of_loan": t} for t in loan_types))
    )
    assert column(financials_df, "num_loan_types") == [3, 3, 1, 0, 0, 0]
    assert column(financials_df, "has_auto_loan") == [1, 1, 0, 0, 0, 0]


def test_labels_are_joined_per_loan_for_multi_loan_customer(spark):
    loans_df = silver.ledger(
        make_ledger(spark, {}, {"loan_id": "L2", "overdue_amt": 2000.0})
    )
    features_df = gold.core_features(
        silver.clickstream(make_clickstream(spark, {}, {"customer_id": "stranger"})),
        loans_df,
        silver.attributes(bronze.attributes(attributes(spark, {"age": "40"}), JULY)),
        bronze.financials(
            financials(spark, {"annual_income": "8000_"}), JULY, silver.financials
        ),
    )
    assert len(features_df.columns) == 71
    assert collect_multiset(
        features_df, "loan_id", "mob", "age", "income_to_age_ratio"
    ) == Counter([("L1", 6, 40, 200), ("L2", 6, 40, 200), (None, 0, 0, 0)])
    labels_df = build_default_labels(loans_df)
    assert gold.join_features_labels(features_df, labels_df).count() == 4
    assert collect_multiset(
        gold.labelled_features(features_df, labels_df), "loan_id", "label"
    ) == Counter([("L1", 0), ("L2", 1)])


def test_extended_features_are_point_in_time_and_drop_pii_by_default(spark):
    dates = [*JULY, day("2023-08-01")]
    history_df = attributes(
        spark,
        {"occupation": "Lawyer"},
        {"occupation": "Mechanic", "snapshot_date": "7/20/2023"},
    )
    attributes_df = silver.attributes_extended(bronze.attributes(history_df, dates))
    loans_df = silver.ledger_extended(make_ledger(spark, {}))

    point_in_time_df = gold.extended_features(loans_df, dates, attributes=attributes_df)
    assert column(point_in_time_df, "comprehensive_risk_score") == [1]
    assert not set(gold.PERSONAL_IDENTIFIERS) & set(point_in_time_df.columns)
    latest_with_pii_df = gold.extended_features(
        loans_df,
        dates,
        attributes=attributes_df,
        point_in_time=False,
        keep_identifiers=True,
    )
    assert column(latest_with_pii_df, "comprehensive_risk_score") == [3]
    assert set(gold.PERSONAL_IDENTIFIERS) <= set(latest_with_pii_df.columns)
    assert (
        "comprehensive_risk_score"
        not in gold.extended_features(loans_df, dates).columns
    )


def test_first_missed_date_before_year_1_is_null(spark, any_ansi_mode):
    rows = [
        {"due_amt": 1.0, "overdue_amt": months} for months in (1.0, 24_270.0, 24_271.0)
    ]
    rows.append({"overdue_amt": 1000.0, "snapshot_date": "2023-03-31"})
    dates = column(
        silver.ledger_extended(make_ledger(spark, *rows)), "first_missed_date"
    )
    assert dates == [day("2023-06-01"), day("0001-01-01"), None, day("2023-02-28")]

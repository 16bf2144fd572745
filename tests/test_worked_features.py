"""Feature tests with hand-computed results for thresholds, nulls and ties. All customers are synthetic."""

import pytest

from creditmart.features import combined
from creditmart.plans import bronze, silver
from creditmart.queries.monthly import monthly_feature_store
from creditmart.schemas import DAILY_ATTRIBUTES, DAILY_FINANCIALS, TEXT, build_schema
from creditmart.session import create_literal_df
from tests.tables import (
    attributes,
    collect_multiset,
    daily_activity,
    day,
    financials,
    make_ledger,
    write_sources,
)

JULY = [day("2023-07-01")]

# Format: {output columns: (input columns, {input values: expected output values})}.
CORE_PROFILE_CASES = {
    "debt_to_income": (
        "outstanding_debt annual_income",
        {
            ("500", "12000"): [0.5],
            (None, "12"): [None],
            ("5", "0"): [0],
            ("5", None): [0],
        },
    ),
    "payment_to_income disposable_income": (
        "total_emi_per_month monthly_inhand_salary",
        {
            ("250", "1000"): [0.25, 750],
            ("250", "-1"): [0, -251],
            (None, "1000"): [None, None],
            ("250", None): [0, None],
        },
    ),
    "does_min_payment": (
        "payment_of_min_amount",
        {("Yes",): [1], ("yes",): [0], ("Yes ",): [0], (None,): [0]},
    ),
    "payment_behaviour_score": (
        "payment_behaviour",
        {
            ("Low_spent High_spent",): [3],
            ("Low_spent_Medium_spent",): [2],
            ("x Low_spent_Small",): [1],
            ("high_spent",): [0],
            (None,): [0],
        },
    ),
    "credit_mix_score": (
        "credit_mix",
        {
            ("Good",): [2],
            ("Standard",): [1],
            ("Bad",): [0],
            ("bad",): [1],
            (None,): [1],
        },
    ),
}
EXTENDED_PROFILE_CASES = {
    "investment_to_income_ratio": (
        "amount_invested_monthly monthly_inhand_salary",
        {("50", "200"): [0.25], (None, "200"): [None], ("50", "0"): [0]},
    ),
    "has_missed_payment installments_missed payment_reliability_score": (
        "num_of_delayed_payment payment_of_min_amount",
        {
            ("0", "Yes"): [0, 0, 7],
            ("0.5", "No"): [1, 0.5, 4.9],
            ("50", None): [1, 50, -5],
        }
        | {(None, "Yes"): [0, None, None]},
    ),
    "has_overdue_amt loan_amt overdue_amt": (
        "delay_from_due_date outstanding_debt",
        {
            ("0.5", "100"): [1, 120, 10],
            ("0", "100"): [0, 120, 0],
            (None, None): [0, None, 0],
        }
        | {("1", None): [1, None, None]},
    ),
    "installment_num balance": (
        "credit_history_age monthly_balance",
        {
            ("2 Years and 6 Months", "-3"): [2.5, -3],
            ("2 Years 6 Months", None): [None, None],
        },
    ),
    "financial_stress_score": (
        "credit_utilization_ratio outstanding_debt annual_income"
        " total_emi_per_month monthly_inhand_salary",
        {
            ("50", "1", "24", "1", "4"): [0.75],
            ("50.1", "1", "24", "1", "4"): [1.75],
            ("80", "1", "24", "1", "4"): [1.75],
            ("80.1", "1", "24", "1", "4"): [2.75],
            (None, "1", "-24", "1", "4"): [0.25],
            ("90", None, "24", "1", "4"): [None],
        },
    ),
    "credit_diversity_score": (
        "num_credit_card type_of_loan",
        {
            ("3", "Auto Loan, Auto Loan,"): [6],
            ("3", None): [3],
            (None, "Auto Loan"): [None],
        },
    ),
}


@pytest.mark.parametrize(
    "plan, outputs, given",
    [(silver.financials, *case) for case in CORE_PROFILE_CASES.items()]
    + [(silver.financials_extended, *case) for case in EXTENDED_PROFILE_CASES.items()],
)
def test_credit_profile_features(spark, plan, outputs, given):
    inputs, cases = given
    rows = [dict(zip(inputs.split(), case), customer_id=str(case)) for case in cases]
    result_df = plan(bronze.financials(financials(spark, *rows), JULY))
    actual_rows = result_df.select("customer_id", *outputs.split()).collect()
    assert {key: values for key, *values in actual_rows} == {
        str(case): pytest.approx(expected) for case, expected in cases.items()
    }


def test_occupation_is_one_hot_encoded(spark):
    occupations = [
        "Lawyer",
        "Mechanic",
        "Media_Manager",
        "Doctor",
        "Engineer",
        "Teacher",
        "Manager",
    ]
    rows = [
        {"customer_id": str(o), "occupation": o}
        for o in [*occupations, "lawyer", "Lawyer ", None]
    ]
    bronze_df = bronze.attributes(attributes(spark, *rows), JULY)
    for silver_df, flag_cols in [
        (silver.attributes(bronze_df), ["is_lawyer", "is_mechanic", "is_mediamanager"]),
        (
            silver.attributes_extended(bronze_df),
            [f"is_{name.lower()}" for name in occupations],
        ),
    ]:
        for occupation, *values in silver_df.select(
            "customer_id", *flag_cols
        ).collect():
            assert values == [
                int(occupation == name) for name in occupations[: len(flag_cols)]
            ]


@pytest.mark.parametrize(
    "feature, inputs, cases",
    [
        (
            combined.add_combined_risk_score,
            "credit_mix_score int, payment_behaviour_score int, num_of_delayed_payment double",
            {
                (2, 3, 0.0): (5,),
                (2, None, 0.5): (1,),
                (None, None, 9.0): (-1,),
                (1, 1, None): (2,),
            },
        ),
        (
            combined.add_digital_engagement,
            "fe_sum double",
            {(0.5,): (1,), (0.0,): (0,), (-1.0,): (0,), (None,): (0,)},
        ),
        (
            combined.add_loan_usage_ratios,
            "loan_amt double, balance double, paid_amt double",
            {
                (8.0, 4.0, 2.0): (0.5, 0.25),
                (8.0, None, None): (0, 0),
                (-8.0, 4.0, 2.0): (0, 0),
            }
            | {(0.0, 4.0, 2.0): (0, 0), (None, 4.0, 2.0): (0, 0)},
        ),
    ],
)
def test_cross_source_features(spark, feature, inputs, cases):
    actual_rows = feature(create_literal_df(spark, cases, inputs)).collect()
    assert actual_rows == [
        input_values + expected for input_values, expected in cases.items()
    ]


def test_month_end_features_join_on_customer_and_month(spark, tmp_path):
    def make_raw_df(schema, *rows):
        return create_literal_df(
            spark, rows, build_schema(**dict.fromkeys(schema.names, TEXT))
        )

    source_dir = write_sources(
        spark,
        tmp_path,
        loan_ledger=make_ledger(
            spark,
            {},
            {"snapshot_date": "8/1/2023"},
            {"customer_id": "C2"},
            {"customer_id": None},
        ),
        daily_activity=daily_activity(
            spark, {"page_views": "3"}, {"customer_id": None}
        ),
        daily_attributes=make_raw_df(
            DAILY_ATTRIBUTES, (None, "2023-07-09", "40", "1", "1")
        ),
        daily_financials=make_raw_df(
            DAILY_FINANCIALS,
            ("C1", "2023-07-30", "999", "0", "1", "1"),
            ("C1", "2023-07-31", "9", "1", "1", "1"),
            ("C1", "7/31/2023", "10", "30", "-4", "-3"),
            ("C2", "2023-07-02", None, "30", "0", "5"),
        ),
    )
    output_cols = (
        "customer_id",
        "snapshot_date",
        "net_worth",
        "savings_rate",
        "page_views",
        "age",
    )
    assert collect_multiset(monthly_feature_store(spark, source_dir), *output_cols) == {
        ("C1", day("2023-08-01"), -20, 0.25, 3, None): 1,
        ("C1", day("2023-09-01"), None, None, None, None): 1,
        ("C2", day("2023-08-01"), None, None, None, None): 1,
        (None, day("2023-08-01"), None, None, None, None): 1,
    }

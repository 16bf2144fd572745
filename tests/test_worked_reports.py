"""Report tests with hand-computed results for a few synthetic loans.

One missed installment is 28 days past due on 1 March, 30 on 1 July and 31 on 1 June or 1 August.
"""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from creditmart.queries.catalog import all_queries
from tests.tables import (
    attributes,
    collect_multiset,
    make_clickstream,
    day,
    financials,
    make_ledger,
    write_sources,
)

JANUARY, MARCH, JUNE, JULY, AUGUST = (
    day(f"2023-0{month}-01") for month in (1, 3, 6, 7, 8)
)
UNDATABLE_DELINQUENCY = {"due_amt": 0.0, "overdue_amt": 500.0}


def make_loan(loan_id, month=7, missed=0, mob=None, **overrides):
    """Build a ledger row for a January 2023 loan as of the start of `month` (1 = January 2023)."""
    snapshot_date = f"{2023 + (month - 1) // 12}-{(month - 1) % 12 + 1:02}-01"
    state = {
        "installment_num": month - 1 if mob is None else mob,
        "overdue_amt": 1000.0 * missed,
    }
    return {"loan_id": loan_id, "snapshot_date": snapshot_date} | state | overrides


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on the given rows and collects the result as a multiset."""

    def run_query(
        query_name,
        *loans,
        clicks=(),
        details=(),
        profiles=(),
        where="true",
        **extra_tables,
    ):
        source_dir = write_sources(
            spark,
            tmp_path,
            loan_ledger=make_ledger(spark, *loans),
            clickstream=make_clickstream(spark, *clicks),
            customer_attributes=attributes(spark, *details),
            customer_financials=financials(spark, *profiles),
            **extra_tables,
        )
        return collect_multiset(
            all_queries()[query_name](spark, source_dir).filter(where)
        )

    return run_query


def rows(*expected):
    return Counter(expected)


def test_bad_rate_by_mob(report):
    assert report(
        "bad_rate_by_mob",
        *[make_loan(None, missed=1, loan_start_date="2023-12-31")] * 2,
        make_loan("a", 3, missed=1, mob=6),
        make_loan("b", **UNDATABLE_DELINQUENCY),
        make_loan("c", installment_num=None),
        make_loan("young", loan_start_date="2024-01-01"),
        make_loan("no start", loan_start_date=None),
    ) == rows((6, 4, 2, 0.5), (0, 1, 0, 0.0))


def test_mob_values_by_date(report):
    assert report(
        "mob_values_by_date",
        make_loan("a"),
        make_loan("b", snapshot_date="7/1/2023"),
        make_loan("c", installment_num=None),
        make_loan("d", mob=9, snapshot_date="2023-07-02"),
    ) == rows((JULY, 6), (JULY, 0))


def test_vintage_curves(report):
    assert report(
        "vintage_curves",
        make_loan("cured", 6, missed=1, loan_start_date="2023-01-31"),
        make_loan("cured", 7, loan_start_date="2023-02-01"),
        make_loan("conflict", missed=1),
        make_loan("conflict", loan_start_date=None),
        make_loan("28 days", 3, missed=1, mob=6),
        make_loan("unknown", **UNDATABLE_DELINQUENCY),
        make_loan("no start", missed=1, loan_start_date=None),
        make_loan(None, missed=1),
    ) == rows((JANUARY, 5, 1, 1, 1, 1.0, 1.0), (JANUARY, 6, 4, 1, 2, 0.25, 0.5))


def test_roll_rates(report):
    # Two missed installments are 59 DPD on 1 March 2023 and 60 DPD a year later; three are 90 DPD.
    assert report(
        "roll_rates",
        *(make_loan(loan_id, 2) for loan_id in ("a", "b", "c", "gap", None)),
        make_loan("d", 2, **UNDATABLE_DELINQUENCY),
        *(
            make_loan(loan_id, 3, missed)
            for loan_id, missed in zip("aabcd", (0, 1, 2, 3, 3))
        ),
        make_loan(None, 3),
        make_loan("gap", 4),
        make_loan("leap", 14, missed=1),
        make_loan("leap", 15, missed=2),
    ) == rows(
        (MARCH, "current", "1-29", 1, 0.25),
        (MARCH, "current", "30-59", 1, 0.25),
        (MARCH, "current", "90+", 2, 0.5),
        (day("2024-03-01"), "30-59", "60-89", 1, 1.0),
    )


def test_ledger_continuity_check(report):
    assert report(
        "ledger_continuity_check",
        *(
            make_loan(loan_id, 6)
            for loan_id in ("sound", "sound", "break", "conflict", "gap")
        ),
        make_loan("sound", 7, balance=3000.004, customer_id=None),
        make_loan("break", 7, balance=3000.006),
        make_loan("conflict", 7, balance=1.0),
        make_loan("conflict", 7, balance=1.0, customer_id="c1"),
        make_loan("gap", 9),
        make_loan("orphan", customer_id=None),
    ) == rows(
        ("break", 0, 0, 1, 1),
        ("conflict", 0, 1, 0, 2),
        ("gap", 2, 0, 0, 1),
        ("orphan", 0, 0, 0, 0),
    )


def test_portfolio_risk_by_month(report):
    # The first four loans have health scores of 10, 10, 5 and 3.
    assert report(
        "portfolio_risk_by_month",
        make_loan(None, customer_id=None),
        make_loan("overpaid", missed=-1),
        make_loan("a", missed=1),
        make_loan("b", missed=2),
        make_loan("mid-month", snapshot_date="2023-07-15"),
    ) == rows(
        (JULY, "Low", 2, 1, 8000, 0, 10),
        (JULY, "Medium", 1, 1, 4000, 1000, 5),
        (JULY, "High", 1, 1, 4000, 2000, 3),
        (JULY, "All", 4, 1, 16000, 3000, 7),
    )


def test_customer_exposure(report):
    assert report(
        "customer_exposure",
        make_loan("a", missed=1, balance=1.0),
        make_loan("a", balance=5.0),
        make_loan("b", missed=-3, balance=2.0),
        make_loan("a", 12, **UNDATABLE_DELINQUENCY),
        make_loan("a", 13),
        make_loan(None, missed=5),
        make_loan("c", missed=5, customer_id=None),
    ) == rows(
        ("C1", JULY, 2, 1, 7, 1000, 30, 30),
        ("C1", day("2023-12-01"), 1, 0, 4000, 500, 0, 30),
        ("C1", day("2024-01-01"), 1, 0, 4000, 0, 0, 0),
    )


def test_label_definition_grid(report):
    assert report(
        "label_definition_grid",
        *(
            make_loan(loan_id, 7, missed)
            for loan_id, missed in zip("aabcd", (0, 1, 2, 0, 3))
        ),
        *(make_loan(loan_id, 11, missed) for loan_id, missed in zip("abc", (1, 0, 1))),
        *(
            make_loan("young", month, 3, loan_start_date="2024-01-01")
            for month in (7, 11)
        ),
        where="mob = 6 OR label_def = '30dpd_3mob'",
    ) == rows(
        (30, 3, "30dpd_3mob", 0, 0, 0, 0, None, None),
        (30, 6, "30dpd_6mob", 3, 2, 2, 1, 0.5, 0.5),
        (60, 6, "60dpd_6mob", 3, 1, 2, 0, 0.0, 0.0),
        (90, 6, "90dpd_6mob", 3, 0, 2, 0, None, 0.0),
    )


def test_ever_delinquent_label(report):
    assert report(
        "ever_delinquent_label",
        *(make_loan("cured", month, missed=1) for month in (1, 3, 6, 8)),
        make_loan("cured", 7),
        make_loan("twice", 7),
        make_loan("twice", 8, missed=1, mob=6),
        make_loan("unknown", **UNDATABLE_DELINQUENCY),
        make_loan("young", 6, missed=1),
    ) == rows(
        ("cured", JULY, 0, 1, JUNE, 3),
        ("twice", JULY, 1, 1, AUGUST, 1),
        ("unknown", JULY, 0, 0, None, 1),
    )


def test_dpd_definition_gap(report):
    # Under the schedule-based definition, the sixth installment is due 150 days after loan start.
    assert report(
        "dpd_definition_gap",
        make_loan("30 and 30", missed=1, loan_start_date="2023-01-02"),
        make_loan("30 and 29", missed=1, loan_start_date="2023-01-03"),
        make_loan("30 and null", missed=1, loan_start_date=None),
        make_loan("null and 45", snapshot_date="2023-07-15", **UNDATABLE_DELINQUENCY),
        make_loan(None),
        make_loan("too late", snapshot_date="2024-12-02"),
    ) == rows((6, 5, 2, 1, 2, 1))


def test_label_store_reconciliation(report):
    assert report(
        "label_store_reconciliation",
        make_loan("agrees", missed=1),
        make_loan("cured", missed=1),
        make_loan("cured"),
        make_loan("cured", snapshot_date="2023-07-20"),
        make_loan("moved on"),
        make_loan("moved on", mob=7, snapshot_date="2023-07-20"),
        *(
            make_loan(loan_id, snapshot_date="2023-07-20")
            for loan_id in ("mid-month", None)
        ),
    ) == rows(
        ("cured", "label_differs", 1, 0, JULY, AUGUST),
        ("moved on", "core_only", 0, None, JULY, None),
        ("mid-month", "monthly_only", None, 0, None, AUGUST),
    )


def test_label_changes_from_corrections(spark, report):
    late_rows = [
        make_loan("worse", missed=1),
        make_loan("new"),
        make_loan("gone", mob=7),
        make_loan("same", balance=1.0),
    ]
    late_rows.append(make_loan("mid-month", snapshot_date="2023-07-20"))
    received_at = lit(datetime(2023, 8, 1))
    assert report(
        "label_changes_from_corrections",
        *(make_loan(loan_id) for loan_id in ("worse", "gone", "same", None)),
        make_loan("conflict", missed=1),
        make_loan("conflict", customer_id="C2"),
        ledger_late_rows=make_ledger(spark, *late_rows).withColumn(
            "received_at", received_at
        ),
    ) == rows(
        ("worse", "C1", JULY, 0, 1, "label_changed", "updated"),
        ("new", "C1", JULY, None, 0, "label_added", "inserted"),
        ("gone", "C1", JULY, 0, None, "label_removed", "updated"),
        ("conflict", "C2", JULY, 1, 0, "label_changed", "kept"),
    )


def test_label_feature_coverage(report):
    def make_snapshots(**dates):
        return [
            {"customer_id": customer_id, "snapshot_date": date_str}
            for customer_id, date_str in dates.items()
        ]

    assert report(
        "label_feature_coverage",
        *(
            make_loan("x", customer_id=customer_id)
            for customer_id in ("a", "a", "b", "c", None)
        ),
        clicks=make_snapshots(a="7/1/2023", b="2023-06-30") * 2
        + [{"customer_id": None}],
        details=make_snapshots(a="2023-07-01", b="2023-01-01", c="n/a"),
        profiles=make_snapshots(a="2022-01-01", b="2023-07-02"),
    ) == rows((JULY, 5, 2, 3, 2, 2, 1))


def test_default_rate_by_segment(report):
    assert report(
        "default_rate_by_segment",
        make_loan("a", missed=1),
        make_loan("b"),
        *(make_loan("c", customer_id=customer_id) for customer_id in ("C2", None)),
        details=[
            {"age": "25", "occupation": "lawyer"},
            {"customer_id": "C2", "age": "70", "snapshot_date": "2023-07-02"},
        ],
        profiles=[{"credit_mix": "_"}, {"customer_id": None, "credit_mix": "Good"}],
    ) == rows(
        ("age_bucket", "25-34", 2, 1, 0.5, 2.0),
        ("age_bucket", "Unknown", 2, 0, 0.0, 0.0),
        ("occupation", "lawyer", 2, 1, 0.5, 2.0),
        ("occupation", "Unknown", 2, 0, 0.0, 0.0),
        ("credit_mix", "Unknown", 4, 1, 0.25, 1.0),
    )


def test_approx_score_auc(report):
    # The defaulted loan ties with one non-defaulted loan and outscores both loans of customer "lower".
    card_counts = {"bad": "2", "tied": "2", "lower": "1", "unscored": None}
    assert report(
        "approx_score_auc",
        *(
            make_loan("x", missed=int(customer == "bad"), customer_id=customer)
            for customer in [*card_counts, "lower", "z"]
        ),
        profiles=[
            {"customer_id": customer, "num_credit_card": count}
            for customer, count in card_counts.items()
        ],
    ) == rows(
        (JULY, "credit_diversity_score", 1, 3, 2.5 / 3),
        (JULY, "financial_stress_score", 1, 4, 0.5),
        (JULY, "payment_reliability_score", 0, 0, None),
    )


def test_latest_customer_profile(report):
    assert report(
        "latest_customer_profile",
        details=[
            {"age": "9", "occupation": "greater as text"},
            {"age": "10", "occupation": "smaller as text"},
            {"age": "99", "snapshot_date": "6/30/2023"},
            {"customer_id": "undated", "snapshot_date": "n/a"},
        ],
        profiles=[
            dict(
                customer_id="C2",
                annual_income="5_",
                outstanding_debt="5_",
                credit_mix="_",
            ),
            dict(customer_id="C2", outstanding_debt="7"),
            dict(customer_id=""),
        ],
    ) == rows(
        ("C1", JULY, "greater as text", None, None, None, None),
        ("C2", None, None, JULY, 5, None, "_"),
    )


def test_duplicate_key_report(report):
    assert report(
        "duplicate_key_report",
        *[make_loan("copy", balance=None)] * 2,
        make_loan(
            "copy",
            balance=float("nan"),
            snapshot_date="7/1/2023",
            loan_start_date="1/1/2023",
        ),
        make_loan("conflict"),
        make_loan("conflict", customer_id=None),
        make_loan("Copy"),
        *[make_loan("")] * 4,
        make_loan("undated", snapshot_date="n/a"),
        where="table_name IN ('loan_ledger', 'clickstream')",
    ) == rows(("loan_ledger", 11, 5, 3, 2, 1, 3), ("clickstream", 0, 0, 0, 0, 0, 0))


def test_source_profile(report):
    assert report(
        "source_profile", {}, {}, where="column_name IN ('tenure', 'fe_20', 'age')"
    ) == rows(
        ("loan_ledger", "tenure", 4, "int", 2, 11),
        ("clickstream", "fe_20", 22, "double", 0, 22),
        ("customer_attributes", "age", 3, "string", 0, 6),
    )


def test_missing_value_counts(report):
    assert report(
        "missing_value_counts",
        {"balance": float("nan"), "loan_start_date": "2/30/2023", "loan_id": " "},
        {"balance": None, "loan_start_date": "", "loan_id": "n/a"},
        profiles=[
            {"annual_income": raw_income}
            for raw_income in ("5_", "5__", " 5 ", "_", "", None)
        ],
        where="column_name IN ('balance', 'loan_start_date', 'loan_id', 'annual_income')",
    ) == rows(
        ("loan_ledger", "balance", 2, 2, 0),
        ("loan_ledger", "loan_start_date", 2, 1, 1),
        ("loan_ledger", "loan_id", 2, 0, 0),
        ("customer_financials", "annual_income", 6, 2, 2),
    )


def test_rows_per_snapshot(report):
    assert report(
        "rows_per_snapshot",
        *(
            {"snapshot_date": date_str}
            for date_str in ("2023-07-01", "07/01/2023", "2023-07-09", "n/a")
        ),
        where="table_name = 'loan_ledger' AND (row_count > 0 OR snapshot_date = DATE '2023-08-01')",
    ) == rows(
        ("loan_ledger", JULY, 2, 1),
        ("loan_ledger", day("2023-07-09"), 1, 0),
        ("loan_ledger", AUGUST, 0, 1),
    )


def test_top_values(report):
    values = ["z", "z", "z", "", None, "b", "b", *"éaZYXWVUT"]
    ranked = [("z", 3), (None, 2), ("b", 2), *((value, 1) for value in "TUVWXYZ")]
    assert report(
        "top_values",
        details=[{"occupation": value} for value in values],
        where="column_name = 'occupation'",
    ) == rows(
        *(
            ("customer_attributes", "occupation", rank, *entry)
            for rank, entry in enumerate(ranked, 1)
        )
    )

"""Test report edge cases and compare approximate aggregates with exact results."""

import math
from collections import Counter

import numpy as np
import pytest

from creditmart.analysis import distributions, portfolio, stores
from creditmart.plans import gold, silver
from creditmart.queries import profiling, sql
from creditmart.session import create_literal_df
from creditmart.sources.raw import CORE_SOURCES, DAILY_FEEDS
from tests.comparing import run_sql
from tests.tables import collect_multiset, day, make_ledger

STATEMENTS = sql.load_statements()
JUNE, JULY = day("2023-06-01"), day("2023-07-01")
LABEL_SCHEMA = "customer_id string, snapshot_date date, loan_id string, label int"


def assert_quantile_within_tolerance(estimate, values, quantile):
    sorted_values, n = sorted(values), len(values)
    min_rank = max(math.floor((quantile - 0.01) * n), 1)
    max_rank = math.ceil((quantile + 0.01) * n)
    assert estimate in sorted_values[min_rank - 1 : max_rank]


def test_approx_median_age_rank_error_is_within_one_percent(spark, small_dir):
    age_expr = sql.PARSE_MACROS["integer"].replace("@", "age")
    statement = f"SELECT processing_date, {age_expr} AS age FROM ({STATEMENTS['bronze_attributes']})"
    ages_by_date = (
        run_sql(statement, small_dir).to_pandas().groupby("processing_date").age
    )
    actual = profiling.approx_median_age(spark, small_dir).collect()
    assert len(actual) == ages_by_date.ngroups
    for row in actual:
        ages = ages_by_date.get_group(row.processing_date)
        assert (row.age_count, row.repair_count) == (
            ages.count(),
            sum(~ages.between(18, 100)),
        )
        assert_quantile_within_tolerance(row.median_age, ages.dropna(), 0.5)


def test_approx_distinct_customers_is_within_five_percent(spark, small_dir):
    date_expr = sql.PARSE_MACROS["date"].replace("@", "snapshot_date")
    statement = " UNION ALL ".join(
        f"""SELECT '{name}', coalesce(month, 'all'), count(*), count(DISTINCT customer_id)
            FROM (SELECT customer_id, strftime({date_expr}, '%Y-%m') AS month FROM {name})
            WHERE customer_id <> '' AND month IS NOT NULL GROUP BY ROLLUP (month)"""
        for name in CORE_SOURCES + DAILY_FEEDS
    )
    expected = sorted(
        tuple(row.values()) for row in run_sql(statement, small_dir).to_pylist()
    )
    actual = sorted(profiling.approx_distinct_customers(spark, small_dir).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )


def test_boxplot_stats_and_outliers(spark, any_size):
    df = create_literal_df(
        spark, zip([1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 100.0, None]), "x double"
    )
    summary_df, outliers_df = distributions.compute_boxplot_stats(df, "x")
    assert summary_df.collect() == [(8, 2.75, 4.5, 6.25, 1.0, 7.0, 0, 1)]
    assert outliers_df.collect() == [(100.0,)]


def test_histograms_of_constant_infinite_and_empty_columns(spark):
    rows = [(7, 0.0, None), (7, 3.0, None), (None, float("inf"), float("nan"))]
    df = create_literal_df(spark, rows, "constant int, x double, blank double")
    assert collect_multiset(
        distributions.compute_histograms({"t": df}, bins=2).drop("table_name")
    ) == Counter(
        [
            ("constant", 0, 6.5, 7.0, 0),
            ("constant", 1, 7.0, 7.5, 2),
            ("x", 0, 0.0, 1.5, 1),
            ("x", 1, 1.5, 3.0, 1),
        ]
    )


def test_psi_is_zero_for_baseline_and_null_without_baseline(spark):
    rows = [(JUNE, 1.0, None), (JUNE, 2.0, None), (JULY, None, 5.0)]
    df = create_literal_df(spark, rows, "snapshot_date date, x double, y double")
    drift_df = distributions.compute_population_stability(df, ["x", "y"], (JUNE, JUNE))
    psi = {(row.feature_name, row.snapshot_date): row.psi for row in drift_df.collect()}
    full_shift_psi = 2 * (0.0001 - 0.5) * math.log(0.0002) + 0.9999 * math.log(10_000)
    assert psi == pytest.approx(
        {
            ("x", JUNE): 0,
            ("x", JULY): full_shift_psi,
            ("y", JUNE): None,
            ("y", JULY): None,
        }
    )


def test_bucket_without_observed_transitions_is_absorbing(spark):
    june_rows = [
        {"loan_id": loan_id, "snapshot_date": str(JUNE)} for loan_id in ("L1", "L2")
    ]
    loans_df = silver.ledger(
        make_ledger(spark, *june_rows, {}, {"loan_id": "L2", "overdue_amt": 1000.0})
    )
    projected_df = portfolio.project_delinquency(loans_df, JULY, months=2)
    assert collect_multiset(
        projected_df.where("step_no = 2 AND expected_loans > 0").drop("step_no")
    ) == Counter([("current", 0.25), ("30-59", 1.75)])


def test_audit_counts_joined_pairs_and_flags_label_leakage_columns(spark):
    rows = [("C1", JULY, "L1", 6), ("C1", JULY, None, 6), (None, JULY, None, 0)]
    labels_df = create_literal_df(spark, rows, LABEL_SCHEMA)
    features_df = labels_df.withColumnRenamed("label", "mob").selectExpr(
        "*", "1 AS Was_DEFAULT"
    )
    assert stores.build_store_audit(features_df, labels_df).collect() == [
        (3, 5, 3, 4, 2, 1, "customer_id,loan_id,snapshot_date", "was_default")
    ]


def test_preview_matches_first_rows_of_complete_join(spark):
    rows = [
        ("C2", JULY, loan_id, label)
        for loan_id in (None, "L1", "L1", "L2")
        for label in (1, 0)
    ]
    labels_df = create_literal_df(
        spark, [*rows, ("C3", JUNE, "L9", 0), (None, JUNE, "L8", 1)], LABEL_SCHEMA
    )
    features_df = labels_df.drop("label")
    sort_cols = ["snapshot_date", "customer_id", "loan_id", "label_loan_id", "label"]
    expected = (
        gold.join_features_labels(features_df, labels_df)
        .orderBy(*sort_cols)
        .select(*sort_cols)
        .take(7)
    )
    assert (
        stores.preview_joined_stores(features_df, labels_df, n=7)
        .select(*sort_cols)
        .collect()
        == expected
    )


def test_correlations_list_every_feature_for_empty_input(spark):
    empty_df = create_literal_df(spark, [], "label int, x double, y double")
    assert collect_multiset(stores.compute_label_correlations(empty_df)) == Counter(
        [("x", 0, None, None, None), ("y", 0, None, None, None)]
    )

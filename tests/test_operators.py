"""Tests for filters, column operators, cleaning and rollups."""

from collections import Counter

import pytest
from pyspark.sql.types import FloatType, NumericType

from creditmart.operators import cleaning, columns, copies, filters, rollups
from creditmart.schemas import DAILY_ACTIVITY, DATE, INT, LEDGER, TEXT, build_schema
from creditmart.session import create_literal_df
from tests.tables import collect_multiset, daily_activity, day, make_ledger

JANUARY = day("2023-01-01")
FEBRUARY = day("2023-02-01")


def test_date_filters_match_on_string_and_date_columns(spark):
    date_strings = [
        "2022-12-31",
        "1/1/2023",
        "01/01/2023",
        "2023-01-31",
        "2023-02-01",
        "n/a",
        None,
    ]
    raw_df = make_ledger(spark, *({"snapshot_date": text} for text in date_strings))
    typed_df = cleaning.conform_to_schema(raw_df, LEDGER)
    for df in (raw_df, typed_df):
        assert filters.filter_snapshot(df, [JANUARY]).count() == 2
        assert filters.filter_snapshot(df, []).count() == 0
        assert filters.filter_previous_month(df, [FEBRUARY]).count() == 3
    assert filters.filter_upto(typed_df, JANUARY).count() == 3
    assert filters.filter_date_range(typed_df, JANUARY, FEBRUARY).count() == 4


def test_matured_loans_start_strictly_before_cutoff_date(spark):
    rows = [
        {},
        {"installment_num": 10},
        {"loan_start_date": "2/1/2023"},
        {"loan_start_date": None},
    ]
    loans_df = cleaning.conform_to_schema(make_ledger(spark, *rows), LEDGER)
    assert filters.filter_matured_loans(loans_df, FEBRUARY).count() == 2
    assert filters.filter_matured_loans(loans_df, FEBRUARY, installment=10).count() == 1


def test_columns_are_selected_by_prefix_type_or_presence(spark):
    df = create_literal_df(spark, [], "fe_1 double, fe_note string, age int")
    assert columns.feature_names(df, prefix="fe_") == ["fe_1", "fe_note"]
    assert columns.feature_names(df, data_type=NumericType) == ["fe_1", "age"]
    assert columns.select_features(df, ["age", "absent"], skip_absent=True).columns == [
        "age"
    ]


def test_colliding_columns_are_prefixed_or_dropped(spark):
    left_df = create_literal_df(spark, [], "id int, loan_id int")
    right_df = create_literal_df(spark, [], "id int, loan_id int, label int")
    prefixed_df = columns.resolve_collisions(left_df, right_df, ["id"], "prefix")
    assert prefixed_df.columns == ["id", "label_loan_id", "label"]
    assert columns.resolve_collisions(left_df, right_df, ["id"], "drop").columns == [
        "id",
        "label",
    ]


def test_enforce_schema_casts_invalid_values_to_null(spark, any_ansi_mode):
    rows = [
        ("23.7", "", float("nan"), "2/1/2023", ""),
        ("23_", "x", 1.5, "soon", "kept"),
    ]
    raw_df = create_literal_df(
        spark, rows, "n string, t string, x double, d string, other string"
    )
    typed_df = cleaning.enforce_schema(
        raw_df, build_schema(n=INT, t=TEXT, x=FloatType(), d=DATE)
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "int",
        "string",
        "float",
        "date",
        "string",
    ]
    assert typed_df.collect() == [
        (23, None, None, FEBRUARY, ""),
        (None, "x", 1.5, None, "kept"),
    ]


def test_enforce_schema_reports_missing_columns(spark):
    with pytest.raises(ValueError, match="tenure"):
        cleaning.enforce_schema(make_ledger(spark).drop("tenure"), LEDGER)


def test_mean_is_imputed_per_date(spark):
    rows = [(JANUARY, 1.0), (JANUARY, 3.0), (JANUARY, None), (FEBRUARY, None)]
    imputed_df = cleaning.impute_mean(
        create_literal_df(spark, rows, "snapshot_date date, x double"), ["x"]
    )
    assert collect_multiset(imputed_df) == Counter(
        [(JANUARY, 1.0), (JANUARY, 3.0), (JANUARY, 2.0), (FEBRUARY, 0.0)]
    )


@pytest.mark.parametrize("approximate", [False, True])
def test_out_of_range_ages_are_imputed_with_lower_median_per_date(
    spark, any_size, approximate
):
    rows = [(JANUARY, age) for age in (-500, 18, 35, 40, 100, 4000, None)] + [
        (FEBRUARY, None)
    ]
    ages_df = create_literal_df(spark, rows, "processing_date date, age int")
    imputed_df = cleaning.impute_median_range(
        ages_df, "age", 18, 100, 30, approximate=approximate
    )
    expected = [(JANUARY, age) for age in (35, 18, 35, 40, 100, 35, 35)] + [
        (FEBRUARY, 30)
    ]
    assert collect_multiset(imputed_df) == Counter(expected)


def test_fill_defaults_skips_excluded_columns(spark):
    nulls_df = create_literal_df(
        spark, [(None, None, None)], "id string, kind string, n int"
    )
    filled_df = cleaning.fill_defaults(
        nulls_df, text="Unknown", exclude=["id"], widen=True
    )
    assert filled_df.collect() == [(None, "Unknown", 0.0)]
    assert filled_df.dtypes[-1] == ("n", "double")


def test_activity_is_truncated_only_after_aggregation(spark, any_ansi_mode):
    rows = [{"session_duration": "1", "time_on_site": "3e9"}, {"session_duration": "2"}]
    rows += [{"page_views": "0.1"}] * 10
    daily_df = cleaning.conform_to_schema(
        daily_activity(spark, *rows), DAILY_ACTIVITY
    ).coalesce(1)
    assert rollups.monthly_activity(daily_df).collect() == [
        ("C1", day("2023-08-01"), 12, 1, 1, None)
    ]


def test_activity_is_not_rounded_before_truncation(spark, any_ansi_mode):
    # Map one month's space-separated values to the expected (mean, sum).
    cases = {
        "59.9999999999": (59, 59),
        "0.9999999999": (0, 0),
        "28.999999999999996": (28, 28),
        "-1.9 -2": (-1, -3),
        "0.1 0.2 2.7": (1, 3),
        "1e300 6 -1e300": (2, 6),
        "2147483647.5 2147483647.5": (2147483647, None),
        "1e999 1": (None, None),
        "n/a": (None, None),
    }
    rows = [
        {"customer_id": case, "session_duration": value, "page_views": value}
        for case in cases
        for value in case.split()
    ]
    daily_df = cleaning.conform_to_schema(daily_activity(spark, *rows), DAILY_ACTIVITY)
    monthly_df = rollups.monthly_activity(daily_df)
    assert {
        row[0]: (row.session_duration, row.page_views) for row in monthly_df.collect()
    } == cases


def test_duplicates_are_numbered_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(copies, "COPIES_PER_BLOCK", 2)
    df = create_literal_df(spark, [("a",)] * 5 + [(None,)] * 2 + [("b",)], "id string")
    expected = [*(("a", i) for i in range(5)), (None, 0), (None, 1), ("b", 0)]
    assert collect_multiset(copies.number_duplicates(df)) == Counter(expected)


def test_monthly_last_state_keeps_latest_row_including_nulls(spark):
    rows = [
        ("a", JANUARY, 9),
        ("a", day("2023-01-31"), None),
        ("a", day("2023-03-01"), 1),
    ]
    daily_df = create_literal_df(spark, rows, "id string, snapshot_date date, x int")
    assert collect_multiset(rollups.monthly_last_state(daily_df, ["id"])) == Counter(
        [("a", FEBRUARY, None), ("a", day("2023-04-01"), 1)]
    )

"""Tests for record version selection, checked against a brute-force reference implementation."""

from collections import Counter
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from creditmart.operators import versions
from creditmart.run_dates import month_starts
from creditmart.session import create_literal_df
from tests.tables import collect_multiset, day

SCHEMA = "id string, snapshot_date date, text string"
RUN_DATES = month_starts("2023-01-01", "2023-04-01")

IDS = st.sampled_from(["a", "A", "a ", None])
DAYS = st.sampled_from(
    [None, date(2022, 5, 5), date(2023, 2, 15), date(2023, 4, 2), *RUN_DATES]
)
# The last two sort one way by code point and the other way in UTF-16.
TEXTS = st.sampled_from([None, "B", "a", "～", "\U0001f600"])
HISTORIES = st.lists(st.tuples(IDS, DAYS, TEXTS), min_size=15, max_size=40)
hypothesis_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def get_record_as_of(history, key, as_of):
    candidates = [
        row for row in history if row[0] == key and row[1] and row[1] <= as_of
    ]
    return max(candidates, key=lambda row: (row[1], row[2] or ""), default=None)


@hypothesis_settings
@given(HISTORIES)
def test_state_as_of_returns_latest_version_per_run_date(spark, history):
    states_df = versions.state_as_of(
        create_literal_df(spark, history, SCHEMA), ["id"], RUN_DATES
    )
    expected = [
        (*row, run_date)
        for key in {row[0] for row in history}
        for run_date in RUN_DATES
        if (row := get_record_as_of(history, key, run_date))
    ]
    assert collect_multiset(states_df) == Counter(expected)


@hypothesis_settings
@given(HISTORIES, st.lists(st.tuples(IDS, DAYS), min_size=10, max_size=20))
def test_as_of_join_excludes_future_versions(spark, history, lookups):
    lookups_df = create_literal_df(spark, lookups, "id string, asked_on date")
    histories = {"version": create_literal_df(spark, history, SCHEMA)}
    matches = [
        key and as_of and get_record_as_of(history, key, as_of)
        for key, as_of in lookups
    ]
    expected = [
        (*row, version and version[1:]) for row, version in zip(lookups, matches)
    ]
    assert collect_multiset(
        versions.join_as_of(lookups_df, "id", "asked_on", histories)
    ) == Counter(expected)


def test_unchanged_versions_do_not_start_an_interval(spark):
    texts = [None, None, "x", None]
    history_df = create_literal_df(spark, zip("aaaa", RUN_DATES, texts), SCHEMA)
    january, _, march, april = RUN_DATES
    assert collect_multiset(
        versions.build_validity_intervals(history_df, "id")
    ) == Counter(
        [
            ("a", 1, january, march, None),
            ("a", 2, march, april, "x"),
            ("a", 3, april, None, None),
        ]
    )


def test_rows_repeat_for_run_dates_on_or_after_snapshot_date(spark):
    rows = [
        ("a", day("2023-02-15"), None),
        ("late", day("2023-04-02"), None),
        ("none", None, None),
    ]
    repeated_df = versions.repeat_on_later_dates(
        create_literal_df(spark, rows, SCHEMA), RUN_DATES, "run"
    )
    assert collect_multiset(repeated_df, "id", "run") == Counter(
        ("a", run_date) for run_date in RUN_DATES[2:]
    )

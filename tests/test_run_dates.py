"""Tests for run date utilities and the training window."""

import pytest

from creditmart.modeling.dataset import TrainingWindow
from creditmart.run_dates import (
    add_months,
    parse_run_date,
    days_of_previous_month,
    month_starts,
)
from tests.tables import day


def test_month_starts_includes_month_of_start_date():
    expected = tuple(map(day, ["2023-11-01", "2023-12-01", "2024-01-01"]))
    assert month_starts("2023-11-15", "2024-01-01") == expected
    assert month_starts("2024-01-01", "2023-11-15") == ()


def test_add_months_clamps_to_month_end():
    assert add_months(day("2024-03-31"), -1) == day("2024-02-29")
    assert add_months(day("2024-01-15"), -13) == day("2022-12-15")


def test_previous_month_crosses_year_boundary():
    days = days_of_previous_month(day("2024-01-01"))
    assert (days[0], days[-1], len(days)) == (day("2023-12-01"), day("2023-12-31"), 31)


@pytest.mark.parametrize("text", ["2023-02-30", "1/1/2023", "20230101", "2023-1-1", ""])
def test_malformed_dates_are_rejected(text):
    with pytest.raises(ValueError):
        parse_run_date(text)


def test_training_window_holds_out_last_two_months():
    window = TrainingWindow(day("2024-09-01"))
    assert (window.fit_start, window.fit_end) == (day("2023-07-01"), day("2024-06-30"))
    assert (window.oot_start, window.oot_end) == (day("2024-07-01"), day("2024-08-31"))
    assert (window.days[0], window.days[-1]) == (window.fit_start, window.oot_end)
    assert window.model_version == "credit_model_2024_09_01"

"""Utilities for parsing and generating job run dates."""

import calendar
import re
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from creditmart.session import create_literal_df


def parse_run_date(value: date | str) -> date:
    """Convert a date or yyyy-MM-dd string to a date, raising ValueError for an invalid string."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", value):
        raise ValueError(f"expected a date written yyyy-MM-dd, got {value!r}")
    return date.fromisoformat(value)


def add_months(base_date: date, months: int) -> date:
    """Add calendar months to `base_date`, clamping to the last day of a shorter month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(
        year, month + 1, min(base_date.day, calendar.monthrange(year, month + 1)[1])
    )


def month_starts(start: date | str, end: date | str) -> tuple[date, ...]:
    """Return the first day of every month from the month of `start` through `end`."""
    first_month = parse_run_date(start).replace(day=1)
    end_date = parse_run_date(end)
    num_months = (
        (end_date.year - first_month.year) * 12 + end_date.month - first_month.month + 1
    )
    return tuple(add_months(first_month, offset) for offset in range(num_months))


def days_of_previous_month(run_date: date) -> list[date]:
    """Return every date in the calendar month before the month of `run_date`."""
    month_end = run_date.replace(day=1) - timedelta(days=1)
    return [month_end.replace(day=day) for day in range(1, month_end.day + 1)]


def calendar_table(
    spark: SparkSession, dates: Iterable[date], column: str
) -> DataFrame:
    """Build a date spine from `dates` so that reports can include dates with no data."""
    return create_literal_df(spark, zip(dates), f"{column} date")


def collect_snapshot_dates(df: DataFrame) -> list[date]:
    """Return the distinct `snapshot_date` values in ascending order.

    Dates have low cardinality, so collecting them to the driver is safe.
    """
    return sorted(df.agg(collect_set("snapshot_date")).first()[0])

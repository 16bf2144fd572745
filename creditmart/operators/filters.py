"""Row filters by date and by loan age."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from creditmart.functions.parsing import format_date_variants
from creditmart.run_dates import days_of_previous_month


def filter_snapshot(
    df: DataFrame, dates: Iterable[date], column: str = "snapshot_date"
) -> DataFrame:
    """Keep rows where `column` is one of `dates`.

    String columns are compared against each date's supported formats instead of being parsed. This
    allows predicate pushdown to the file scan, so only matching rows are ever parsed.
    """
    if isinstance(df.schema[column].dataType, StringType):
        date_literals = [
            f"'{date_str}'" for day in dates for date_str in format_date_variants(day)
        ]
    else:
        date_literals = [f"DATE '{day.isoformat()}'" for day in dates]
    return df.filter(
        f"`{column}` IN ({', '.join(date_literals)})" if date_literals else "false"
    )


def filter_previous_month(df: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Keep rows dated in the calendar month before any of `dates`."""
    return filter_snapshot(
        df, [day for run_date in dates for day in days_of_previous_month(run_date)]
    )


def filter_upto(df: DataFrame, end_date: date) -> DataFrame:
    """Keep rows whose already parsed `snapshot_date` is on or before `end_date`."""
    return df.filter(f"snapshot_date <= DATE '{end_date.isoformat()}'")


def filter_date_range(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Keep rows whose already parsed `snapshot_date` is within the inclusive date range."""
    return filter_upto(df, end_date).filter(
        f"snapshot_date >= DATE '{start_date.isoformat()}'"
    )


def filter_mob(loans: DataFrame, mob: int) -> DataFrame:
    """Keep loans at exactly `mob` months on book."""
    return loans.filter(col("mob") == mob)


def filter_matured_loans(
    loans: DataFrame, cutoff_date: date, installment: int | None = None
) -> DataFrame:
    """Keep rows for loans that started before `cutoff_date`, optionally for one installment."""
    matured_df = loans.filter(col("loan_start_date") < cutoff_date)
    if installment is None:
        return matured_df
    return matured_df.filter(col("installment_num") == installment)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all of `columns` are non-null."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))

"""Column helpers shared by features and reports."""

import operator
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_add, expr, last_day, lit, when


def flag(condition: Column) -> Column:
    """Return 1 where `condition` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def case_when(cases: Iterable[tuple[Column, object]], otherwise: object) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    (condition, value), *remaining_cases = cases
    result = when(condition, value)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result.otherwise(otherwise)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of `columns`, added from left to right."""
    return reduce(operator.add, columns)


def zero_if_null(column: Column | str) -> Column:
    """Replace nulls in `column` with 0."""
    return coalesce(column, lit(0))


def safe_divide(
    numerator: Column, denominator: Column, otherwise: float = 0.0
) -> Column:
    """Return `numerator / denominator`, or `otherwise` for a null or non-positive denominator."""
    return when(denominator > 0, numerator / denominator).otherwise(otherwise)


def next_month_start(date_column: Column | str) -> Column:
    """Return the first day of the month after `date_column`."""
    return date_add(last_day(date_column), 1)


def date_array(dates: Iterable[date]) -> Column:
    """Build an array literal from `dates`."""
    literals = ", ".join(f"'{day}'" for day in dates)
    return expr(f"CAST(array({literals}) AS ARRAY<DATE>)")

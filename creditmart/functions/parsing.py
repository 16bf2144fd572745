"""Strict parsers for numeric and date strings. Invalid input yields null instead of an error.

Spark casts accept values invalid in the feeds ('NaN', '1d', '2023-01'), so a regex guards each.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    when,
)

INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
MONTH_FIRST_DATE_PATTERN = r"^\d\d?/\d\d?/(?!0000)\d{4}\z"


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, allowing leading and trailing spaces."""
    return when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a decimal string and truncate it toward zero, returning null on int32 overflow."""
    return parse_number(text).try_cast("int")


def parse_income(text: Column, lenient: bool = False) -> Column:
    """Parse an income, stripping the single trailing underscore that the export often adds.

    With `lenient`, parse only the leading digits and dots and ignore the rest.
    """
    if lenient:
        return parse_number(regexp_extract(text, r"^[\d.]*", 0))
    return parse_number(regexp_replace(text, r"_\z", ""))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd or M/d/yyyy format."""
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    year_first = concat_ws("-", substring_index(text, "/", -1), month_and_day)
    return (
        when(text.rlike(ISO_DATE_PATTERN), text)
        .when(text.rlike(MONTH_FIRST_DATE_PATTERN), year_first)
        .try_cast("date")
    )


def format_date_variants(day: date) -> list[str]:
    """Return every string that `parse_date` parses as `day`."""
    month_first_variants = {
        f"{day.month:0{month_width}}/{day.day:0{day_width}}/{day.year:04}"
        for month_width in (1, 2)
        for day_width in (1, 2)
    }
    return [day.isoformat(), *sorted(month_first_variants)]

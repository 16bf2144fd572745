"""Parse CSV exports delivered as raw lines: file_name, line_no, source_name and line_text.

Each line is parsed independently, so a malformed line cannot corrupt adjacent records.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    array_size,
    arrays_zip,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    nullif,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from creditmart.functions.common import sum_columns, case_when, flag
from creditmart.functions.csv_text import split_fields
from creditmart.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN, parse_date
from creditmart.operators.cleaning import enforce_schema
from creditmart.operators.joins import join_on_keys

LINE_KEY = ("file_name", "line_no")


class ParsedLines(NamedTuple):
    """The parsed `rows` of one source, and its `malformed` lines with their original text."""

    rows: DataFrame
    malformed: DataFrame


def parse_lines(lines: DataFrame, source_name: str, schema: StructType) -> ParsedLines:
    """Parse the lines of `source_name` using `schema`, skipping empty lines and headers.

    A line is malformed if it has invalid quoting or the wrong number of fields. In other lines,
    a field that fails type conversion becomes null and changes `status` from 'ok' to 'bad_value'.
    """
    split_lines = _filter_data_lines(lines, source_name, schema.names).withColumn(
        "_fields", split_fields(col("line_text"))
    )
    is_well_formed = array_size("_fields").eqNullSafe(len(schema))
    raw_df = split_lines.filter(is_well_formed).select(
        *LINE_KEY,
        array_size(array_remove("_fields", "")).alias("_filled"),
        *(
            get("_fields", position).alias(name)
            for position, name in enumerate(schema.names)
        ),
    )
    parsed_count = sum_columns(flag(isnotnull(name)) for name in schema.names)
    status = when(parsed_count < col("_filled"), "bad_value").otherwise("ok")
    return ParsedLines(
        rows=enforce_schema(raw_df, schema).select(
            *LINE_KEY, status.alias("status"), *schema.names
        ),
        malformed=split_lines.filter(~is_well_formed).select(*LINE_KEY, "line_text"),
    )


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (integer, decimal, date or text) for each column of each file.

    Line 1 is the header. All values are checked, so one invalid value widens its column to text.
    """
    value = col("value")
    type_checks = {
        "integer": value.rlike(INTEGER_PATTERN),
        "decimal": value.rlike(DECIMAL_PATTERN),
        "date": parse_date(value).isNotNull(),
    }
    by_column = _explode_fields(lines).groupBy("file_name", "column_no", "column_name")
    counts = by_column.agg(
        count(value).alias("filled_count"),
        *(count_if(check).alias(type_name) for type_name, check in type_checks.items()),
    )
    non_null_count = col("filled_count")
    inferred_type = case_when(
        [
            ((non_null_count > 0) & (col(type_name) == non_null_count), type_name)
            for type_name in type_checks
        ],
        "text",
    )
    return counts.withColumn("inferred_type", inferred_type).drop(*type_checks)


def _explode_fields(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per field, skipping those whose width differs from the header's.

    Header lines are kept with null values, so a file with no data still reports its columns.
    """
    text = col("line_text")
    non_empty_lines = lines.filter(text != "")
    headers = non_empty_lines.filter(col("line_no") == 1).select(
        "file_name", text.alias("header"), split_fields(text).alias("names")
    )
    return (
        join_on_keys(non_empty_lines, ["file_name"], lookups=[headers], how="inner")
        .withColumns({"fields": split_fields(text), "is_data": text != col("header")})
        .filter(array_size("fields") == array_size("names"))
        .select("file_name", "is_data", posexplode(arrays_zip("names", "fields")))
        .select(
            "file_name",
            (col("pos") + 1).alias("column_no"),
            nullif("col.names", lit("")).alias("column_name"),
            when(col("is_data"), nullif("col.fields", lit(""))).alias("value"),
        )
    )


def _filter_data_lines(
    lines: DataFrame, source_name: str, columns: Sequence[str]
) -> DataFrame:
    is_data = ~col("line_text").isin("", ",".join(columns))
    return lines.filter((col("source_name") == source_name) & is_data)

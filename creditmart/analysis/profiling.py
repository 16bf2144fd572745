"""Data quality profiling for source tables, passed as a mapping from table name to DataFrame."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    date_format,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    row_number,
    trunc,
    when,
)
from pyspark.sql.types import StringType

from creditmart.functions.common import zero_if_null
from creditmart.functions.parsing import parse_date, parse_income, parse_number
from creditmart.operators.cleaning import enforce_schema, normalize_missing
from creditmart.operators.columns import feature_names, melt, name_at, union_all
from creditmart.run_dates import calendar_table
from creditmart.schemas import DATE, FINANCIAL_NUMERIC_COLUMNS, amend_schema

Tables = Mapping[str, DataFrame]

DATE_COLUMNS = ("snapshot_date", "loan_start_date")
NUMERIC_STRING_COLUMNS = ("age", *FINANCIAL_NUMERIC_COLUMNS)

# Parsers the silver layer applies to source columns that arrive as strings.
COLUMN_PARSERS: Mapping[str, Callable[[Column], Column]] = {
    **dict.fromkeys(DATE_COLUMNS, parse_date),
    **dict.fromkeys(NUMERIC_STRING_COLUMNS, parse_number),
    "annual_income": parse_income,
}

# Distinct counts use HyperLogLog sketches with 2^14 buckets, for a standard error of 0.8%.
SKETCH_BITS = 14


def union_table_reports(
    tables: Tables, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `report_fn` to each table and union the results, adding a `table_name` column."""
    return union_all(
        report_fn(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def profile_tables(tables: Tables) -> DataFrame:
    """Return each column's position and data type, with its table's row and column counts."""

    def profile_table(df: DataFrame) -> DataFrame:
        names, types = zip(*df.dtypes)
        row_count_df = df.agg(count("*").alias("row_count"))
        return row_count_df.select("row_count", posexplode(lit(list(names)))).select(
            col("col").alias("column_name"),
            (col("pos") + 1).alias("column_no"),
            name_at(types, "pos").alias("data_type"),
            "row_count",
            lit(len(names)).alias("column_count"),
        )

    return union_table_reports(tables, profile_table)


def count_nulls(tables: Tables) -> DataFrame:
    """Count missing values per column, and unparseable values that would become null when cast."""

    def count_table_nulls(df: DataFrame) -> DataFrame:
        string_columns = feature_names(df, data_type=StringType)
        non_null_counts = {name: count(name) for name in df.columns}
        parseable_counts = non_null_counts | {
            name: count(parse(col(name)))
            for name, parse in COLUMN_PARSERS.items()
            if name in string_columns
        }
        totals_df = normalize_missing(df).agg(
            count("*").alias("row_count"),
            lit(df.columns).alias("column_name"),
            array(*non_null_counts.values()).alias("present"),
            array(*parseable_counts.values()).alias("readable"),
        )
        column_stats = inline(arrays_zip("column_name", "present", "readable"))
        return totals_df.select("row_count", column_stats).select(
            "column_name",
            "row_count",
            (col("row_count") - col("present")).alias("missing_count"),
            (col("present") - col("readable")).alias("unreadable_count"),
        )

    return union_table_reports(tables, count_table_nulls)


def top_values(tables: Tables, k: int = 10) -> DataFrame:
    """Return the `k` most frequent values per string column, grouping missing values as null."""

    def count_values(df: DataFrame) -> DataFrame:
        string_columns = feature_names(df, data_type=StringType)
        counts_df = (
            melt(normalize_missing(df), [], string_columns)
            .groupBy("column_no", "value")
            .count()
        )
        return counts_df.select(name_at(string_columns), "value", "count").toDF(
            "column_name", "value_text", "value_count"
        )

    # Spark applies a per-task top-k limit before the shuffle for this window.
    frequency_window = Window.partitionBy("table_name", "column_name").orderBy(
        desc("value_count"), "value_text"
    )
    ranked_df = union_table_reports(tables, count_values).withColumn(
        "rank_no", row_number().over(frequency_window)
    )
    return ranked_df.filter(col("rank_no") <= k).select(
        "table_name", "column_name", "rank_no", "value_text", "value_count"
    )


def rows_per_snapshot(tables: Tables, run_dates: Sequence[date]) -> DataFrame:
    """Count rows per snapshot date, including run dates with no data. Null dates are excluded."""

    def count_by_date(df: DataFrame) -> DataFrame:
        # Aggregate first to parse each distinct date string once instead of once per row.
        counts_df = _normalize_dates_and_nulls(df.groupBy("snapshot_date").count())
        calendar_df = calendar_table(df.sparkSession, run_dates, "snapshot_date")
        return union_all(
            [counts_df, calendar_df.withColumn("is_run_date", lit(1))]
        ).fillna(0)

    # Drop null dates by filtering on the count; a date filter would be pushed down to the scan.
    dated_row_count = F.sum(when(col("snapshot_date").isNotNull(), col("count")))
    return (
        union_table_reports(tables, count_by_date)
        .groupBy("table_name", "snapshot_date")
        .agg(
            dated_row_count.alias("row_count"),
            F.max("is_run_date").alias("is_run_date"),
        )
        .filter(col("row_count").isNotNull())
    )


def count_duplicate_keys(tables: Tables) -> DataFrame:
    """Count null, duplicate and conflicting keys in each table.

    The key is `snapshot_date` plus `loan_id`, or `customer_id` if the table has no `loan_id`.
    """

    def profile_keys(df: DataFrame) -> DataFrame:
        id_column = "loan_id" if "loan_id" in df.columns else "customer_id"
        key_counts_df = (
            _normalize_dates_and_nulls(df)
            .groupBy(*df.columns)
            .agg(count("*").alias("_copies"))
            .groupBy(id_column, "snapshot_date")
            .agg(F.sum("_copies").alias("rows"), count("*").alias("variants"))
        )
        has_key = col(id_column).isNotNull() & col("snapshot_date").isNotNull()
        rows_per_key = col("rows")
        return key_counts_df.agg(
            zero_if_null(F.sum(rows_per_key)).alias("row_count"),
            zero_if_null(F.sum(when(~has_key, rows_per_key))).alias("keyless_rows"),
            count_if(has_key).alias("key_count"),
            count_if(has_key & (rows_per_key > 1)).alias("repeated_keys"),
            count_if(has_key & (col("variants") > 1)).alias("conflicting_keys"),
            zero_if_null(F.max(when(has_key, rows_per_key))).alias("max_rows_per_key"),
        )

    return union_table_reports(tables, profile_keys)


def count_distinct_customers(tables: Tables) -> DataFrame:
    """Count rows and approximate distinct customers per month, with overall totals under 'all'."""

    def build_monthly_sketches(df: DataFrame) -> DataFrame:
        valid_df = _normalize_dates_and_nulls(
            df.select("customer_id", "snapshot_date")
        ).dropna()
        return valid_df.groupBy(trunc("snapshot_date", "month").alias("month")).agg(
            count("*").alias("rows"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )

    periods = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    return (
        union_table_reports(tables, build_monthly_sketches)
        .withColumn("month_name", periods)
        .groupBy("table_name", "month_name")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customer_estimate"),
        )
    )


def _normalize_dates_and_nulls(df: DataFrame) -> DataFrame:
    """Parse date columns and convert missing values to null."""
    date_types = {name: DATE for name in DATE_COLUMNS if name in df.columns}
    return enforce_schema(df, amend_schema(df.schema, **date_types))

"""Distributions of numeric columns: histograms, box plots, quantiles and drift."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    ln,
    map_from_entries,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from creditmart.analysis.profiling import NUMERIC_STRING_COLUMNS, Tables
from creditmart.features.attributes import FALLBACK_AGE, MAX_AGE, MIN_AGE
from creditmart.functions.common import sum_columns, flag, zero_if_null
from creditmart.functions.parsing import parse_integer
from creditmart.operators.cleaning import SKETCH_ACCURACY, conform_to_schema
from creditmart.operators.columns import feature_names, melt, name_at, union_all
from creditmart.operators.filters import filter_date_range
from creditmart.operators.ranks import values_at_ranks
from creditmart.schemas import DOUBLE, build_schema

QUARTILES = (0.25, 0.5, 0.75)

# Lower bound on bin fractions, which keeps the log term of the population stability index finite.
MIN_BIN_FRACTION = 0.0001


def compute_histograms(tables: Tables, bins: int = 30) -> DataFrame:
    """Compute equal-width histograms for all numeric and numeric-string columns.

    Empty bins are kept, and the last bin includes its upper bound. Constants span value +/- 0.5.
    """
    table_names, column_names, melted_dfs = [], [], []
    for table_name, df in tables.items():
        numeric_columns = (
            *feature_names(df, data_type=NumericType),
            *NUMERIC_STRING_COLUMNS,
        )
        schema = build_schema(
            **{name: DOUBLE for name in df.columns if name in numeric_columns}
        )
        melted_dfs.append(
            melt(
                conform_to_schema(df, schema),
                [],
                schema.names,
                first_no=len(column_names),
            )
        )
        table_names += [table_name] * len(schema)
        column_names += schema.names

    values_df = union_all(melted_dfs).filter(F.abs("value") < float("inf"))
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bounds_df = values_df.groupBy("column_no").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    low = col("low")
    value_range = col("high") - col("low")
    bin_no = col("bin_no")
    bin_index = floor(try_divide(bins * (col("value") - low), value_range))
    # The bounds have only one row per column, so they are safe to broadcast.
    counts_df = (
        values_df.join(broadcast(bounds_df), "column_no")
        .groupBy("column_no", least(bin_index, lit(bins - 1)).alias("bin_no"))
        .agg(
            F.count("*").alias("count"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    return _fill_empty_bins(counts_df, bins).select(
        name_at(table_names).alias("table_name"),
        name_at(column_names).alias("column_name"),
        bin_no,
        (low + bin_no * value_range / bins).alias("bin_low"),
        (low + (bin_no + 1) * value_range / bins).alias("bin_high"),
        col("count").alias("value_count"),
    )


def _fill_empty_bins(counts_df: DataFrame, bins: int) -> DataFrame:
    """Add a zero `count` for each missing `bin_no` below `bins`, grouping by the other columns."""
    counts_by_bin = map_from_entries(collect_list(struct("bin_no", "count")))
    return (
        counts_df.groupBy(*counts_df.drop("bin_no", "count").columns)
        .agg(counts_by_bin.alias("count"))
        .withColumn("bin_no", explode(sequence(lit(0), lit(bins - 1))))
        .withColumn("count", zero_if_null(col("count")[col("bin_no")]))
    )


class BoxPlot(NamedTuple):
    """Box plot result: a single-row `summary` and the input rows flagged as `outliers`."""

    summary: DataFrame
    outliers: DataFrame


def compute_boxplot_stats(
    df: DataFrame, column: str, iqr_factor: float = 1.5
) -> BoxPlot:
    """Compute exact quartiles, whiskers and outliers (over `iqr_factor` * IQR beyond Q1 or Q3)."""
    q1, q2, q3 = (
        lit(quartile).cast("double") for quartile in _compute_quartiles(df, column)
    )
    value = col(column)
    too_low = value < q1 - iqr_factor * (q3 - q1)
    too_high = value > q3 + iqr_factor * (q3 - q1)
    inlier_value = when(~too_low & ~too_high, value)
    summary_df = df.agg(
        F.count(value).alias("value_count"),
        q1.alias("q1"),
        q2.alias("q2"),
        q3.alias("q3"),
        F.min(inlier_value).alias("whisker_low"),
        F.max(inlier_value).alias("whisker_high"),
        count_if(too_low).alias("outliers_low"),
        count_if(too_high).alias("outliers_high"),
    )
    return BoxPlot(summary_df, df.filter(too_low | too_high))


def _compute_quartiles(df: DataFrame, column: str) -> list[float | None]:
    """Compute exact quartiles using linear interpolation between adjacent ranks."""

    def get_adjacent_ranks(n: Column) -> list[Column]:
        return [
            round_fn(q * (n - 1)) + 1 for q in QUARTILES for round_fn in (floor, ceil)
        ]

    values_df = df.unpivot([], column, "column_name", "value")
    rows = values_at_ranks(
        values_df, col("value"), ["column_name"], get_adjacent_ranks
    ).collect()
    if not rows:
        return [None] * len(QUARTILES)
    [(_, count, rank_values)] = rows
    return [
        lower + (upper - lower) * (q * (count - 1) % 1)
        for q, lower, upper in zip(QUARTILES, rank_values[::2], rank_values[1::2])
    ]


def compute_approx_quantiles(
    df: DataFrame, group_column: str, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles per group. Each is an observed value within 0.1% of the exact rank."""
    probabilities = lit([percentile / 100 for percentile in percentiles])
    # One aggregate per column keeps group cardinality low, so the sketches merge without a sort.
    sketches = [
        struct(
            lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            percentile_approx(name, probabilities, SKETCH_ACCURACY).alias("estimates"),
        )
        for name in columns
    ]
    return (
        df.groupBy(group_column)
        .agg(array(*sketches).alias("columns"))
        .select(group_column, inline("columns"))
        .select(
            "*", posexplode(lit(list(percentiles))).alias("position", "percent_point")
        )
        .withColumn("estimate", get("estimates", "position"))
        .select(group_column, "column_name", "percent_point", "value_count", "estimate")
    )


def summarize_age_imputation(bronze_attributes_df: DataFrame) -> DataFrame:
    """Count parseable ages and ages needing imputation per run date, and estimate the median."""
    ages_df = bronze_attributes_df.select(
        "processing_date", parse_integer(col("age")).alias("age")
    )
    valid_count = count_if(col("age").between(MIN_AGE, MAX_AGE))
    median = coalesce(percentile_approx("age", 0.5, SKETCH_ACCURACY), lit(FALLBACK_AGE))
    return ages_df.groupBy("processing_date").agg(
        F.count("age").alias("age_count"),
        (F.count("*") - valid_count).alias("repair_count"),
        median.cast("double").alias("median_age"),
    )


def compute_population_stability(
    df: DataFrame, columns: Sequence[str], baseline: tuple[date, date], bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) per column and date against a `baseline` period.

    Bin edges are the baseline's exact quantiles, with an extra bin for nulls. PSI is null for
    columns with no baseline values.
    """
    count = col("count")
    is_null_bin = flag(col("bin_no") == bins)
    baseline_count = count * flag(col("snapshot_date").between(*baseline))

    def window_sum(value: Column, *partition_columns: str) -> Column:
        return F.sum(value).over(Window.partitionBy("column_no", *partition_columns))

    def bin_fraction(bin_count: Column, total_count: Column) -> Column:
        return greatest(try_divide(bin_count, total_count), lit(MIN_BIN_FRACTION))

    fractions_df = _count_by_quantile_bin(df, columns, baseline, bins).withColumns(
        {
            "has_baseline": window_sum(baseline_count * (1 - is_null_bin)) > 0,
            "expected": bin_fraction(
                window_sum(baseline_count, "bin_no"), window_sum(baseline_count)
            ),
            "actual": bin_fraction(count, window_sum(count, "snapshot_date")),
        }
    )
    actual = col("actual")
    expected = col("expected")
    divergence = when(col("has_baseline"), (actual - expected) * ln(actual / expected))
    return fractions_df.groupBy(
        name_at(columns).alias("feature_name"), "snapshot_date"
    ).agg(
        F.sum(count).alias("row_count"),
        F.sum(count * is_null_bin).alias("missing_count"),
        F.sum(divergence).alias("psi"),
    )


def _count_by_quantile_bin(
    df: DataFrame, columns: Sequence[str], baseline: tuple[date, date], bins: int
) -> DataFrame:
    """Count rows per `column_no`, date and `bin_no`. Nulls are assigned to bin number `bins`."""
    values_df = melt(df, ["snapshot_date"], columns)
    edges_df = values_at_ranks(
        filter_date_range(values_df, *baseline),
        col("value"),
        ["column_no"],
        lambda n: [ceil(step * n / bins) for step in range(1, bins)],
    )
    num_edges_below = sum_columns(
        flag(col("picked")[index] < col("value")) for index in range(bins - 1)
    )
    bin_no = when(col("value").isNull(), bins).otherwise(num_edges_below)
    # The bin edges have only one row per column, so they are safe to broadcast.
    binned_df = values_df.join(broadcast(edges_df), "column_no", "left").withColumn(
        "bin_no", bin_no
    )
    counts_df = binned_df.groupBy("column_no", "snapshot_date", "bin_no").count()
    return _fill_empty_bins(counts_df, bins + 1)

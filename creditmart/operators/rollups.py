"""Daily-to-monthly rollups. Each monthly row is dated the first day of the following month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, nullif, try_sum, when

from creditmart.functions.common import next_month_start
from creditmart.operators.versions import latest_per_key

# Doubles of this magnitude or more have no fractional part and risk overflowing a decimal.
DOUBLE_EXACT_INT_LIMIT = 2.0**53


def monthly_last_state(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest full row per key and month. Months without rows are not forward-filled."""
    with_month_df = daily_df.withColumn("_month", next_month_start("snapshot_date"))
    latest_df = latest_per_key(with_month_df, [*keys, "_month"])
    return latest_df.withColumn("snapshot_date", col("_month")).drop("_month")


def monthly_activity(daily_df: DataFrame) -> DataFrame:
    """Aggregate web activity per customer and month.

    Computes the row count, mean session duration, total page views and mean time on site. Metrics
    are truncated toward zero after aggregation and become null on 32-bit integer overflow. Supports
    streaming DataFrames.
    """
    metrics = {
        "session_duration": _truncated_mean("session_duration"),
        "page_views": _truncated_sum("page_views"),
        "time_on_site": _truncated_mean("time_on_site"),
    }
    month = next_month_start("snapshot_date").alias("snapshot_date")
    return daily_df.groupBy("customer_id", month).agg(
        count("*").alias("row_count"),
        *(metric.try_cast("int").alias(name) for name, metric in metrics.items()),
    )


def _truncated_mean(column: str) -> Column:
    """Return the mean truncated toward zero. Truncating the sum first gives the same result."""
    return call_function("div", _truncated_sum(column), nullif(count(column), lit(0)))


def _truncated_sum(column: str) -> Column:
    """Return the sum truncated toward zero, using decimal arithmetic to avoid rounding errors.

    A floating-point sum depends on row order, and adding 0.1 ten times can give just under 1. Very
    large values are summed separately so they are included without overflowing the decimal.
    """
    value = col(column)
    is_large = F.abs(value) >= DOUBLE_EXACT_INT_LIMIT
    decimal_sum = try_sum(when(is_large, 0.0).otherwise(value).cast("decimal(38, 18)"))
    large_sum = F.sum(when(is_large, value).otherwise(0.0))
    return when(large_sum == 0, decimal_sum.try_cast("long")).otherwise(
        (decimal_sum + large_sum).try_cast("long")
    )

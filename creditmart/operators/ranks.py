"""Exact order statistics for groups that are too large for one task.

A window partitioned by label or date would sort a large share of the table in a single task.
Instead, each group's values are range-partitioned into ordered slices and processed in parallel.
Only the aggregates, one row per slice, are combined.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    exists,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from creditmart.functions.common import sum_columns, flag
from creditmart.session import materialize, materialize_small

# Maps the size of a group to positions within it.
Positions = Callable[[Column], Sequence[Column]]


def ordered_slices(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Add `_slice`, a range partition ID that is non-decreasing in `value` within each group.

    Partition bounds are sampled, so the IDs are only stable within one evaluation of the result.
    Aggregate duplicate values first, because equal values land in the same partition.
    """
    return rows.repartitionByRange(*by, value).withColumn(
        "_slice", spark_partition_id()
    )


def exclusive_running_sum(
    column: str, partition_by: Sequence[str], order_by: str
) -> Column:
    """Return the running sum of `column` per `partition_by` group, excluding the current row."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(column).over(window) - col(column)


def values_at_ranks(
    rows: DataFrame,
    value: Column,
    by: Sequence[str],
    ranks_fn: Positions,
    unique: bool = False,
) -> DataFrame:
    """Return each group's non-null `value_count` and its values at the given ranks as `picked`.

    Ranks are one-based, and a rank beyond the group size yields null. Group keys must be non-null
    and low-cardinality, such as dates, labels or column names. Set `unique` to skip a shuffle when
    all values are distinct.
    """
    values_df = rows.select(*by, value.alias("_value"))
    if unique:
        counts_df = values_df.withColumn("_count", lit(1))
    else:
        counts_df = values_df.groupBy(*by, "_value").agg(count("*").alias("_count"))
    counts_df = counts_df.filter(col("_value").isNotNull())
    ranks = ranks_fn(col("value_count"))

    candidates_df = _filter_slices_by_rank(counts_df, by, ranks).withColumn(
        "_below",
        col("_offset") + exclusive_running_sum("_count", [*by, "_offset"], "_value"),
    )
    rank_values = [
        F.min(when(_contains_rank(rank, "_below"), col("_value"))) for rank in ranks
    ]
    return candidates_df.groupBy(*by, "value_count").agg(
        array(*rank_values).alias("picked")
    )


def _filter_slices_by_rank(
    counts_df: DataFrame, by: Sequence[str], ranks: Sequence[Column]
) -> DataFrame:
    """Keep values from slices that contain any of `ranks`, adding each slice's rank `_offset`."""
    slices_df = (
        ordered_slices(counts_df, by, "_value")
        .groupBy(*by, "_slice")
        .agg(
            F.min("_value").alias("_least"),
            F.max("_value").alias("_greatest"),
            F.sum("_count").alias("_count"),
        )
        .withColumns(
            {
                "_offset": exclusive_running_sum("_count", by, "_slice"),
                "value_count": F.sum("_count").over(Window.partitionBy(*by)),
            }
        )
        .filter(exists(array(*ranks), lambda rank: _contains_rank(rank, "_offset")))
        .drop("_slice", "_count")
    )
    # Safe to broadcast: at most one slice per group and rank. Match slices by bounds, not by ID.
    return counts_df.join(broadcast(slices_df), list(by)).filter(
        col("_value").between(col("_least"), col("_greatest"))
    )


def _contains_rank(rank: Column, offset_column: str) -> Column:
    return (rank - col(offset_column)).between(1, col("_count"))


def assign_rank_bands(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str],
    cutoffs_fn: Positions,
) -> DataFrame:
    """Add `band` by rank within each group: 0 up to the first cutoff, 1 up to the second, etc.

    Band sizes are exact, even when a cutoff falls among tied rows. Only the sort keys are shuffled:
    bands are assigned by comparing each row's key with the first key of every band.
    """
    sort_key = struct(*order_by, monotonically_increasing_id().alias("_tiebreak"))
    # Materialize so the tiebreaker is the same when band boundaries are computed and applied.
    keyed_df = materialize(rows.withColumn("_sort_key", sort_key))
    boundaries_df = values_at_ranks(
        keyed_df,
        col("_sort_key"),
        by,
        lambda n: [cutoff + 1 for cutoff in cutoffs_fn(n)],
        unique=True,
    )
    num_cutoffs = len(cutoffs_fn(lit(0)))
    band = sum_columns(
        flag(col("_sort_key") >= col("picked")[index]) for index in range(num_cutoffs)
    )
    # Safe to broadcast: one row per group.
    joined_df = keyed_df.join(
        broadcast(materialize_small(boundaries_df)), list(by), "left"
    )
    return joined_df.select(*rows.columns, band.alias("band"))

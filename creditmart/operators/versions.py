"""Deduplication and point-in-time lookups for versioned records.

Versions are aggregated before any window is applied, so hot keys are reduced on the map side and
each window contains at most one row per key and day.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    xxhash64,
)

from creditmart.functions.common import date_array
from creditmart.operators.columns import select_features, union_all
from creditmart.operators.filters import filter_not_null, filter_upto


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("snapshot_date",),
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate on `keys`, keeping the full row with the greatest `order` values.

    Null keys are grouped like any other value. Ties are broken by the greatest remaining columns in
    schema order, with nulls lowest, so the result is independent of row order. Columns in `overall`
    are instead computed by the given aggregates over all rows for the key. Supports streaming
    DataFrames.
    """
    overall = overall or {}
    tiebreak_columns = [
        name for name in df.columns if name not in (*keys, *order, *overall)
    ]
    fields_sql = ", ".join(f"`{name}`" for name in (*order, *tiebreak_columns))
    latest_df = _group_by_hashed_keys(df, keys).agg(
        expr(f"max(struct({fields_sql})) AS _row"),
        *(aggregate.alias(name) for name, aggregate in overall.items()),
    )
    return select_features(latest_df.select("*", "_row.*"), df.columns)


def _group_by_hashed_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by `keys` with a leading hash to speed up sort-based aggregation over structs.

    Spark compares an eight-byte prefix before comparing full keys. IDs often share a prefix, so
    sorting on the hash first avoids most full comparisons.
    """
    return df.groupBy(xxhash64(*keys).alias("_hash"), *keys)


def state_as_of(
    history_df: DataFrame,
    keys: Sequence[str],
    dates: Sequence[date],
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the latest version per key as of each of `dates`, stored in `processing_date`.

    Each version is exploded only over the run dates on which it is valid, so no extra rows are
    generated. `derive` is a row-wise transform applied once per version rather than once per date.
    """
    dates = sorted(set(dates))
    versions_df = filter_upto(history_df, dates[-1]).withColumn(
        "_from", _first_run_on_or_after(dates)
    )
    intervals_df = latest_per_key(versions_df, [*keys, "_from"]).withColumn(
        "_until",
        lead("_from", 1, len(dates)).over(Window.partitionBy(*keys).orderBy("_from")),
    )
    if derive:
        intervals_df = derive(intervals_df)
    run_dates = F.slice(
        date_array(dates), col("_from") + 1, col("_until") - col("_from")
    )
    return intervals_df.withColumn("processing_date", explode(run_dates)).drop(
        "_from", "_until"
    )


def repeat_on_later_dates(
    df: DataFrame, dates: Sequence[date], output_column: str
) -> DataFrame:
    """Explode each row over the `dates` on or after its snapshot date, into `output_column`."""
    dates = sorted(set(dates))
    run_dates = F.slice(
        date_array(dates), _first_run_on_or_after(dates) + 1, len(dates)
    )
    return filter_upto(df, dates[-1]).withColumn(output_column, explode(run_dates))


def _first_run_on_or_after(dates: Sequence[date]) -> Column:
    cases = (
        f"WHEN snapshot_date <= DATE '{day}' THEN {index}"
        for index, day in enumerate(dates)
    )
    return expr(f"CASE {' '.join(cases)} END")


def build_validity_intervals(history_df: DataFrame, key: str) -> DataFrame:
    """Build contiguous SCD Type 2 intervals per key, from `valid_from` to `valid_to` (exclusive).

    Consecutive duplicate versions are dropped. The current version has a null `valid_to`.
    """
    value_columns = [
        name for name in history_df.columns if name not in (key, "snapshot_date")
    ]
    valid_df = filter_not_null(history_df, key, "snapshot_date")
    daily_df = latest_per_key(valid_df, [key, "snapshot_date"], order=[])
    window = Window.partitionBy(key).orderBy("snapshot_date")
    payload = struct(*value_columns)
    flagged_df = daily_df.withColumn(
        "_same", payload.eqNullSafe(lag(payload).over(window))
    )
    return flagged_df.filter(~col("_same")).select(
        key,
        row_number().over(window).alias("version_no"),
        col("snapshot_date").alias("valid_from"),
        lead("snapshot_date").over(window).alias("valid_to"),
        *value_columns,
    )


def join_latest_versions(histories: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Outer-join each history's latest version per key, as a struct named after the history."""
    events_df = filter_not_null(_union_histories(histories, key), key, "snapshot_date")
    return _max_per_key(events_df, [key], histories)


def join_as_of(
    df: DataFrame, key: str, date_column: str, histories: Mapping[str, DataFrame]
) -> DataFrame:
    """Join each row to the latest version in each history dated on or before `date_column`.

    Each version is a struct named after its history, or null if there is no match. Versions and
    requested dates are unioned into one timeline per key and forward-filled, which avoids joining
    each row to every version of its key.
    """
    requested_df = df.select(key, date_column, lit(True).alias("_asked"))
    events_df = union_all(
        [
            requested_df,
            _union_histories(histories, key).withColumnRenamed(
                "snapshot_date", date_column
            ),
        ]
    )
    daily_df = _max_per_key(
        filter_not_null(events_df, key, date_column),
        [key, date_column],
        ["_asked", *histories],
    )
    window = (
        Window.partitionBy(key)
        .orderBy(date_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = daily_df.withColumns(
        {name: last(name, ignorenulls=True).over(window) for name in histories}
    )
    # The right side has one row per key and day, so AQE can handle skew in `df` without salting.
    joined_df = df.join(filled_df.filter("_asked"), [key, date_column], "left")
    return select_features(joined_df, [*df.columns, *histories])


def _union_histories(histories: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Union all histories, packing each version into a struct with `snapshot_date` first."""

    def pack_versions(name: str, history_df: DataFrame) -> DataFrame:
        version = struct(
            "snapshot_date", *history_df.drop(key, "snapshot_date").columns
        )
        return history_df.select(key, "snapshot_date", version.alias(name))

    return union_all(
        pack_versions(name, history_df) for name, history_df in histories.items()
    )


def _max_per_key(
    df: DataFrame, keys: Sequence[str], columns: Iterable[str]
) -> DataFrame:
    max_exprs = (F.max(name).alias(name) for name in columns)
    return _group_by_hashed_keys(df, keys).agg(*max_exprs).drop("_hash")

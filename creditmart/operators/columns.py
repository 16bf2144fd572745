"""Helpers for selecting, renaming and reshaping columns and adding metadata."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit
from pyspark.sql.types import DataType

FEATURE_STORE_VERSION = "1.0"


def feature_names(
    df: DataFrame, prefix: str = "", data_type: type[DataType] = DataType
) -> list[str]:
    """Return the names of columns that start with `prefix` and are of type `data_type`."""
    return [
        field.name
        for field in df.schema
        if field.name.startswith(prefix) and isinstance(field.dataType, data_type)
    ]


def select_features(
    df: DataFrame, columns: Iterable[str], skip_absent: bool = False
) -> DataFrame:
    """Select `columns` in the given order, ignoring missing ones if `skip_absent` is set."""
    if skip_absent:
        columns = [name for name in columns if name in df.columns]
    return df.selectExpr(*(f"`{name}`" for name in columns))


def resolve_collisions(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    mode: Literal["drop", "prefix"],
    prefix: str = "label_",
) -> DataFrame:
    """Prepare `right_df` for a join by dropping or prefixing non-key columns also in `left_df`."""
    collisions = [
        name
        for name in right_df.columns
        if name in left_df.columns and name not in keys
    ]
    if mode == "drop":
        return right_df.drop(*collisions)
    if mode == "prefix":
        return right_df.withColumnsRenamed({name: prefix + name for name in collisions})
    raise ValueError(f"mode must be 'drop' or 'prefix', got {mode!r}")


def add_metadata_columns(
    features: DataFrame, run_date: str, version: str = FEATURE_STORE_VERSION
) -> DataFrame:
    """Add `feature_store_version` and `processing_date` (the `run_date` column at midnight).

    Neither depends on the current time, so reruns are deterministic.
    """
    return features.withColumns(
        {
            "feature_store_version": lit(version),
            "processing_date": col(run_date).cast("timestamp"),
        }
    )


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    value_columns: Sequence[str],
    first_no: int = 0,
) -> DataFrame:
    """Unpivot `value_columns` to long format, returning `id_columns`, `column_no` and `value`.

    Unlike `unpivot`, this identifies columns by index rather than name, which makes grouping and
    joining about twice as fast. Use `name_at` to restore the names once the result is small.
    """
    columns_sql = ", ".join(f"`{name}`" for name in value_columns)
    melted_df = df.selectExpr(
        *id_columns, f"posexplode(array({columns_sql})) AS (column_no, value)"
    )
    return melted_df.withColumn("column_no", col("column_no") + first_no)


def name_at(names: Iterable[str], index_column: str = "column_no") -> Column:
    """Look up the element of `names` at the zero-based index stored in `index_column`."""
    return get(lit(list(names)), index_column)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

"""Schema enforcement and null imputation. Malformed values never fail a job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    percentile_approx,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
)

from creditmart.functions.parsing import parse_date, parse_number
from creditmart.operators.columns import feature_names, select_features
from creditmart.operators.ranks import values_at_ranks

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def enforce_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns in `schema` to their declared types, leaving other columns unchanged.

    Empty strings, NaN and unparseable values all become null.
    """
    missing_columns = [name for name in schema.names if name not in rows.columns]
    if missing_columns:
        raise ValueError(f"input lacks the columns {', '.join(missing_columns)}")
    return rows.withColumns(
        {
            field.name: _cast_column(
                field.name, rows.schema[field.name].dataType, field.dataType
            )
            for field in schema
        }
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast to `schema` and select only its columns, in schema order."""
    return select_features(enforce_schema(rows, schema), schema.names)


def normalize_missing(rows: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null, preserving column types."""
    return enforce_schema(rows, rows.schema)


def _cast_column(name: str, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(source_type, StringType):
        if isinstance(target_type, DateType):
            return parse_date(col(name))
        if isinstance(target_type, NumericType):
            value = parse_number(col(name))
            source_type = DoubleType()
        else:
            value = expr(f"nullif(`{name}`, '')")
    elif isinstance(source_type, (FloatType, DoubleType)):
        value = expr(f"nanvl(`{name}`, NULL)")
    else:
        value = col(name)
    return value if source_type == target_type else value.try_cast(target_type)


def impute_mean(
    rows: DataFrame, columns: Sequence[str], by: str = "snapshot_date"
) -> DataFrame:
    """Fill nulls with the column mean per `by` date, or 0 if all values for that date are null."""
    mean_exprs = ", ".join(f"coalesce(avg(`{name}`), 0D)" for name in columns)
    means_df = rows.groupBy(by).agg(expr(f"array({mean_exprs}) AS _means"))
    imputed_columns = {
        name: expr(f"coalesce(`{name}`, _means[{index}])")
        for index, name in enumerate(columns)
    }
    # Safe to broadcast: one row per date, regardless of table size.
    joined_df = rows.join(broadcast(means_df), by, "left")
    return select_features(joined_df.withColumns(imputed_columns), rows.columns)


def impute_median_range(
    rows: DataFrame,
    column: str,
    lower_bound: float,
    upper_bound: float,
    fallback: float,
    by: str = "processing_date",
    approximate: bool = False,
) -> DataFrame:
    """Replace nulls and values outside the inclusive bounds with the median per `by` date.

    Uses the lower median of all values for the date, including out-of-range ones, or `fallback`
    if they are all null. The column is cast to double.
    """
    if approximate:
        median = percentile_approx(column, 0.5, SKETCH_ACCURACY)
        medians_df = rows.groupBy(by).agg(median.alias("_median"))
    else:
        rank_values_df = values_at_ranks(
            rows, col(column), [by], lambda n: [ceil(n / 2)]
        )
        medians_df = rank_values_df.select(by, col("picked")[0].alias("_median"))
    value = col(column)
    imputed = when(value.between(lower_bound, upper_bound), value).otherwise(
        coalesce("_median", lit(fallback))
    )
    # Safe to broadcast: one row per date, regardless of table size.
    joined_df = rows.join(broadcast(medians_df), by, "left")
    return select_features(
        joined_df.withColumn(column, imputed.cast("double")), rows.columns
    )


def fill_defaults(
    rows: DataFrame,
    text: str | None = None,
    exclude: Sequence[str] = (),
    widen: bool = False,
) -> DataFrame:
    """Fill numeric nulls with 0 and string nulls with `text`, if provided.

    With `widen`, numeric columns are cast to double. Columns in `exclude` are left unchanged.
    """
    numeric_columns = [
        name
        for name in feature_names(rows, data_type=NumericType)
        if name not in exclude
    ]
    if widen:
        rows = rows.withColumns(
            {name: expr(f"CAST(`{name}` AS DOUBLE)") for name in numeric_columns}
        )
    rows = rows.fillna(0, numeric_columns)
    if text is None:
        return rows
    return rows.fillna(text, [name for name in rows.columns if name not in exclude])

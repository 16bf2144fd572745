"""Feature standardisation using statistics from the training data only.

MLlib's scaler uses the sample standard deviation and cannot skip missing values, so this
implementation uses a single aggregation and column expressions instead.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat, desc, expr, stddev_pop, when

from creditmart.operators.columns import melt
from creditmart.session import create_literal_df

SCALER_SCHEMA = (
    "position int, feature_name string, mean double, deviation double, value string"
)

# Maximum number of values to one-hot encode per categorical column, most frequent first.
MAX_CATEGORIES = 32


class Scale(NamedTuple):
    """A feature's mean and standard deviation; both are None if it had no valid training values."""

    feature_name: str
    mean: float | None
    deviation: float | None

    @property
    def sql(self) -> str:
        """The standardised feature as a SQL expression."""
        if self.mean is None:
            return "CAST(NULL AS DOUBLE)"
        centred = f"{_finite_or_null_sql(self.feature_name)} - double('{self.mean}')"
        return f"try_divide({centred}, double('{self.deviation}'))"

    def steadied(self) -> "Scale":
        """Round to the deviation's sixth significant digit, as float sums are order-dependent."""
        if self.mean is None or not 0 < self.deviation < math.inf:
            return self
        digits = 5 - math.floor(math.log10(self.deviation))
        return self._replace(
            mean=round(self.mean, digits), deviation=round(self.deviation, digits)
        )


class Category(NamedTuple):
    """A one-hot indicator: 1 where the column equals `value`, otherwise 0."""

    feature_name: str
    value: str


@dataclass(frozen=True)
class Scaler:
    """Standardises each feature by its mean and population standard deviation (1 if constant)."""

    scales: tuple[Scale, ...]
    categories: tuple[Category, ...] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], categorical: Sequence[str] = ()
    ) -> "Scaler":
        """Compute statistics for `features` in one pass, treating infinite values as missing.

        `categorical` columns are one-hot encoded; null, rare and unseen values encode as all zeros.
        """
        value = col("value")
        is_constant = F.min(value) == F.max(value)
        # One row per feature.
        stats_rows = (
            melt(df, [], features)
            .withColumn("value", expr(_finite_or_null_sql("value")))
            .groupBy("column_no")
            .agg(
                when(is_constant, F.min(value)).otherwise(avg(value)),
                when(is_constant, 1.0).otherwise(stddev_pop(value)),
            )
            .collect()
        )
        stats = {features[index]: (mean, stddev) for index, mean, stddev in stats_rows}
        scales = (Scale(name, *stats.get(name, (None, None))) for name in features)
        categories = (
            category
            for name in categorical
            for category in _get_frequent_categories(df, name)
        )
        return cls(tuple(scales), tuple(categories))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a scaler written by `save`."""
        rows = sorted(spark.read.schema(SCALER_SCHEMA).parquet(path).collect())
        scales = (Scale(*row[1:4]) for row in rows if row.value is None)
        categories = (
            Category(row[1], row.value) for row in rows if row.value is not None
        )
        return cls(tuple(scales), tuple(categories))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per feature as Parquet. `path` must not already exist."""
        records = [(*scale, None) for scale in self.scales]
        records += [(name, None, None, value) for name, value in self.categories]
        rows = [(position, *fields) for position, fields in enumerate(records)]
        create_literal_df(spark, rows, SCALER_SCHEMA).coalesce(1).write.parquet(path)

    @property
    def features(self) -> list[str]:
        """The feature names, in the order of `vector`."""
        return [scale.feature_name for scale in self.scales] + list(
            map("=".join, self.categories)
        )

    def steadied(self) -> "Scaler":
        """Return a scaler with statistics rounded to be independent of input partitioning."""
        return Scaler(tuple(scale.steadied() for scale in self.scales), self.categories)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their standardised values, preserving nulls."""
        return df.withColumns(
            {scale.feature_name: expr(scale.sql) for scale in self.scales}
        )

    def vector(self) -> Column:
        """Assemble the standardised feature vector, imputing missing values with the mean."""
        scaled_sql = ", ".join(f"coalesce({scale.sql}, 0D)" for scale in self.scales)
        numeric = expr(f"array({scaled_sql})")
        one_hot = [
            col(name).eqNullSafe(value).cast("double")
            for name, value in self.categories
        ]
        return array_to_vector(concat(numeric, array(*one_hot)) if one_hot else numeric)


def _get_frequent_categories(df: DataFrame, column: str) -> list[Category]:
    counts = df.filter(col(column).isNotNull()).groupBy(column).count()
    top_values = counts.orderBy(desc("count"), column).take(MAX_CATEGORIES)
    return [Category(column, value) for value, _ in top_values]


def _finite_or_null_sql(column: str) -> str:
    return f"if(abs(`{column}`) < double('inf'), double(`{column}`), NULL)"

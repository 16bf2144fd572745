"""Append-only Parquet tables with support for idempotent appends."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditmart.session import create_literal_df
from creditmart.sources.listing import path_exists


@dataclass(frozen=True)
class AppendTable:
    """An append-only table whose rows are identified by `keys`, using null-safe equality."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not path_exists(self.spark, self.path):
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append `df`. The caller must ensure that its keys are new."""
        df.select(*self.schema.names).write.mode("append").parquet(self.path)

    def append_new(self, df: DataFrame) -> None:
        """Append rows whose keys are not in the table yet. `df` must have one row per key."""
        if path_exists(self.spark, self.path):
            existing_keys = self.read().select(*self.keys)
            join_condition = [
                df[key].eqNullSafe(existing_keys[key]) for key in self.keys
            ]
            df = df.join(existing_keys, join_condition, "left_anti")
        self.append(df)

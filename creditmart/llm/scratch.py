"""Intermediate tables in the folder of `spark.checkpoint.dir`, which outlive any executor.

Operators also store a count by key before they join it back to its rows. Adaptive execution splits
the hot keys of a join only when each side comes straight from a shuffle of its own.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from creditmart.session import use_default_settings, new_scratch_dir

Materializer = Callable[[DataFrame], DataFrame]

WRITE_SETTINGS = {
    # Shuffle files are not reused after the write, so delete them without waiting for the cleaner.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Optimize skewed joins even if a later aggregation on the join key then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back. Files persist until the scratch directory is deleted."""
    return _write(df, new_scratch_dir(df.sparkSession, "corpus"))


@contextmanager
def scratch_workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` that writes to a temporary directory, deleted on exit."""
    temp_dir = new_scratch_dir(spark, "work")
    table_ids = itertools.count()
    try:
        yield lambda df: _write(df, f"{temp_dir}/{next(table_ids)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _write(df: DataFrame, path: str) -> DataFrame:
    with use_default_settings(df.sparkSession, WRITE_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Deterministic numbering of duplicate rows, independent of partitioning and row order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

COPIES_PER_BLOCK = 100_000


def number_duplicates(rows: DataFrame) -> DataFrame:
    """Add `copy_no`, a zero-based index within each group of identical rows.

    Duplicates are counted with map-side aggregation and then exploded in blocks, so no single task
    has to hold every duplicate of a row.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_start = col("_first")
    max_copy_no = col("_last")
    copy_numbers = sequence(
        block_start, least(block_start + COPIES_PER_BLOCK - 1, max_copy_no)
    )
    return (
        rows.groupBy(*rows.columns)
        .agg((count("*") - 1).alias("_last"))
        .withColumn(
            "_first", explode(sequence(lit(0), max_copy_no, lit(COPIES_PER_BLOCK)))
        )
        .repartition(num_partitions, *rows.columns, "_first")
        .select(*rows.columns, explode(copy_numbers).alias("copy_no"))
    )

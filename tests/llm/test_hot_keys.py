"""Test that rows sharing a hot key are distributed across multiple tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    sha2,
    spark_partition_id,
    when,
)

from creditmart.llm.jaccard import drop_near_duplicates
from creditmart.llm.scratch import materialize
from tests.tables import override_settings

ROWS = 6000


@pytest.fixture(autouse=True)
def small_tasks(spark):
    """Disable auto-broadcast and lower AQE thresholds so small inputs trigger skew handling."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with override_settings(spark, overrides):
        yield


@pytest.fixture
def docs(spark):
    """Build distinct documents, 90% with doc_id 0. The last row has the longest text."""
    row_id = col("id")
    suffix = when(row_id == ROWS - 1, " end").otherwise("")
    return spark.range(ROWS, numPartitions=8).select(
        concat(sha2(row_id.cast("string"), 256), suffix).alias("text"),
        when(row_id % 10 == 0, row_id).otherwise(0).alias("doc_id"),
    )


def test_skewed_join_is_split_despite_downstream_group_by_on_join_key(spark, docs):
    joined_df = docs.join(spark.range(ROWS).toDF("doc_id"), "doc_id")
    grouped = joined_df.withColumn("task", spark_partition_id()).groupBy("doc_id")
    tasks_df = materialize(
        grouped.agg(F.max("text").alias("text"), collect_set("task").alias("tasks"))
    )
    assert len(tasks_df.filter("doc_id = 0").first().tasks) >= 4


def test_dedup_splits_hot_key_and_keeps_longest_text(docs):
    deduped_df = drop_near_duplicates(docs)
    actual = [(row.doc_id, row.text.endswith(" end")) for row in deduped_df.collect()]
    assert sorted(actual) == [(n, n == 0) for n in range(0, ROWS, 10)]
    assert deduped_df.columns == docs.columns
    assert "skew=true" in deduped_df._jdf.queryExecution().executedPlan().toString()

"""Streaming sinks that append or upsert into tables.

`interval` is the processing-time trigger interval, such as '5 minutes'. Without one, the query
processes all available data and then stops, which suits scheduled runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from creditmart.session import use_default_settings
from creditmart.sources.versioned import KeyedTable

# State has one row per loan or customer and is never evicted, so keep it on disk, not on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# One task writes a date's rows from this many input partitions. This limits small files for sparse
# dates while still parallelizing the write when a single date fills the batch.
INPUT_PARTITIONS_PER_FILE = 8


def build_stream_writer(
    df: DataFrame, path: str, interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that stores its checkpoint under the table's `path`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return df.writeStream.option("checkpointLocation", f"{path}/_progress").trigger(
        **trigger
    )


def repartition_by_date(df: DataFrame) -> DataFrame:
    """Repartition by input partition group and `snapshot_date` for a date-partitioned write."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    input_group = floor(spark_partition_id() / INPUT_PARTITIONS_PER_FILE)
    repartitioned_df = df.withColumn("_origin", input_group).repartition(
        num_partitions, "_origin", "snapshot_date"
    )
    return repartitioned_df.drop("_origin")


def append_by_date(df: DataFrame, path: str, interval: str | None) -> StreamingQuery:
    """Append rows exactly once to the Parquet table at `path`, partitioned by `snapshot_date`."""
    writer = build_stream_writer(repartition_by_date(df), path, interval)
    return writer.partitionBy("snapshot_date").start(path, "parquet")


def upsert_stream(
    agg_df: DataFrame, table: KeyedTable, interval: str | None
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation after each micro-batch.

    The rows are totals, not increments, so replaying a batch after a restart is idempotent.
    """
    writer = build_stream_writer(agg_df, table.path, interval).outputMode("update")
    with use_default_settings(agg_df.sparkSession, STATE_SETTINGS):
        return writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df)).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all `queries` to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()

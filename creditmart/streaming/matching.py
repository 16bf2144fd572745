"""Join labels to clickstream rows on customer and date, regardless of arrival order.

Without a watermark, a stream-stream join would keep the whole clickstream in state and send all
loans of a fleet account to one task. Instead, past rows are stored as Parquet, and each micro-batch
is joined to only the buckets it touches, with hot keys salted as in any batch job.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from creditmart.datamart import Datamart
from creditmart.features.loans import DEFAULT_DPD, DEFAULT_MOB, build_default_labels
from creditmart.operators.columns import select_features, union_all
from creditmart.operators.filters import filter_not_null
from creditmart.operators.joins import join_on_keys
from creditmart.plans import bronze, silver
from creditmart.plans.gold import CUSTOMER_MONTH
from creditmart.schemas import (
    CLICKSTREAM,
    DATE,
    DOUBLE,
    INT,
    MEASURES,
    TEXT,
    amend_schema,
    build_schema,
)
from creditmart.session import run_concurrently
from creditmart.sources.versioned import VersionedDirectory
from creditmart.streaming.seen import BucketedRowStore
from creditmart.streaming.sinks import build_stream_writer

FOLDER = "live/label_feature_match"
LABEL_SCHEMA = build_schema(
    loan_id=TEXT, customer_id=TEXT, snapshot_date=DATE, label=INT
)
PAIR_SCHEMA = amend_schema(LABEL_SCHEMA, **dict.fromkeys(MEASURES, DOUBLE))


def match_labels_to_clicks(
    mart: Datamart,
    ledger: DataFrame,
    clickstream: DataFrame,
    dates: Sequence[date],
    interval: str | None = None,
    dpd: int = DEFAULT_DPD,
    mob: int = DEFAULT_MOB,
) -> StreamingQuery:
    """Join labels to clickstream rows for `dates`, writing each matched pair exactly once."""
    labels = build_default_labels(silver.ledger(bronze.ledger(ledger, dates)), dpd, mob)
    tagged_streams = [
        select_features(labels, LABEL_SCHEMA.names).withColumn("is_label", lit(True)),
        bronze.clickstream(clickstream, dates).withColumn("is_label", lit(False)),
    ]
    combined_stream = filter_not_null(union_all(tagged_streams), "customer_id")
    writer = build_stream_writer(combined_stream, mart.path(FOLDER), interval)
    return writer.foreachBatch(partial(_match_batch, mart)).start()


def read_matched_pairs(mart: Datamart) -> DataFrame:
    """Read the matched pairs from all committed batches."""
    pairs_dir = _get_pairs_dir(mart)
    return pairs_dir.read(pairs_dir.complete(), PAIR_SCHEMA).drop("version")


def _match_batch(mart: Datamart, batch: DataFrame, batch_id: int) -> None:
    """Write the new matches produced by `batch`. A retry overwrites its own output."""
    spark, is_label = mart.spark, col("is_label")
    label_store = BucketedRowStore(spark, mart.path(f"{FOLDER}/labels"), LABEL_SCHEMA)
    click_store = BucketedRowStore(spark, mart.path(f"{FOLDER}/clicks"), CLICKSTREAM)
    new_labels, new_clicks = run_concurrently(
        spark,
        partial(label_store.add, batch.filter(is_label), batch_id),
        partial(click_store.add, batch.filter(~is_label), batch_id),
    )
    inner_join = partial(join_on_keys, keys=CUSTOMER_MONTH, how="inner")
    matched_dfs = run_concurrently(
        spark,
        partial(
            inner_join,
            new_labels.rows,
            many=click_store.read(new_labels.buckets, batch_id + 1),
        ),
        partial(
            inner_join,
            label_store.read(new_clicks.buckets, batch_id),
            many=new_clicks.rows,
        ),
    )
    _get_pairs_dir(mart).write(union_all(matched_dfs), batch_id)


def _get_pairs_dir(mart: Datamart) -> VersionedDirectory:
    return VersionedDirectory(mart.spark, mart.path(f"{FOLDER}/pairs"))

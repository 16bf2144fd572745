"""Streaming jobs for ledger ingestion, default labels and delinquency alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dayofmonth,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from creditmart.datamart import Datamart
from creditmart.features.loans import (
    DEFAULT_DPD,
    DEFAULT_MOB,
    build_default_labels,
    is_delinquent,
    format_label_name,
)
from creditmart.functions.common import zero_if_null
from creditmart.operators.cleaning import conform_to_schema, enforce_schema
from creditmart.operators.filters import filter_not_null
from creditmart.plans import silver
from creditmart.schemas import LEDGER, TEXT, amend_schema
from creditmart.streaming.sinks import (
    append_by_date,
    build_stream_writer,
    upsert_stream,
)

BRONZE_LEDGER_PATH = "live/bronze_ledger"
QUARANTINE_PATH = "quarantine/undated_ledger_rows"


def ingest_ledger(
    mart: Datamart, ledger: DataFrame, interval: str | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append rows to bronze by date, and quarantine undated rows with their raw date text."""
    valid_df = filter_not_null(conform_to_schema(ledger, LEDGER), "snapshot_date")
    quarantine_df = enforce_schema(
        ledger.withColumn("date_text", col("snapshot_date")), LEDGER
    ).filter(col("snapshot_date").isNull())
    return (
        append_by_date(valid_df, mart.path(BRONZE_LEDGER_PATH), interval),
        build_stream_writer(quarantine_df, mart.path(QUARANTINE_PATH), interval).start(
            mart.path(QUARANTINE_PATH), "parquet"
        ),
    )


def read_bronze_ledger(mart: Datamart) -> DataFrame:
    """Read the bronze ledger written by `ingest_ledger`."""
    return mart.spark.read.schema(LEDGER).parquet(mart.path(BRONZE_LEDGER_PATH))


def read_quarantined_rows(mart: Datamart) -> DataFrame:
    """Read the rows quarantined by `ingest_ledger`."""
    return mart.spark.read.schema(amend_schema(LEDGER, date_text=TEXT)).parquet(
        mart.path(QUARANTINE_PATH)
    )


def summarize_ingestion(mart: Datamart) -> DataFrame:
    """Return row count, loan count and total balance per date (null for quarantined rows)."""
    ingested_df = read_bronze_ledger(mart).unionByName(
        read_quarantined_rows(mart).drop("date_text")
    )
    return ingested_df.groupBy("snapshot_date").agg(
        count("*").alias("row_count"),
        count_distinct("loan_id").alias("loan_count"),
        zero_if_null(F.sum("balance")).alias("total_balance"),
    )


def maintain_labels(
    mart: Datamart,
    ledger: DataFrame,
    interval: str | None = None,
    dpd: int = DEFAULT_DPD,
    mob: int = DEFAULT_MOB,
) -> StreamingQuery:
    """Upsert one label per loan and month start into `mart.live_labels`.

    If labels conflict, the loan is labelled as defaulted.
    """
    month_starts = silver.ledger(ledger).filter(dayofmonth("snapshot_date") == 1)
    labels = (
        filter_not_null(build_default_labels(month_starts, dpd, mob), "loan_id")
        .groupBy("loan_id", "snapshot_date")
        .agg(F.max("customer_id").alias("customer_id"), F.max("label").alias("label"))
        .withColumn("label_def", lit(format_label_name(dpd, mob)))
        .select("loan_id", "customer_id", "label", "label_def", "snapshot_date")
    )
    return upsert_stream(labels, mart.live_labels, interval)


def track_alerts(
    mart: Datamart,
    ledger: DataFrame,
    interval: str | None = None,
    dpd: int = DEFAULT_DPD,
) -> StreamingQuery:
    """Upsert an 'open' or 'cured' alert into `mart.live_alerts` for each ever-delinquent loan."""
    valid_df = filter_not_null(
        silver.ledger(ledger), "loan_id", "snapshot_date"
    ).fillna(0, "dpd")
    # Keep state for performing loans too, since late data may reveal an earlier delinquency.
    loans = valid_df.groupBy("loan_id").agg(
        F.min(when(is_delinquent(dpd), col("snapshot_date"))).alias("first_bad_date"),
        F.max("dpd").alias("worst_dpd"),
        F.max(struct("snapshot_date", "dpd")).alias("last"),
    )
    alerts = filter_not_null(loans, "first_bad_date").withColumns(
        {
            "last_date": col("last.snapshot_date"),
            "last_dpd": col("last.dpd"),
            "status": when(col("last.dpd") >= dpd, "open").otherwise("cured"),
        }
    )
    return upsert_stream(alerts.drop("last"), mart.live_alerts, interval)

"""Upsert late-arriving and corrected rows into a ledger with one row per loan and date."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, lit, struct, to_json

from creditmart.datamart import Datamart
from creditmart.functions.common import case_when
from creditmart.operators.cleaning import conform_to_schema, enforce_schema
from creditmart.operators.filters import filter_not_null
from creditmart.operators.versions import latest_per_key
from creditmart.run_dates import collect_snapshot_dates
from creditmart.schemas import LATE_LEDGER, LEDGER, LONG, TEXT, build_schema
from creditmart.session import run_concurrently
from creditmart.sources.appended import AppendTable
from creditmart.sources.versioned import VersionedSnapshotTable

MERGE_KEY = ("loan_id", "snapshot_date")
QUARANTINE_SCHEMA = build_schema(delivered_row=TEXT, copies=LONG)


def load_keyed_ledger(mart: Datamart, ledger: DataFrame) -> list[date]:
    """Upsert the raw ledger into the keyed ledger without overwriting late-arriving rows.

    If rows conflict on a key, the one that sorts highest is kept. Returns the overwritten dates.
    """
    typed_df = conform_to_schema(ledger, LEDGER).withColumns(
        {"received_at": lit(None).cast("timestamp"), "change_type": lit("kept")}
    )
    return _upsert_ledger(mart, ledger, typed_df)


def merge_corrections(mart: Datamart, late_rows: DataFrame) -> list[date]:
    """Upsert `late_rows`, writing only the affected partitions. Returns the overwritten dates.

    The row with the latest `received_at` is kept. The table stores that timestamp, so merges are
    idempotent and batches can be applied in any order.
    """
    typed_df = conform_to_schema(late_rows, LATE_LEDGER).withColumn(
        "change_type", lit("inserted")
    )
    return _upsert_ledger(mart, late_rows, typed_df)


def get_quarantine_table(mart: Datamart) -> AppendTable:
    """Return the quarantine table of distinct rows missing a loan ID or a valid date, as JSON."""
    path = mart.path("quarantine/keyless_ledger_rows")
    return AppendTable(mart.spark, path, QUARANTINE_SCHEMA, ["delivered_row"])


def _upsert_ledger(
    mart: Datamart, delivered: DataFrame, typed_df: DataFrame
) -> list[date]:
    overwritten_dates, _ = run_concurrently(
        mart.spark,
        partial(
            _upsert_date_partitions,
            mart.keyed_ledger,
            filter_not_null(typed_df, *MERGE_KEY),
        ),
        partial(_quarantine_invalid_keys, mart, delivered),
    )
    return overwritten_dates


def _upsert_date_partitions(
    table: VersionedSnapshotTable, rows: DataFrame
) -> list[date]:
    overlapping_dates = set(table.dates())
    if overlapping_dates:
        overlapping_dates &= set(collect_snapshot_dates(rows))
        rows = rows.unionByName(table.read(overlapping_dates))
    table.replace_dates(_deduplicate_by_key(rows))
    return sorted(overlapping_dates)


def _deduplicate_by_key(rows: DataFrame) -> DataFrame:
    has_no_late_rows = count("received_at") == 0
    in_raw_ledger = bool_or(col("change_type") != "inserted")
    change_type = case_when(
        [(has_no_late_rows, "kept"), (in_raw_ledger, "updated")], "inserted"
    )
    return latest_per_key(
        rows, MERGE_KEY, ["received_at"], overall={"change_type": change_type}
    )


def _quarantine_invalid_keys(mart: Datamart, delivered: DataFrame) -> None:
    key_schema = build_schema(**{name: LEDGER[name].dataType for name in MERGE_KEY})
    keyed_df = enforce_schema(delivered.withColumn("row", struct("*")), key_schema)
    invalid_df = keyed_df.filter(
        col("loan_id").isNull() | col("snapshot_date").isNull()
    )
    grouped = invalid_df.groupBy(to_json("row").alias("delivered_row"))
    get_quarantine_table(mart).append_new(grouped.agg(count("*").alias("copies")))

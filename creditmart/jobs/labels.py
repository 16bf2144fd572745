"""Label store jobs: backfill, relabel, resume from checkpoints and reprocess late-arriving rows."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from creditmart.datamart import Datamart
from creditmart.features.loans import (
    DEFAULT_DPD,
    DEFAULT_MOB,
    build_default_labels,
    format_label_name,
)
from creditmart.jobs.landing import accept_late_rows, land_ledger
from creditmart.operators.filters import filter_snapshot
from creditmart.plans import bronze, silver
from creditmart.run_dates import calendar_table, collect_snapshot_dates
from creditmart.session import create_literal_df
from creditmart.sources.listing import list_partition_values, touch

log = logging.getLogger(__name__)


def backfill_labels(
    mart: Datamart,
    ledger: DataFrame,
    dates: Sequence[date],
    dpd: int = DEFAULT_DPD,
    mob: int = DEFAULT_MOB,
) -> DataFrame:
    """Load the raw ledger through bronze and silver, then write and return labels for `dates`."""
    loans = store_silver_ledger(mart, ledger, dates)
    return store_labels(mart, loans, dates, dpd, mob)


def store_silver_ledger(
    mart: Datamart, ledger: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Write the bronze and silver ledger partitions for `dates`, and return the silver rows."""
    bronze_df = land_ledger(mart, ledger, dates)
    return mart.silver_ledger.write(silver.ledger(bronze_df), dates, regroup=False)


def store_labels(
    mart: Datamart, loans: DataFrame, dates: Sequence[date], dpd: int, mob: int
) -> DataFrame:
    """Overwrite the partitions for `dates` with labels built from the silver ledger `loans`."""
    return mart.labels.write(build_default_labels(loans, dpd, mob), dates)


def redefine_labels(
    mart: Datamart, dates: Sequence[date], dpd: int, mob: int
) -> DataFrame:
    """Relabel `dates` from the stored silver ledger, clearing partitions that yield no labels."""
    return store_labels(mart, mart.silver_ledger.read(dates), dates, dpd, mob)


def rerun_late_dates(
    mart: Datamart,
    ledger: DataFrame,
    late_rows: DataFrame,
    dates: Sequence[date],
    dpd: int = DEFAULT_DPD,
    mob: int = DEFAULT_MOB,
) -> list[date]:
    """Store late-arriving rows for `dates`, then reprocess and return the affected dates."""
    late_df = bronze.ledger(late_rows, dates)
    affected_dates = collect_snapshot_dates(late_df)
    if affected_dates:
        accept_late_rows(mart, late_df)
        backfill_labels(mart, ledger, affected_dates, dpd, mob)
    log.info(
        "reran %d dates for late rows: %s",
        len(affected_dates),
        ", ".join(map(str, affected_dates)),
    )
    return affected_dates


def resume_label_backfill(
    mart: Datamart,
    ledger: DataFrame,
    dates: Sequence[date],
    dpd: int = DEFAULT_DPD,
    mob: int = DEFAULT_MOB,
    dates_per_step: int = 12,
) -> list[date]:
    """Backfill and return the `dates` that no previous attempt completed.

    A completion marker is added to each partition after its labels are written. Any later write
    removes the marker, so partially written or relabelled partitions never count as complete. A
    larger `dates_per_step` means fewer ledger scans; a smaller one loses less work on failure.
    """
    target_def = format_label_name(dpd, mob)
    completed_dates = {
        day
        for day, label_def, _ in _get_completed_dates(mart, dates)
        if label_def == target_def
    }
    pending_dates = sorted(set(dates) - completed_dates)
    if not pending_dates:
        return []

    attempts_path = mart.path("progress/label_store")
    attempt_no = (
        max(
            map(int, list_partition_values(mart.spark, attempts_path, "attempt")),
            default=0,
        )
        + 1
    )
    touch(mart.spark, f"{attempts_path}/attempt={attempt_no}")
    for offset in range(0, len(pending_dates), dates_per_step):
        batch_dates = pending_dates[offset : offset + dates_per_step]
        backfill_labels(mart, ledger, batch_dates, dpd, mob)
        for day in batch_dates:
            mart.labels.mark(day, f"{target_def}-{attempt_no}")
        log.info(
            "attempt %d finished the labels through %s", attempt_no, batch_dates[-1]
        )
    return pending_dates


def _get_completed_dates(
    mart: Datamart, dates: Sequence[date]
) -> list[tuple[date, str, int]]:
    """Return (date, label definition, attempt number) for each completed date in `dates`."""
    markers = (
        (day, *marker.rsplit("-", 1))
        for day in set(dates)
        for marker in mart.labels.notes(day)
    )
    return [(day, label_def, int(attempt_no)) for day, label_def, attempt_no in markers]


def summarize_label_store(mart: Datamart, dates: Sequence[date]) -> DataFrame:
    """Return the stored label definition, row count and number of defaults for each of `dates`."""
    label_stats = (
        filter_snapshot(mart.labels.read(), dates)
        .groupBy(col("snapshot_date").alias("run_date"))
        .agg(
            F.max("label_def").alias("label_def"),
            count("*").alias("row_count"),
            F.sum("label").alias("bad_rows"),
        )
    )
    calendar = calendar_table(mart.spark, dates, "run_date")
    return calendar.join(label_stats, "run_date", "left").fillna(0)


def build_backfill_report(mart: Datamart, dates: Sequence[date]) -> DataFrame:
    """Return the attempt number and stored label counts for each completed date in `dates`."""
    attempts = [
        (day, attempt_no) for day, _, attempt_no in _get_completed_dates(mart, dates)
    ]
    completed_df = create_literal_df(
        mart.spark, attempts, "run_date date, attempt_no int"
    )
    return completed_df.join(summarize_label_store(mart, dates), "run_date").drop(
        "label_def"
    )

"""Ingest sources into the bronze layer and return the written partitions, read from storage."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from creditmart.datamart import Datamart
from creditmart.operators.cleaning import conform_to_schema
from creditmart.operators.filters import filter_snapshot
from creditmart.plans import bronze
from creditmart.schemas import LEDGER
from creditmart.session import create_literal_df

log = logging.getLogger(__name__)


def ingest_ledger_snapshot(
    mart: Datamart, ledger: DataFrame, snapshot_date: date
) -> DataFrame:
    """Ingest a single ledger snapshot, as in a scheduled run, and log its row count."""
    bronze_df = land_ledger(mart, ledger, [snapshot_date])
    log.info("landed %d ledger rows for %s", bronze_df.count(), snapshot_date)
    return bronze_df


def land_ledger(mart: Datamart, ledger: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Ingest the ledger rows for `dates`, including accepted late-arriving rows."""
    df = bronze.ledger(ledger, dates).union(
        filter_snapshot(_read_accepted_late_rows(mart), dates)
    )
    return mart.bronze_ledger.write(df, dates, regroup=False)


def accept_late_rows(mart: Datamart, late_df: DataFrame) -> None:
    """Store typed late-arriving ledger rows so that future loads of their dates include them.

    Duplicates within a batch are preserved, but replaying a batch adds no rows.
    """
    new_df = late_df.exceptAll(_read_accepted_late_rows(mart))
    mart.late_ledger_rows.write(new_df, mart.late_ledger_rows.next_version())


def _read_accepted_late_rows(mart: Datamart) -> DataFrame:
    committed_versions = mart.late_ledger_rows.complete()
    if not committed_versions:
        return create_literal_df(mart.spark, [], LEDGER)
    return mart.late_ledger_rows.read(committed_versions, LEDGER).drop("version")


def land_ledger_history(mart: Datamart, ledger: DataFrame, run_date: date) -> DataFrame:
    """Ingest the full ledger and accepted late rows up to `run_date` into that date's partition."""
    full_ledger = conform_to_schema(ledger, LEDGER).union(
        _read_accepted_late_rows(mart)
    )
    history = bronze.ledger_history(full_ledger, run_date)
    return mart.bronze_ledger_history.write(history, [run_date], regroup=False)


def land_clickstream(
    mart: Datamart, clickstream: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Ingest the clickstream rows for `dates`."""
    df = bronze.clickstream(clickstream, dates)
    return mart.bronze_clickstream.write(df, dates, regroup=False)


def land_attributes(
    mart: Datamart, attributes: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Ingest the customer attributes as of each of `dates`."""
    df = bronze.attributes(attributes, dates)
    return mart.bronze_attributes.write(df, dates, regroup=False)


def land_financials(
    mart: Datamart, financials: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Ingest the credit profiles as of each of `dates`."""
    df = bronze.financials(financials, dates)
    return mart.bronze_financials.write(df, dates, regroup=False)

"""Bronze tables: source snapshots for each run date, with dates parsed but no further cleaning."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from creditmart import schemas
from creditmart.features.loans import add_loan_schedule_age
from creditmart.operators.cleaning import conform_to_schema
from creditmart.operators.filters import filter_snapshot, filter_upto
from creditmart.operators.versions import state_as_of


def ledger(source: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return ledger rows for `dates`, retaining duplicates and null IDs."""
    return conform_to_schema(filter_snapshot(source, dates), schemas.LEDGER)


def ledger_history(source: DataFrame, run_date: date) -> DataFrame:
    """Return all ledger rows dated on or before `run_date`, with loan schedule age added."""
    history_df = filter_upto(conform_to_schema(source, schemas.LEDGER), run_date)
    return add_loan_schedule_age(history_df).withColumn(
        "processing_date", lit(run_date)
    )


def clickstream(source: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return clickstream rows for `dates`, retaining duplicates and null IDs."""
    return conform_to_schema(filter_snapshot(source, dates), schemas.CLICKSTREAM)


def attributes(source: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return each customer's latest attributes as of each of `dates`."""
    return state_as_of(
        conform_to_schema(source, schemas.ATTRIBUTES), ["customer_id"], dates
    )


def financials(
    source: DataFrame,
    dates: Sequence[date],
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return each customer's latest credit profile as of each of `dates`.

    When bronze is not persisted, pass a silver transform as `derive` to clean each version once
    rather than once per run date.
    """
    return state_as_of(
        conform_to_schema(source, schemas.FINANCIALS), ["customer_id"], dates, derive
    )

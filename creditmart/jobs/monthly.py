"""Month-end job: aggregate daily feeds and the ledger into monthly feature and label stores."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from creditmart.datamart import Datamart
from creditmart.features.loans import DEFAULT_DPD, DEFAULT_MOB, build_default_labels
from creditmart.plans import monthly
from creditmart.session import run_concurrently
from creditmart.sources.raw import SourceCatalog


class MonthlyTable(NamedTuple):
    """A month-end table's source, bronze aggregation and optional silver enrichment."""

    source: str
    roll_up: Callable[[DataFrame, Sequence[date]], DataFrame]
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df


TABLES = {
    "ledger": MonthlyTable(
        "loan_ledger", monthly.ledger, monthly.month_end_delinquency
    ),
    "attributes": MonthlyTable("daily_attributes", monthly.attributes),
    "financials": MonthlyTable(
        "daily_financials", monthly.financials, monthly.add_net_worth_and_savings_rate
    ),
    "activity": MonthlyTable("daily_activity", monthly.activity),
}


def store_monthly_table(
    mart: Datamart, sources: SourceCatalog, dates: Sequence[date], name: str
) -> DataFrame:
    """Write one of `TABLES` to bronze and silver for `dates`, and return the silver rows."""
    source, roll_up, enrich = TABLES[name]
    bronze_df = mart.monthly_bronze[name].write(
        roll_up(sources.table(source), dates), dates
    )
    return mart.monthly_silver[name].write(enrich(bronze_df), dates, regroup=False)


def backfill_monthly(
    mart: Datamart,
    sources: SourceCatalog,
    dates: Sequence[date],
    dpd: int = DEFAULT_DPD,
    mob: int = DEFAULT_MOB,
) -> DataFrame:
    """Backfill the month-end feature and label stores for `dates`, and return the features."""
    loans, *feeds = run_concurrently(
        mart.spark,
        *(partial(store_monthly_table, mart, sources, dates, name) for name in TABLES)
    )
    features, _ = run_concurrently(
        mart.spark,
        lambda: mart.monthly_features.write(monthly.features(loans, feeds), dates),
        lambda: mart.monthly_labels.write(build_default_labels(loans, dpd, mob), dates),
    )
    return features

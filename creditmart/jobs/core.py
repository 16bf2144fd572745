"""Core pipeline: load four sources through bronze and silver into the feature and label stores."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from creditmart.analysis.stores import build_store_audit
from creditmart.datamart import Datamart
from creditmart.features.loans import DEFAULT_DPD, DEFAULT_MOB
from creditmart.jobs import landing
from creditmart.jobs.labels import store_labels, store_silver_ledger
from creditmart.operators.columns import union_all
from creditmart.plans import gold, silver
from creditmart.session import create_literal_df, run_concurrently
from creditmart.sources.raw import SourceCatalog

log = logging.getLogger(__name__)


class SilverTables(NamedTuple):
    """The inputs of the core feature store."""

    clicks: DataFrame
    loans: DataFrame
    attributes: DataFrame
    financials: DataFrame


def store_silver_tables(
    mart: Datamart, sources: SourceCatalog, dates: Sequence[date]
) -> SilverTables:
    """Write all four sources to bronze and silver for `dates`, processing them concurrently."""

    def store_clickstream() -> DataFrame:
        bronze_df = landing.land_clickstream(mart, sources.table("clickstream"), dates)
        return mart.silver_clickstream.write(
            silver.clickstream(bronze_df), dates, regroup=False
        )

    def store_ledger() -> DataFrame:
        return store_silver_ledger(mart, sources.table("loan_ledger"), dates)

    def store_attributes() -> DataFrame:
        bronze_df = landing.land_attributes(
            mart, sources.table("customer_attributes"), dates
        )
        return mart.silver_attributes.write(
            silver.attributes(bronze_df), dates, regroup=False
        )

    def store_financials() -> DataFrame:
        bronze_df = landing.land_financials(
            mart, sources.table("customer_financials"), dates
        )
        return mart.silver_financials.write(
            silver.financials(bronze_df), dates, regroup=False
        )

    return SilverTables(
        *run_concurrently(
            mart.spark,
            store_clickstream,
            store_ledger,
            store_attributes,
            store_financials,
        )
    )


def backfill_features(
    mart: Datamart,
    sources: SourceCatalog,
    dates: Sequence[date],
    mob: int = DEFAULT_MOB,
) -> DataFrame:
    """Write and return the core features for `dates`, as an incremental load or a full backfill."""
    return _store_features(mart, store_silver_tables(mart, sources, dates), dates, mob)


def backfill_stores(
    mart: Datamart,
    sources: SourceCatalog,
    dates: Sequence[date],
    dpd: int = DEFAULT_DPD,
    mob: int = DEFAULT_MOB,
) -> None:
    """Backfill the feature and label stores for `dates` from a shared silver ledger."""
    inputs = store_silver_tables(mart, sources, dates)
    run_concurrently(
        mart.spark,
        partial(_store_features, mart, inputs, dates, mob),
        partial(store_labels, mart, inputs.loans, dates, dpd, mob),
    )


def _store_features(
    mart: Datamart, inputs: SilverTables, dates: Sequence[date], mob: int
) -> DataFrame:
    return mart.features.write(
        gold.core_features(*inputs, mob), dates, in_date_order=True
    )


def build_datamart(
    mart: Datamart,
    sources: SourceCatalog,
    dates: Sequence[date],
    dpd: int = DEFAULT_DPD,
    mob: int = DEFAULT_MOB,
) -> DataFrame:
    """Build and audit the feature and label stores, and return row counts per table and date."""
    backfill_stores(mart, sources, dates, dpd, mob)
    log.info("store audit: %s", audit_stores(mart, mob).first().asDict())
    return count_stored_rows(mart, dates)


def count_stored_rows(mart: Datamart, dates: Sequence[date]) -> DataFrame:
    """Count the stored rows in each core table for each of `dates`, with 0 for empty partitions."""
    # The label and feature pipelines share the ledger but report it under different names.
    tables = {
        ("bronze_lms", "bronze_loan"): mart.bronze_ledger,
        ("bronze_clickstream",): mart.bronze_clickstream,
        ("bronze_attributes",): mart.bronze_attributes,
        ("bronze_financials",): mart.bronze_financials,
        ("silver_loan_daily", "silver_loan"): mart.silver_ledger,
        ("silver_clickstream",): mart.silver_clickstream,
        ("silver_attributes",): mart.silver_attributes,
        ("silver_financials",): mart.silver_financials,
        ("gold_label_store",): mart.labels,
        ("gold_feature_store",): mart.features,
    }
    stored_df = union_all(
        table.read(dates).select(
            lit(i).alias("table_no"), col(table.date_column).alias("run_date")
        )
        for i, table in enumerate(tables.values())
    )
    counts = stored_df.groupBy("table_no", "run_date").agg(
        count("*").alias("row_count")
    )
    expected_partitions = create_literal_df(
        mart.spark,
        [
            (i, name, day)
            for i, names in enumerate(tables)
            for name in names
            for day in dates
        ],
        "table_no int, table_name string, run_date date",
    )
    report = expected_partitions.join(counts, ["table_no", "run_date"], "left").fillna(
        0
    )
    return report.select("table_name", "run_date", "row_count")


def audit_stores(mart: Datamart, mob: int = DEFAULT_MOB) -> DataFrame:
    """Audit both stores in full. Missing stores count as empty and appear in `missing_stores`."""
    stores = {"feature_store": mart.features, "label_store": mart.labels}
    store_dfs = {name: table.read() for name, table in stores.items() if table.dates()}
    missing = [name for name in stores if name not in store_dfs]
    for name in missing:
        log.warning("there is no %s at %s", name, stores[name].path)
    empty_df = mart.spark.range(0).select()
    report = build_store_audit(*(store_dfs.get(name, empty_df) for name in stores), mob)
    return report.withColumn("missing_stores", lit(",".join(missing)))


def store_labelled_features(mart: Datamart, dates: Sequence[date]) -> DataFrame:
    """Join the stored features for `dates` to each loan's label and write the matched rows."""
    labelled_df = gold.labelled_features(
        mart.features.read(dates), mart.labels.read(dates)
    )
    return mart.labelled_features.write(labelled_df, dates)

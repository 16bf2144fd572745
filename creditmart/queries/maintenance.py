"""Table maintenance queries for definition changes and late-arriving data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col

from creditmart.analysis.labels import find_label_changes
from creditmart.datamart import Datamart
from creditmart.functions.common import date_array, flag
from creditmart.jobs import corrections, customers, labels
from creditmart.operators.cleaning import conform_to_schema
from creditmart.operators.filters import filter_date_range
from creditmart.queries.inputs import RUN_DATES, Inputs
from creditmart.run_dates import month_starts
from creditmart.schemas import ATTRIBUTES

# Date ranges of the attribute batches, in load order; the oldest is backfilled last.
ATTRIBUTE_LOADS = (
    (date(2023, 1, 1), date(2023, 12, 31)),
    (date(2024, 1, 1), date.max),
    (date.min, date(2022, 12, 31)),
)


def late_rows_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label store, then reprocess only the dates with late-arriving ledger rows."""
    inputs = Inputs(spark, data_dir)
    mart = Datamart.scratch(spark)
    initial_labels_df = labels.backfill_labels(mart, inputs.raw_ledger, RUN_DATES)
    late_rows_df = inputs.sources.table("ledger_late_rows")
    rerun_dates = labels.rerun_late_dates(
        mart, inputs.raw_ledger, late_rows_df, RUN_DATES
    )
    was_rerun = flag(array_contains(date_array(rerun_dates), col("snapshot_date")))
    return mart.labels.read().select(
        *initial_labels_df.columns, was_rerun.alias("was_rerun")
    )


def label_store_redefine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label store, relabel 2023 using 60 DPD at MOB 10, and return counts per date."""
    mart = Datamart.scratch(spark)
    labels.backfill_labels(mart, Inputs(spark, data_dir).raw_ledger, RUN_DATES)
    labels.redefine_labels(
        mart, month_starts("2023-01-01", "2023-12-01"), dpd=60, mob=10
    )
    return labels.summarize_label_store(mart, RUN_DATES)


def ledger_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the keyed ledger and merge the late-arriving rows into it."""
    return (
        _build_corrected_mart(Inputs(spark, data_dir))
        .keyed_ledger.read()
        .drop("received_at")
    )


def label_changes_from_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans whose label the corrected keyed ledger would change, add or remove."""
    inputs = Inputs(spark, data_dir)
    return find_label_changes(
        inputs.labels, _build_corrected_mart(inputs).keyed_ledger.read(RUN_DATES)
    )


def customer_attributes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current customers table by upserting attribute versions in date-range batches."""
    mart = Datamart.scratch(spark)
    versions_df = conform_to_schema(Inputs(spark, data_dir).raw_attributes, ATTRIBUTES)
    for start_date, end_date in ATTRIBUTE_LOADS:
        customers.upsert_attributes(
            mart, filter_date_range(versions_df, start_date, end_date)
        )
    return mart.current_customers.read()


def attribute_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's attribute history with validity intervals (SCD Type 2)."""
    attributes_df = Inputs(spark, data_dir).raw_attributes
    return customers.store_attribute_history(Datamart.scratch(spark), attributes_df)


def _build_corrected_mart(inputs: Inputs) -> Datamart:
    mart = Datamart.scratch(inputs.sources.spark)
    corrections.load_keyed_ledger(mart, inputs.raw_ledger)
    corrections.merge_corrections(mart, inputs.sources.table("ledger_late_rows"))
    return mart

"""Bronze ingestion queries for the source tables and branch CSV exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditmart.datamart import Datamart
from creditmart.jobs import landing
from creditmart.jobs.exports import load_export
from creditmart.operators.columns import union_all
from creditmart.queries.inputs import LAST_RUN_DATE, RUN_DATES, Inputs
from creditmart.sources.exports import LINE_KEY, ParsedLines, infer_file_schemas
from creditmart.sources.raw import SourceCatalog


def bronze_ledger_ingest(
    spark: SparkSession, data_dir: str, snapshot_date: date = RUN_DATES[0]
) -> DataFrame:
    """Ingest one ledger snapshot into bronze as CSV, as the scheduled job does."""
    ledger_df = Inputs(spark, data_dir).raw_ledger
    return landing.ingest_ledger_snapshot(
        Datamart.scratch(spark), ledger_df, snapshot_date
    )


def bronze_ledger_cumulative(
    spark: SparkSession, data_dir: str, run_date: date = LAST_RUN_DATE
) -> DataFrame:
    """Ingest the ledger history up to `run_date`, with schedule-based MOB and DPD."""
    ledger_df = Inputs(spark, data_dir).raw_ledger
    return landing.land_ledger_history(Datamart.scratch(spark), ledger_df, run_date)


def bronze_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the clickstream for every run date."""
    clickstream_df = Inputs(spark, data_dir).raw_clickstream
    return landing.land_clickstream(Datamart.scratch(spark), clickstream_df, RUN_DATES)


def bronze_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each customer's attributes as of every run date."""
    attributes_df = Inputs(spark, data_dir).raw_attributes
    return landing.land_attributes(Datamart.scratch(spark), attributes_df, RUN_DATES)


def bronze_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each customer's credit profile as of every run date."""
    financials_df = Inputs(spark, data_dir).raw_financials
    return landing.land_financials(Datamart.scratch(spark), financials_df, RUN_DATES)


def csv_ledger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger CSV exports and return every data line with its status and values."""
    return _union_valid_and_malformed(_load_csv_export(spark, data_dir, "ledger"))


def csv_clickstream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clickstream CSV exports and return every data line with its status and values."""
    return _union_valid_and_malformed(_load_csv_export(spark, data_dir, "clickstream"))


def csv_attributes_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer attribute CSV exports as raw strings, quarantining malformed lines."""
    return _load_csv_export(spark, data_dir, "attributes").rows.drop("status")


def csv_financials_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the credit profile CSV exports as raw strings, quarantining malformed lines."""
    return _load_csv_export(spark, data_dir, "financials").rows.drop("status")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each exported file to show where dirty data changes column types."""
    return infer_file_schemas(SourceCatalog(spark, data_dir).table("export_lines"))


def _load_csv_export(
    spark: SparkSession, data_dir: str, source_name: str
) -> ParsedLines:
    lines_df = SourceCatalog(spark, data_dir).table("export_lines")
    return load_export(Datamart.scratch(spark), lines_df, source_name)


def _union_valid_and_malformed(parsed: ParsedLines) -> DataFrame:
    malformed_df = parsed.malformed.select(*LINE_KEY, lit("malformed").alias("status"))
    return union_all([parsed.rows, malformed_df])

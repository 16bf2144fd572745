"""Data profiling and distribution queries for the raw sources."""

from pyspark.sql import DataFrame, SparkSession

from creditmart.analysis import distributions, profiling
from creditmart.datamart import Datamart
from creditmart.jobs.customers import store_income_outliers
from creditmart.plans import bronze
from creditmart.queries.inputs import RUN_DATES, TRAINING_WINDOW, Inputs
from creditmart.schemas import FINANCIAL_NUMERIC_COLUMNS, MEASURES
from creditmart.sources.raw import CORE_SOURCES, DAILY_FEEDS, SourceCatalog


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape and schema of the four core sources."""
    return profiling.profile_tables(_load_core_sources(spark, data_dir))


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values in every column of the core sources."""
    return profiling.count_nulls(_load_core_sources(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values in every string column of the core sources."""
    return profiling.top_values(_load_core_sources(spark, data_dir))


def rows_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each core source's rows per snapshot date and compare against the run calendar."""
    return profiling.rows_per_snapshot(_load_core_sources(spark, data_dir), RUN_DATES)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate and conflicting keys in each core source."""
    return profiling.count_duplicate_keys(_load_core_sources(spark, data_dir))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram for every numeric column of the core sources."""
    return distributions.compute_histograms(_load_core_sources(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers in each core source and daily feed, per month and overall."""
    tables = SourceCatalog(spark, data_dir).tables(*CORE_SOURCES, *DAILY_FEEDS)
    return profiling.count_distinct_customers(tables)


def income_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact annual income box plot over all credit profiles and write its outliers."""
    return _build_income_boxplot(spark, data_dir).summary


def income_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the credit profiles whose income is outside the box plot fences."""
    return _build_income_boxplot(spark, data_dir).outliers


def approx_median_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date: the ages in need of repair, and about which median would replace them."""
    attributes_df = bronze.attributes(Inputs(spark, data_dir).raw_attributes, RUN_DATES)
    return distributions.summarize_age_imputation(attributes_df)


def approx_financial_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of every numeric credit profile column per run date."""
    financials_df = Inputs(spark, data_dir).financials
    percentiles = (5, 25, 50, 75, 95)
    return distributions.compute_approx_quantiles(
        financials_df, "processing_date", FINANCIAL_NUMERIC_COLUMNS, percentiles
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's monthly population stability index (PSI) against the fit period."""
    clickstream_df = bronze.clickstream(
        Inputs(spark, data_dir).raw_clickstream, RUN_DATES
    )
    return distributions.compute_population_stability(
        clickstream_df, MEASURES, TRAINING_WINDOW.fit_period
    )


def _load_core_sources(spark: SparkSession, data_dir: str) -> profiling.Tables:
    return SourceCatalog(spark, data_dir).tables(*CORE_SOURCES)


def _build_income_boxplot(spark: SparkSession, data_dir: str) -> distributions.BoxPlot:
    return store_income_outliers(
        Datamart.scratch(spark), Inputs(spark, data_dir).raw_financials
    )

"""Customer tables that need no monthly snapshots: current attributes, history and outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from creditmart.analysis.distributions import BoxPlot, compute_boxplot_stats
from creditmart.datamart import Datamart
from creditmart.functions.parsing import parse_income
from creditmart.operators.cleaning import conform_to_schema
from creditmart.operators.filters import filter_not_null
from creditmart.operators.versions import latest_per_key, build_validity_intervals
from creditmart.schemas import ATTRIBUTES, FINANCIALS


def upsert_attributes(mart: Datamart, batch_df: DataFrame) -> None:
    """Upsert a batch of attribute versions into the current customers table.

    Only a newer version replaces the stored one, so batches can be replayed or arrive out of order.
    """
    table = mart.current_customers
    updates = filter_not_null(
        conform_to_schema(batch_df, ATTRIBUTES), "customer_id", "snapshot_date"
    )
    versions = updates.withColumn("first_seen_date", col("snapshot_date"))
    if table.exists():
        versions = versions.unionByName(
            table.read(only=updates.select("customer_id").distinct())
        )
    first_seen_agg = {"first_seen_date": F.min("first_seen_date")}
    table.upsert(latest_per_key(versions, ["customer_id"], overall=first_seen_agg))


def store_attribute_history(mart: Datamart, attributes: DataFrame) -> DataFrame:
    """Rebuild and return the customer attribute history with validity intervals (SCD Type 2)."""
    history = build_validity_intervals(
        conform_to_schema(attributes, ATTRIBUTES), "customer_id"
    )
    return mart.replace_table("silver/attribute_history", history)


def store_income_outliers(mart: Datamart, financials: DataFrame) -> BoxPlot:
    """Compute box plot statistics for all reported incomes and store the outliers for review."""
    income = parse_income(col("annual_income")).alias("annual_income")
    incomes = conform_to_schema(financials, FINANCIALS).select(
        "customer_id", "snapshot_date", income
    )
    summary, outliers = compute_boxplot_stats(incomes, "annual_income")
    return BoxPlot(
        summary, mart.replace_table("gold/income_outliers", outliers.hint("rebalance"))
    )

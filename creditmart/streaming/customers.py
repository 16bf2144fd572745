"""Streaming jobs for customers' latest credit profiles and monthly web activity."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from creditmart.datamart import Datamart
from creditmart.operators.cleaning import conform_to_schema
from creditmart.operators.filters import filter_not_null
from creditmart.operators.rollups import monthly_activity
from creditmart.operators.versions import latest_per_key
from creditmart.plans import silver
from creditmart.schemas import DAILY_ACTIVITY, FINANCIALS
from creditmart.streaming.sinks import upsert_stream


def maintain_financials(
    mart: Datamart, financials: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each customer's latest cleaned credit profile into `mart.live_financials`."""
    profiles = filter_not_null(
        conform_to_schema(financials, FINANCIALS), "customer_id", "snapshot_date"
    )
    latest_profiles = silver.cleaned_financials(
        latest_per_key(profiles, ["customer_id"])
    )
    return upsert_stream(latest_profiles, mart.live_financials, interval)


def maintain_activity(
    mart: Datamart, daily_activity: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert monthly web activity per customer into `mart.live_activity`, including late data."""
    daily_df = filter_not_null(
        conform_to_schema(daily_activity, DAILY_ACTIVITY), "snapshot_date"
    )
    return upsert_stream(monthly_activity(daily_df), mart.live_activity, interval)

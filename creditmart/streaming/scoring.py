"""Streaming model inference on clickstream rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from creditmart.datamart import Datamart
from creditmart.modeling.bank import validate_model_name
from creditmart.modeling.boosting import batch_score
from creditmart.operators.cleaning import conform_to_schema
from creditmart.operators.filters import filter_not_null
from creditmart.schemas import CLICKSTREAM
from creditmart.streaming.sinks import append_by_date

PREDICTION_SCHEMA = "customer_id string, model_predictions double, snapshot_date date"


def score_stream(
    mart: Datamart, clickstream: DataFrame, model_name: str, interval: str | None = None
) -> StreamingQuery:
    """Score each dated row with a registered model and append predictions by model and date."""
    model = mart.models.load(model_name)
    valid_df = filter_not_null(
        conform_to_schema(clickstream, CLICKSTREAM), "snapshot_date"
    )
    predictions = batch_score(valid_df, model, model_name).drop("model_name")
    return append_by_date(
        predictions, _get_predictions_path(mart, model_name), interval
    )


def read_streamed_predictions(mart: Datamart, model_name: str) -> DataFrame:
    """Read the predictions written by `score_stream` for one model."""
    predictions = mart.spark.read.schema(PREDICTION_SCHEMA).parquet(
        _get_predictions_path(mart, model_name)
    )
    return predictions.select(
        "customer_id",
        "snapshot_date",
        lit(model_name).alias("model_name"),
        "model_predictions",
    )


def _get_predictions_path(mart: Datamart, model_name: str) -> str:
    return mart.path(
        f"live/model_predictions/model_name={validate_model_name(model_name)}"
    )

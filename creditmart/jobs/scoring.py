"""Batch scoring with a registered model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from creditmart.datamart import Datamart
from creditmart.modeling.boosting import batch_score
from creditmart.plans import bronze


def score_dates(
    mart: Datamart, clickstream: DataFrame, dates: Sequence[date], model_name: str
) -> DataFrame:
    """Score the clickstream for `dates` and overwrite this model's predictions for those dates.

    Returns the stored predictions. Raises `UnknownModelError` if the model is not registered.
    """
    model = mart.models.load(model_name)
    scored_df = batch_score(bronze.clickstream(clickstream, dates), model, model_name)
    # `model_name` is in the path, so partition discovery restores it when the whole store is read.
    stored_df = mart.predictions(model_name).write(scored_df.drop("model_name"), dates)
    return stored_df.withColumn("model_name", lit(model_name)).select(
        *scored_df.columns
    )

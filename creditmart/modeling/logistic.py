"""L2-regularised logistic scorecard, used as an explainable baseline for the GBT model."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from creditmart.modeling.scaling import Scaler
from creditmart.session import create_literal_df

TERMS_SCHEMA = "term_name string, odds_ratio double"


def fit_odds_ratios(df: DataFrame, scaler: Scaler, penalty: float = 0.005) -> DataFrame:
    """Fit the odds of default at the feature means and each odds ratio per standard deviation.

    The coefficients minimise mean log loss plus `penalty` times their sum of squares. The result
    is empty unless both classes are present, since no finite solution exists otherwise.
    """
    terms = []
    if df.select("label").distinct().count() == 2:
        # MLlib halves the L2 penalty. The tolerance lets the solver converge to double precision.
        model = LogisticRegression(
            regParam=2 * penalty, standardization=False, tol=1e-14, maxIter=1000
        ).fit(df.select("label", scaler.vector().alias("features")))
        weights = {
            "intercept": model.intercept,
            **dict(zip(scaler.features, model.coefficients)),
        }
        terms = [(name, math.exp(weight)) for name, weight in weights.items()]
    return create_literal_df(df.sparkSession, terms, TERMS_SCHEMA)

"""Row-wise statistics over imputed clickstream measures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, least, sqrt, try_divide

from creditmart.functions.common import flag
from creditmart.schemas import MEASURES

# A row is flagged as high engagement when its sum exceeds its mean times this factor.
ENGAGEMENT_FACTOR = 1.5


def _sum_over_measures(measures: Sequence[str], sql_template: str) -> Column:
    """Sum `sql_template` over the measures, left to right, substituting each column for `{0}`."""
    return expr(" + ".join(sql_template.format(f"`{name}`") for name in measures))


def add_click_totals(
    clicks: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Add the sum and the mean of the measures."""
    with_sum = clicks.withColumn("fe_sum", _sum_over_measures(measures, "{0}"))
    return with_sum.withColumn("fe_mean", col("fe_sum") / len(measures))


def add_click_dispersion(
    clicks: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Add the population standard deviation, min, max and range. Requires `add_click_totals`."""
    sum_of_squares = _sum_over_measures(measures, "({0} - fe_mean) * ({0} - fe_mean)")
    with_stats = clicks.withColumns(
        {
            "fe_std": sqrt(sum_of_squares / len(measures)),
            "fe_min": least(*measures),
            "fe_max": greatest(*measures),
        }
    )
    return with_stats.withColumn("fe_range", col("fe_max") - col("fe_min"))


def add_click_interactions(
    clicks: DataFrame, pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Add the interaction term `fe_<a> * fe_<b>` for each `(a, b)` in `pairs`."""
    return clicks.withColumns(
        {f"fe_{a}_{b}_interaction": col(f"fe_{a}") * col(f"fe_{b}") for a, b in pairs}
    )


def add_click_sign_stats(
    clicks: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Add separate sums and counts for positive and negative measures, excluding zeros."""
    return clicks.withColumns(
        {
            "fe_sum_positive": _sum_over_measures(measures, "greatest({0}, 0D)"),
            "fe_sum_negative": _sum_over_measures(measures, "least({0}, 0D)"),
            "fe_count_positive": _sum_over_measures(measures, "int({0} > 0)"),
            "fe_count_negative": _sum_over_measures(measures, "int({0} < 0)"),
        }
    )


def add_click_engagement(clicks: DataFrame) -> DataFrame:
    """Add an engagement flag and the coefficient of variation. Requires `add_click_dispersion`."""
    mean, stddev = col("fe_mean"), col("fe_std")
    return clicks.withColumns(
        {
            "high_engagement": flag(col("fe_sum") > ENGAGEMENT_FACTOR * mean),
            "engagement_variability": coalesce(try_divide(stddev, mean), stddev),
        }
    )

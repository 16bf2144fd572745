"""Exact ranking metrics for default risk scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, ceil, col, count, lit, try_divide, when

from creditmart.functions.common import flag
from creditmart.modeling.dataset import TrainingWindow
from creditmart.operators.columns import melt, name_at
from creditmart.operators.ranks import (
    ordered_slices,
    assign_rank_bands,
    exclusive_running_sum,
)
from creditmart.plans.gold import CUSTOMER_MONTH, label_counts


def auc_gini(
    scored_df: DataFrame,
    by: Sequence[str],
    score: str = "probability",
    label: str = "label",
    weight: str | None = None,
) -> DataFrame:
    """Compute `positives`, `negatives`, exact ROC `auc` and `gini` (three decimals) per group.

    Ties count as half, and null scores are ignored. Both metrics are null unless both classes are
    present. For pre-aggregated input, `weight` is the row count and `label` the positive count.

    Concordant pairs are counted without a cross join: a positive outranks the lower-scored
    negatives in its own score slice and all negatives in preceding slices.
    """
    is_scored = flag(col(score).isNotNull())
    row_weight = col(weight) if weight else lit(1)
    counts = scored_df.groupBy(*by, score).agg(
        F.sum(is_scored * col(label)).alias("positives"),
        F.sum(is_scored * (row_weight - col(label))).alias("negatives"),
    )
    positives = col("positives").cast("double")
    negatives = col("negatives")
    sum_exprs = [F.sum(name).alias(name) for name in ("positives", "negatives", "wins")]

    negatives_below = (
        exclusive_running_sum("negatives", [*by, "_slice"], score) + negatives / 2
    )
    slice_totals = (
        ordered_slices(counts, by, score)
        .withColumn("wins", positives * negatives_below)
        .groupBy(*by, "_slice")
        .agg(*sum_exprs)
    )
    concordant_pairs = col("wins") + positives * exclusive_running_sum(
        "negatives", by, "_slice"
    )
    group_totals = (
        slice_totals.withColumn("wins", concordant_pairs).groupBy(*by).agg(*sum_exprs)
    )

    total_pairs = positives * negatives
    return group_totals.withColumns(
        {
            "auc": try_divide("wins", total_pairs),
            "gini": bround(try_divide(2 * col("wins") - total_pairs, total_pairs), 3),
        }
    ).drop("wins")


def auc_per_score(
    rows: DataFrame,
    by: str,
    scores: Sequence[str],
    label: str = "label",
    weight: str | None = None,
) -> DataFrame:
    """Compute `auc_gini` metrics for multiple score columns at once, keyed by `score_name`."""
    unpivoted = melt(rows, [by, label, weight] if weight else [by, label], scores)
    metrics = auc_gini(unpivoted, [by, "column_no"], "value", label, weight)
    named_metrics = metrics.withColumn("column_no", name_at(scores))
    return named_metrics.withColumnRenamed("column_no", "score_name")


def gains_table(
    scored_df: DataFrame, by: str = "split_name", num_bands: int = 10
) -> DataFrame:
    """Build a cumulative gains table per group, with equal-sized bands in descending risk order."""
    sort_keys = [
        (-col("probability")).alias("safety"),
        "loan_id",
        *CUSTOMER_MONTH,
        "label",
    ]
    banded = assign_rank_bands(
        scored_df.select(by, "probability", *sort_keys[1:]),
        sort_keys,
        [by],
        lambda n: [ceil(band * n / num_bands) for band in range(1, num_bands)],
    )
    band_stats = banded.groupBy(by, (col("band") + 1).alias("decile")).agg(
        count("*").alias("row_count"),
        F.sum("label").alias("bad_rows"),
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
    )
    window = Window.partitionBy(by)
    cumulative_bads = F.sum("bad_rows").over(window.orderBy("decile"))
    return band_stats.withColumn(
        "captured_share", try_divide(cumulative_bads, F.sum("bad_rows").over(window))
    )


def backtest_by_month(
    predictions: DataFrame, labels: DataFrame, window: TrainingWindow
) -> DataFrame:
    """Compute one model's AUC and predicted versus actual default rate for each label date.

    Multiple predictions for the same customer and date are averaged. `period_name` indicates
    whether the date falls before, within or after the model's training window.
    """
    join_keys = list(CUSTOMER_MONTH)
    min_score = F.min("model_predictions")
    max_score = F.max("model_predictions")
    # Averaging identical predictions can add floating-point error, which would break score ties.
    mean_score = when(min_score == max_score, min_score).otherwise(
        avg("model_predictions")
    )
    joined = label_counts(labels).join(
        predictions.groupBy(*join_keys).agg(mean_score.alias("prediction")),
        join_keys,
        "left",
    )
    totals = joined.groupBy("snapshot_date").agg(
        F.sum("label_rows").alias("label_rows"),
        F.sum(col("label_rows") * col("prediction")).alias("expected_bad"),
    )
    metrics = auc_gini(
        joined, ["snapshot_date"], "prediction", "bad_rows", weight="label_rows"
    )

    snapshot_date = col("snapshot_date")
    scored_rows = col("positives") + col("negatives")
    return totals.join(metrics, "snapshot_date").select(
        snapshot_date,
        window.period_of(snapshot_date).alias("period_name"),
        "label_rows",
        scored_rows.alias("scored_rows"),
        col("positives").alias("bad_rows"),
        try_divide("positives", scored_rows).alias("bad_rate"),
        try_divide("expected_bad", scored_rows).alias("mean_prediction"),
        "auc",
    )

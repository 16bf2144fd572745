"""Build and split datasets for model training and evaluation."""

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, expr, floor, lit, when

from creditmart.functions.common import case_when
from creditmart.operators.columns import select_features
from creditmart.operators.filters import filter_date_range
from creditmart.operators.joins import join_on_keys
from creditmart.operators.ranks import assign_rank_bands
from creditmart.plans import bronze
from creditmart.plans.gold import CUSTOMER_MONTH
from creditmart.run_dates import add_months

SEED = 88
FOLDS = 3
TRAIN_RATIO = 0.8


@dataclass(frozen=True)
class TrainingWindow:
    """A train/test period followed by an out-of-time (OOT) period ending just before `train_date`.

    `train_ratio` is the fraction of train/test rows used for training; the rest form the test set.
    """

    train_date: date
    fit_months: int = 12
    oot_months: int = 2
    train_ratio: float = TRAIN_RATIO

    def __post_init__(self):
        if self.fit_months < 1 or self.oot_months < 0 or not 0 < self.train_ratio <= 1:
            raise ValueError(
                f"{self} needs a fitting month and a train ratio in (0, 1]"
            )

    @property
    def fit_start(self) -> date:
        return add_months(self.oot_start, -self.fit_months)

    @property
    def fit_end(self) -> date:
        return self.oot_start - timedelta(days=1)

    @property
    def oot_start(self) -> date:
        return add_months(self.train_date, -self.oot_months)

    @property
    def oot_end(self) -> date:
        return self.train_date - timedelta(days=1)

    @property
    def fit_period(self) -> tuple[date, date]:
        return self.fit_start, self.fit_end

    @property
    def oot_period(self) -> tuple[date, date]:
        return self.oot_start, self.oot_end

    @property
    def days(self) -> list[date]:
        """All dates in the train/test and OOT periods."""
        num_days = (self.train_date - self.fit_start).days
        return [self.fit_start + timedelta(days=offset) for offset in range(num_days)]

    @property
    def model_version(self) -> str:
        """The registry name for a model trained on this window."""
        return f"credit_model_{self.train_date:%Y_%m_%d}"

    def period_of(self, date_col: Column) -> Column:
        """Classify dates as 'before', 'train_test', 'oot' or 'after' relative to the window."""
        periods = [
            (date_col < self.fit_start, "before"),
            (date_col <= self.fit_end, "train_test"),
            (date_col <= self.oot_end, "oot"),
        ]
        return case_when(periods, "after")


def out_of_time_split(df: DataFrame, window: TrainingWindow) -> DataFrame:
    """Filter to rows within `window` and add `period_name` ('train_test' or 'oot')."""
    period = when(col("snapshot_date") < window.oot_start, "train_test").otherwise(
        "oot"
    )
    filtered = filter_date_range(df, window.fit_start, window.oot_end)
    return filtered.withColumn("period_name", period)


def build_training_set(
    labels: DataFrame, clickstream: DataFrame, window: TrainingWindow
) -> DataFrame:
    """Join the labels within `window` to raw clickstream rows on customer and date.

    Unmatched labels are kept with null features. Ledger columns define the label, so they are
    excluded from the features to prevent target leakage.
    """
    features_df = bronze.clickstream(clickstream, window.days)
    labels_df = labels.select("loan_id", *CUSTOMER_MONTH, "label", "label_def")
    return join_on_keys(
        out_of_time_split(labels_df, window), CUSTOMER_MONTH, many=features_df
    )


def stratified_split(
    df: DataFrame,
    train_ratio: float = TRAIN_RATIO,
    num_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add `split_name` ('train', 'test' or 'oot') and a zero-based `fold` for training rows.

    Test size (rounded half up) and fold sizes are exact within each label. Rows are ordered by a
    seeded content hash, so the split is independent of storage order. Duplicate rows stay together
    unless they straddle a split or fold boundary.
    """

    def get_boundaries(n: Column) -> list[Column]:
        test_size = F.round(n * lit(1 - Decimal(str(train_ratio)))).cast("long")
        return [
            test_size + floor((n - test_size) * fold / num_folds)
            for fold in range(num_folds)
        ]

    sort_key = content_hash(df, seed).alias("shuffled")
    banded = assign_rank_bands(df, [sort_key], ["period_name", "label"], get_boundaries)

    is_oot = col("period_name") == "oot"
    band = col("band")
    return banded.withColumns(
        {
            "split_name": when(is_oot, "oot")
            .when(band == 0, "test")
            .otherwise("train"),
            "fold": when(~is_oot & (band > 0), band - 1),
        }
    ).drop("band")


def content_hash(df: DataFrame, seed: int = SEED) -> Column:
    """Return a seeded hash of all columns, with null indicators because xxhash64 skips nulls."""
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in df.columns)
    return expr(f"xxhash64({int(seed)}, {hash_args})")


def get_unique_label_definition(labels: DataFrame) -> str | None:
    """Return the single `label_def`, or None if empty. Raise ValueError on mixed definitions."""
    label_defs = sorted(
        row.label_def for row in labels.select("label_def").distinct().collect()
    )
    if len(label_defs) > 1:
        raise ValueError(
            f"the labels mix the definitions {', '.join(label_defs)}; relabel them first"
        )
    return label_defs[0] if label_defs else None


def train_rows(split_df: DataFrame) -> DataFrame:
    """Return the training split, the only data a scaler or model may be fitted on."""
    return split_df.filter(col("split_name") == "train")


def split_stats(split_df: DataFrame) -> DataFrame:
    """Compute each split's row count and positive rate, rounded to two decimals."""
    grouped = select_features(split_df, ["split_name", "label"]).groupBy("split_name")
    return grouped.agg(
        count("*").alias("row_count"), bround(avg("label"), 2).alias("label_rate")
    )

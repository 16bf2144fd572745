"""Audits and summaries of the feature and label stores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hypot,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import DoubleType, NumericType, StringType

from creditmart.features.loans import DEFAULT_MOB
from creditmart.functions.common import zero_if_null
from creditmart.operators.columns import (
    feature_names,
    melt,
    name_at,
    resolve_collisions,
    select_features,
    union_all,
)
from creditmart.operators.filters import filter_not_null, filter_snapshot
from creditmart.plans.gold import CUSTOMER_MONTH
from creditmart.session import create_literal_df

# Substrings in a feature name that suggest target leakage.
LEAKAGE_TERMS = ("label", "default")


def build_store_audit(
    features_df: DataFrame,
    labels_df: DataFrame,
    mob: int = DEFAULT_MOB,
    leakage_terms: Sequence[str] = LEAKAGE_TERMS,
) -> DataFrame:
    """Return one row with store sizes, join size, shared columns and possible leakage columns.

    The join size sums feature count * label count per customer and date, without running the join.
    """
    feature_columns = {name.lower() for name in features_df.columns}
    shared_columns = feature_columns & {name.lower() for name in labels_df.columns}
    leakage_columns = {
        name for name in feature_columns if any(term in name for term in leakage_terms)
    }

    key_counts_df = _group_stores_by_join_key(features_df, labels_df).agg(
        count_if("is_feature").alias("features"),
        count_if(~col("is_feature")).alias("labels"),
        count_if(col("mob") == mob).alias("at_mob"),
        count("loan_id").alias("with_loan"),
    )
    has_join_key = col("customer_id").isNotNull() & col("snapshot_date").isNotNull()
    joined_row_count = when(has_join_key, col("features") * col("labels"))
    return key_counts_df.agg(
        zero_if_null(F.sum("features")).alias("feature_rows"),
        lit(len(features_df.columns)).alias("feature_columns"),
        zero_if_null(F.sum("labels")).alias("label_rows"),
        zero_if_null(F.sum(joined_row_count)).alias("joined_rows"),
        zero_if_null(F.sum("at_mob")).alias("rows_at_mob"),
        zero_if_null(F.sum("with_loan")).alias("rows_with_loan_id"),
        lit(",".join(sorted(shared_columns))).alias("shared_columns"),
        lit(",".join(sorted(leakage_columns))).alias("leakage_columns"),
    )


def _group_stores_by_join_key(
    features_df: DataFrame, labels_df: DataFrame
) -> GroupedData:
    """Union both stores and group by customer and date. Either store may have an empty schema."""
    schema = "customer_id string, snapshot_date date, loan_id string, mob double"
    empty_df = create_literal_df(features_df.sparkSession, [], schema)
    feature_keys_df = select_features(features_df, empty_df.columns, skip_absent=True)
    label_keys_df = select_features(labels_df, CUSTOMER_MONTH, skip_absent=True)
    dfs = [
        empty_df,
        feature_keys_df.withColumn("is_feature", lit(True)),
        label_keys_df.withColumn("is_feature", lit(False)),
    ]
    return union_all(dfs).groupBy(*CUSTOMER_MONTH)


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`, ascending with nulls first."""
    return df.orderBy(*order_by).limit(n)


def preview_joined_stores(
    features_df: DataFrame, labels_df: DataFrame, n: int = 5
) -> DataFrame:
    """Return the first `n` joined rows, ordered by date, customer, both loan IDs and label.

    Only the first `n` rows on each side of the first `n` shared customer-months can appear in the
    result, so both stores are filtered before the join.
    """
    join_keys = ["snapshot_date", "customer_id"]
    shared_keys_df = (
        _group_stores_by_join_key(features_df, labels_df)
        .agg((F.min("is_feature") != F.max("is_feature")).alias("in_both"))
        .filter("in_both")
    )
    first_keys = preview_rows(
        filter_not_null(shared_keys_df, *join_keys), join_keys, n
    ).collect()
    snapshot_dates, customer_ids = (
        [key[name] for key in first_keys] for name in join_keys
    )

    def limit_rows_per_key(df: DataFrame, *order_by: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*join_keys).orderBy(*order_by)
        )
        candidates_df = filter_snapshot(df, snapshot_dates).filter(
            col("customer_id").isin(customer_ids)
        )
        return (
            candidates_df.withColumn("_place", row_number)
            .filter(col("_place") <= n)
            .drop("_place")
        )

    renamed_labels_df = resolve_collisions(features_df, labels_df, join_keys, "prefix")
    joined_df = limit_rows_per_key(features_df, "loan_id").join(
        limit_rows_per_key(renamed_labels_df, "label_loan_id", "label"), join_keys
    )
    return preview_rows(joined_df, [*join_keys, "loan_id", "label_loan_id", "label"], n)


def compute_label_correlations(labelled_df: DataFrame) -> DataFrame:
    """Compute each double column's Pearson correlation with the label and its mean per class.

    A correlation near 1 or -1 indicates target leakage. Constant columns have a null correlation.
    """
    feature_columns = feature_names(labelled_df, data_type=DoubleType)
    value = col("value")
    class_stats_df = (
        melt(labelled_df, ["label"], feature_columns)
        .groupBy("column_no", "label")
        .agg(
            count(value).alias("n"),
            avg(value).alias("mean"),
            var_pop(value).alias("var"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
    )
    column_indices_df = create_literal_df(
        labelled_df.sparkSession, zip(range(len(feature_columns))), "column_no int"
    )
    is_bad = col("label") == 1
    moments_df = (
        union_all([class_stats_df, column_indices_df])
        .groupBy("column_no")
        .agg(
            zero_if_null(F.sum("n")).alias("row_count"),
            try_divide(F.sum(when(is_bad, col("n"))), F.sum("n")).alias("bad_share"),
            try_divide(F.sum(col("n") * col("var")), F.sum("n")).alias("within"),
            (F.min("least") < F.max("greatest")).alias("varies"),
            F.max(when(~is_bad, col("mean"))).alias("mean_good"),
            F.max(when(is_bad, col("mean"))).alias("mean_bad"),
        )
    )
    # With a binary label, Pearson's r is the signed between-class stddev over the total stddev.
    bad_rate = col("bad_share")
    between_class_std = (col("mean_bad") - col("mean_good")) * sqrt(
        bad_rate * (1 - bad_rate)
    )
    correlation = try_divide(
        between_class_std, hypot(between_class_std, sqrt("within"))
    )
    return moments_df.select(
        name_at(feature_columns).alias("feature_name"),
        "row_count",
        when(col("varies"), correlation).alias("correlation"),
        "mean_good",
        "mean_bad",
    )


def summarize_features(
    store_df: DataFrame,
    id_columns: Sequence[str] = ("loan_id", "customer_id"),
    unknown_value: str = "Unknown",
) -> DataFrame:
    """Summarize each feature's type, range, standard deviation and fraction of fill values.

    The stores fill nulls with 0 or `unknown_value`, so `default_share` is a proxy for the missing
    rate. `first_date` and `last_date` are the earliest and latest dates with any other value.
    """
    value = col("value")

    def summarize_by_type(
        data_type: type, fill_value: object, **metrics: Column
    ) -> DataFrame:
        names = [
            name
            for name in feature_names(store_df, data_type=data_type)
            if name not in id_columns
        ]
        populated_date = when(value != fill_value, col("snapshot_date"))
        grouped = melt(store_df, ["snapshot_date"], names).groupBy("column_no")
        summary_df = grouped.agg(
            count("*").alias("row_count"),
            (1 - count(populated_date) / count("*")).alias("default_share"),
            F.min(populated_date).alias("first_date"),
            F.max(populated_date).alias("last_date"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        types = [store_df.schema[name].dataType.simpleString() for name in names]
        metadata_columns = (
            name_at(names).alias("feature_name"),
            name_at(types).alias("data_type"),
        )
        return summary_df.select(*metadata_columns, "*").drop("column_no")

    numeric_summary_df = summarize_by_type(
        NumericType,
        0,
        min_value=F.min(value),
        mean_value=avg(value),
        max_value=F.max(value),
        std_value=stddev_pop(value),
    )
    cardinality = hll_sketch_estimate(hll_sketch_agg(value))
    return union_all(
        [
            numeric_summary_df,
            summarize_by_type(StringType, unknown_value, category_estimate=cardinality),
        ]
    )

"""Tests that salted joins match standard joins and distribute skewed keys across partitions."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from creditmart.operators import joins
from creditmart.session import create_literal_df
from tests.tables import collect_multiset, column, override_settings


def make_random_join_input(spark, value_col, keys, seed):
    rng = random.Random(seed)
    rows = [(rng.choice(keys), rng.randrange(3)) for _ in range(60)]
    return create_literal_df(spark, rows, f"key string, {value_col} int")


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("max_hot_keys", [1, 100])
def test_salted_join_matches_standard_join(
    spark, as_if_large, monkeypatch, how, max_hot_keys
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_hot_keys)
    base_df = make_random_join_input(
        spark, "b", [*"aaaaaabccccd", *"vw", None, None], seed=1
    )
    many_df = make_random_join_input(spark, "m", [*"abbbbbbcccce", *"xy", None], seed=2)
    lookup_df = create_literal_df(
        spark, zip([*"abdev", None], range(6)), "key string, l int"
    )
    salted_df = joins.join_on_keys(
        base_df, ["key"], many=many_df, lookups=[lookup_df], how=how
    )
    assert collect_multiset(salted_df) == collect_multiset(
        base_df.join(many_df, "key", how).join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_side", ["base", "many"])
def test_skewed_duplicates_are_balanced_across_partitions(spark, as_if_large, hot_side):
    uniform_df = spark.range(30_000, numPartitions=4).toDF("key")
    skewed_df = spark.range(45_000, numPartitions=90).select(
        when(col("id") < 30_000, col("id")).otherwise(0).alias("key")
    )
    base_df, many_df = (
        (skewed_df, uniform_df) if hot_side == "base" else (uniform_df, skewed_df)
    )
    with override_settings(spark, {joins.ROWS_PER_KEY_SETTING: "100"}):
        joined_df = joins.join_on_keys(base_df, ["key"], many=many_df)
        partition_sizes = column(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 45_000
    assert max(partition_sizes) < 1.5 * 45_000 / len(partition_sizes)


def test_unmatched_hot_key_is_salted(spark, as_if_large):
    base_df = create_literal_df(spark, [("a",)], "key string")
    many_df = create_literal_df(
        spark, [("fleet", i) for i in range(30)], "key string, m int"
    )
    joined_df = joins.join_on_keys(base_df, ["key"], many=many_df)
    assert joined_df.collect() == [("a", None)]
    assert "_salt" in joined_df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
@pytest.mark.parametrize(
    "last_column", ["id", "0"], ids=["equal at first", "exact copies"]
)
def test_hot_key_on_both_sides_is_balanced_with_default_settings(
    spark, tmp_path, broadcast_bytes, last_column
):
    def make_single_file_df(name):
        value_exprs = [
            f"{value} AS {name}_{i}" for i, value in enumerate([1, 2, 3, last_column])
        ]
        df = spark.range(4000, numPartitions=1).selectExpr(
            "'fleet' AS key", *value_exprs
        )
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    with override_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        joined_df = joins.join_on_keys(
            make_single_file_df("base"), ["key"], many=make_single_file_df("many")
        )
        agg_exprs = count("*"), F.sum(col("base_3") * col("many_3"))
        _, partition_sizes, product_sums = zip(
            *joined_df.groupBy(spark_partition_id()).agg(*agg_exprs).collect()
        )
    assert sum(partition_sizes) == 4000**2 and max(partition_sizes) < 2 * 4000**2 / 8
    assert sum(product_sums) == (sum(range(4000)) ** 2 if last_column == "id" else 0)


def test_salts_are_independent_of_row_order(spark, as_if_large):
    rows = [("fleet", *pair) for pair in [(1, None), (None, 1), (2, 2)] * 10]
    many_df = create_literal_df(spark, [("fleet",)], "key string")

    def get_partition_assignments(input_rows):
        base_df = create_literal_df(
            spark, input_rows, "key string, a int, b int"
        ).coalesce(1)
        joined_df = joins.join_on_keys(base_df, ["key"], many=many_df)
        return collect_multiset(joined_df, "a", "b", spark_partition_id())

    assert get_partition_assignments(rows) == get_partition_assignments(rows[::-1])

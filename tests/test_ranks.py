"""Tests for order statistics and ranking metrics against brute-force sorting and pair counting."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import ceil, col, floor, lit

from creditmart.modeling.evaluation import auc_gini
from creditmart.operators.ranks import assign_rank_bands, values_at_ranks
from creditmart.session import create_literal_df
from tests.brute_force import pairwise_auc
from tests.tables import collect_multiset


def generate_skewed_values(seed, count):
    """Generate random values, about a third of them zero, including nulls and extreme outliers."""
    rng = random.Random(seed)
    samplers = [lambda: 0.0] * 2 + [lambda: None, rng.random, rng.random]
    samplers.append(lambda: rng.uniform(-1, 1) * 1e300)
    return [rng.choice(samplers)() for _ in range(count)]


def test_values_at_ranks_match_sorted_group(spark, any_size):
    groups = {"big": generate_skewed_values(1, 900), "single": [4.0], "blank": [None]}
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_literal_df(spark, rows, "g string, x double")

    def get_decile_and_edge_ranks(n):
        return [lit(1), *(ceil(k * n / 10) for k in range(1, 11)), n + 1]

    result_rows = values_at_ranks(
        df, col("x"), ["g"], get_decile_and_edge_ranks
    ).collect()
    assert {row.g for row in result_rows} == {"big", "single"}
    for name, count, actual_values in result_rows:
        sorted_values = sorted(value for value in groups[name] if value is not None)
        deciles = [sorted_values[(k * count + 9) // 10 - 1] for k in range(1, 11)]
        assert (count, actual_values) == (
            len(sorted_values),
            [sorted_values[0], *deciles, None],
        )


def test_rank_bands_have_exact_sizes_with_duplicates(spark, any_size):
    rows = [("a", 1)] * 50 + [("a", value) for value in range(2, 52)] + [("b", 0)]
    df = create_literal_df(spark, rows, "g string, x int")
    banded_df = assign_rank_bands(
        df, ["x"], ["g"], lambda n: [floor(n / 5), floor(3 * n / 5)]
    )
    expected = Counter({("a", 1, 0): 20, ("a", 1, 1): 30, ("b", 0, 2): 1})
    expected.update(("a", value, 1 if value < 12 else 2) for value in range(2, 52))
    assert collect_multiset(banded_df) == expected


def test_auc_counts_ties_as_half(spark):
    rows = zip("gggggg", [0, 0, 1, 0, 1, 1], [0.1, 0.2, 0.2, 0.3, 0.4, 0.45])
    metrics_df = auc_gini(
        create_literal_df(spark, rows, "g string, label int, probability double"), ["g"]
    )
    assert metrics_df.collect() == [("g", 3, 3, 7.5 / 9, 0.667)]


def test_auc_matches_pairwise_reference(spark, any_size):
    rng = random.Random(3)
    label_score_pairs = [
        (rng.randrange(2), score) for score in generate_skewed_values(2, 600)
    ]
    rows = [("mixed", *row) for row in label_score_pairs] + [
        ("one_label", 1, 0.5),
        ("unscored", 0, None),
    ]
    df = create_literal_df(spark, rows, "g string, label int, probability double")
    metrics_by_group = {row.g: row for row in auc_gini(df, ["g"]).collect()}
    assert metrics_by_group["mixed"].auc == pytest.approx(
        pairwise_auc(label_score_pairs), abs=1e-12
    )
    assert metrics_by_group["one_label"][1:] == (1, 0, None, None)
    assert metrics_by_group["unscored"][1:] == (0, 0, None, None)


def test_auc_does_not_overflow_on_trillions_of_rows(spark):
    rows = [("g", 0, 4 * 10**12, 0.1), ("g", 10**12, 2 * 10**12, 0.9)]
    df = create_literal_df(
        spark, rows, "g string, bad bigint, n bigint, probability double"
    )
    assert auc_gini(df, ["g"], label="bad", weight="n").first().auc == pytest.approx(
        0.9
    )

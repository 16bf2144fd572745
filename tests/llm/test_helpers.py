"""Tests for array and span expressions, model fitting, connected components and scratch storage."""

import itertools
import math
import random
import re
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import col

from creditmart.llm.arrays import merge_ranges, prefix_scan
from creditmart.llm.components import find_connected_components
from creditmart.llm.fitting import binomial_upper_bound, fit_logistic, sigmoid
from creditmart.llm.scratch import materialize, scratch_workspace
from creditmart.llm.spans import find_all, redact
from creditmart.session import create_literal_df
from tests.tables import column

RANGES_TYPE = "array<struct<start int, end int>>"


def test_prefix_scan_computes_cumulative_sums(spark):
    arrays = [list(range(3, 3 + length)) for length in (0, 1, 2, 7, 8, 9, 1024)]
    df = create_literal_df(spark, [[values] for values in arrays], "a array<int>")
    assert column(df, prefix_scan(col("a"))) == [
        list(itertools.accumulate(a)) for a in arrays
    ]


def test_merges_overlapping_and_adjacent_ranges(spark):
    range_lists = [[(8, 9), (0, 5), (1, 2), (5, 6), (8, 9)], []]
    df = create_literal_df(
        spark, [[ranges] for ranges in range_lists], f"r {RANGES_TYPE}"
    )
    assert column(df, merge_ranges(col("r"))) == [[(0, 6), (8, 9)], []]


def test_find_all_returns_code_point_offsets(spark):
    texts = ["12 😀é 345", "", "none", None, "1 " * 20_000]
    df = create_literal_df(spark, [[text] for text in texts], "text string")
    for text, matches in zip(texts, column(df, find_all(col("text"), "[0-9]+"))):
        expected = [
            (*match.span(), match[0]) for match in re.finditer("[0-9]+", text or "")
        ]
        assert [match[:3] for match in matches] == expected


def test_redaction_masks_overlapping_spans_once(spark):
    rows = [("a😀bcdef", [(1, 3), (2, 4), (6, 7)]), ("kept", []), (None, [])]
    df = create_literal_df(spark, rows, f"text string, spans {RANGES_TYPE}")
    assert column(df, redact(col("text"), col("spans"), "#")) == ["a#de#", "kept", None]


@pytest.mark.parametrize("failures, trials", [(0, 59), (3, 200), (40, 41)])
def test_binomial_upper_bound_is_exact(failures, trials):
    p = binomial_upper_bound(failures, trials, 0.05)
    tail = sum(
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
        for k in range(failures + 1)
    )
    assert tail == pytest.approx(0.05)
    assert (
        binomial_upper_bound(0, 0, 0.05)
        == binomial_upper_bound(trials, trials, 0.05)
        == 1
    )


def test_fit_logistic_recovers_weights_from_soft_labels():
    features = np.random.default_rng(0).normal(size=(50, 3))
    true_weights = np.array([1.0, -2.0, 0.5])
    fitted_weights = fit_logistic(
        features, sigmoid(features @ true_weights), np.full(50, 1e6), np.zeros(3), 1.0
    )
    assert fitted_weights == pytest.approx(true_weights, abs=1e-4)


def test_shuffled_chain_forms_single_component(spark):
    chain = random.Random(0).sample(range(10, 50), 40)
    edges = [sorted(pair, reverse=True) for pair in itertools.pairwise(chain)] + [
        (2, 1),
        (2, 1),
    ]
    with scratch_workspace(spark) as store:
        roots_df = find_connected_components(
            create_literal_df(spark, edges, "node long, root long"), store
        )
        assert sorted(roots_df.collect()) == [
            (2, 1),
            *((node, 10) for node in range(11, 50)),
        ]


def test_workspace_cleans_up_only_its_own_tables(spark):
    with scratch_workspace(spark) as store:
        dfs = [store(spark.range(3)), materialize(spark.range(3))]
        paths = [Path(urlparse(df.inputFiles()[0]).path) for df in dfs]
    assert [path.exists() for path in paths] == [False, True]

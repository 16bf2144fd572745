"""Tests for dataset splits, feature scaling, model training and the model registry."""

import math
from collections import Counter, defaultdict
from dataclasses import astuple
from statistics import fmean

import pytest
from pyspark.sql.functions import col, desc, lit, raise_error, spark_partition_id, when

from creditmart.jobs import training
from creditmart.jobs.scoring import score_dates
from creditmart.modeling import dataset, diagnostics, evaluation
from creditmart.modeling.bank import UnknownModelError, build_model_card
from creditmart.modeling.boosting import (
    DefaultRiskModel,
    Hyperparameters,
    truncate_ensemble,
    fit_trees,
    predict,
    prepare_examples,
    train_gbt,
)
from creditmart.modeling.logistic import fit_odds_ratios
from creditmart.modeling.scaling import Scaler
from creditmart.modeling.search import draw_settings, random_search_cv
from creditmart.queries import models
from creditmart.queries.inputs import TRAINING_WINDOW
from creditmart.schemas import MEASURES
from creditmart.session import create_literal_df
from tests.brute_force import pairwise_auc
from tests.tables import (
    collect_multiset,
    make_clickstream,
    column,
    day,
    get_file_mtimes,
    override_settings,
)

JULY = day("2023-07-01")
AUGUST = day("2023-08-01")
FEW_TREES = Hyperparameters(trees=3)


@pytest.fixture(scope="module")
def split(spark, odd_dir):
    return dataset.stratified_split(models.training_set(spark, odd_dir))


@pytest.fixture(scope="module")
def model(split):
    return train_gbt(dataset.train_rows(split), FEW_TREES)


def test_stratified_split_is_exact_and_independent_of_partitioning(spark, any_size):
    rows = [(i, 0, "train_test") for i in range(102)] + [(None, 0, "train_test")] * 51
    rows += [(i, 1, "train_test") for i in range(12)] + [(1, 1, "oot")] * 4
    schema = "id int, label int, period_name string"
    df = create_literal_df(spark, rows, schema)
    split_df = dataset.stratified_split(df)
    assert collect_multiset(split_df, *df.columns) == Counter(rows)
    assert collect_multiset(split_df, "label", "split_name", "fold") == {
        (0, "test", None): 31,
        **{(0, "train", fold): size for fold, size in enumerate([40, 41, 41])},
        (1, "test", None): 2,
        **{(1, "train", fold): size for fold, size in enumerate([3, 3, 4])},
        (1, "oot", None): 4,
    }
    reordered_df = create_literal_df(spark, rows[::-1], schema).repartition(3)
    assert collect_multiset(dataset.stratified_split(reordered_df)) == collect_multiset(
        split_df
    )
    assert collect_multiset(dataset.stratified_split(df, seed=1)) != collect_multiset(
        split_df
    )


@pytest.mark.parametrize("train_ratio, test_rows", [(0.9, 2), (0.7, 5), (1, 0)])
def test_split_rounds_test_size_half_up(spark, train_ratio, test_rows):
    df = spark.range(15).selectExpr("id", "0 AS label", "'train_test' AS period_name")
    split_names = column(dataset.stratified_split(df, train_ratio), "split_name")
    assert split_names.count("test") == test_rows


def test_scaler_one_hot_encodes_and_persists_categories(spark, tmp_path):
    df = create_literal_df(
        spark, [(1.0, k) for k in ("b'", "a", "b'", None)], "x double, k string"
    )
    scaler = Scaler.fit(df, ["x"], ["k"])
    assert scaler.features == ["x", "k=b'", "k=a"]
    vectors = [
        list(vector) for vector in column(df.replace("a", "unseen"), scaler.vector())
    ]
    assert vectors == [[0, 1, 0], [0, 0, 0], [0, 1, 0], [0, 0, 0]]
    scaler.save(spark, str(tmp_path / "scaler"))
    assert Scaler.load(spark, str(tmp_path / "scaler")) == scaler


def test_label_rate_rounds_half_to_even(spark):
    df = create_literal_df(
        spark, [("train", 1)] + [("train", 0)] * 7, "split_name string, label int"
    )
    assert dataset.split_stats(df).collect() == [("train", 8, 0.12)]


def test_scaler_uses_population_stddev(spark, tmp_path):
    values = [20.0, 30.0, 40.0, 50.0, None, float("inf")]
    df = create_literal_df(
        spark, [(x, 0.1, None) for x in values], "x double, y double, z double"
    )
    scaler = Scaler.fit(df, df.columns)
    assert scaler.scales == (
        ("x", 35, pytest.approx(125**0.5)),
        ("y", 0.1, 1),
        ("z", None, None),
    )
    scaled_rows = scaler.transform(df).collect()
    assert scaled_rows[0] == (pytest.approx(-15 / 125**0.5), 0, None)
    assert scaled_rows[-2:] == [(None, 0, None)] * 2
    scaler.save(spark, str(tmp_path / "scaler"))
    assert Scaler.load(spark, str(tmp_path / "scaler")) == scaler


def test_odds_ratios_are_empty_for_single_class_input(spark):
    df = create_literal_df(spark, [(1, 1.0), (1, 2.0)], "label int, x double")
    assert fit_odds_ratios(df, Scaler.fit(df, ["x"])).count() == 0


def test_training_raises_on_empty_input(split):
    with pytest.raises(ValueError, match="no train rows"):
        train_gbt(split.filter("false"))


def test_holdout_rows_do_not_leak_into_training(mart, split, model):
    is_holdout = col("split_name") != "train"
    perturbed_df = split.withColumns(
        {
            "label": when(is_holdout, 1 - col("label")).otherwise(col("label")),
            "fe_1": when(is_holdout, 1e6).otherwise(col("fe_1")),
        }
    )
    model_name = training.register_model(mart, perturbed_df, TRAINING_WINDOW, FEW_TREES)
    assert collect_multiset(
        mart.models.load(model_name).score(split)
    ) == collect_multiset(model.score(split))


def test_loss_curve_ends_at_full_model_log_loss(split, model):
    losses = defaultdict(list)
    for row in model.score(split).collect():
        true_class_prob = row.probability if row.label else 1 - row.probability
        losses[row.split_name].append(-math.log(true_class_prob))
    final_points = (
        diagnostics.compute_loss_curve(model, split).filter("tree_count = 3").collect()
    )
    assert {row.split_name: (row.row_count, row.log_loss) for row in final_points} == {
        name: (len(values), pytest.approx(fmean(values)))
        for name, values in losses.items()
    }


def test_feature_importance_is_zero_without_tree_splits(split):
    train_df = dataset.train_rows(split).withColumn("label", lit(0))
    importances = diagnostics.feature_importance(
        train_gbt(train_df, FEW_TREES), train_df
    ).collect()
    assert importances == [(name, 0.0, rank) for rank, name in enumerate(MEASURES, 1)]


def test_gains_table_matches_deciles_of_sorted_scores(split, model, any_size):
    scored_df = model.score(dataset.train_rows(split))
    tiebreak_cols = ("loan_id", "customer_id", "snapshot_date", "label")
    rows = scored_df.orderBy(desc("probability"), *tiebreak_cols).collect()
    expected, cumulative_defaults = [], 0
    for decile in range(10):
        decile_rows = [
            row for i, row in enumerate(rows) if 10 * i // len(rows) == decile
        ]
        default_count = sum(row.label for row in decile_rows)
        cumulative_defaults += default_count
        capture_rate = cumulative_defaults / sum(row.label for row in rows)
        score_range = (decile_rows[-1].probability, decile_rows[0].probability)
        expected.append(
            (decile + 1, len(decile_rows), default_count, *score_range, capture_rate)
        )
    assert (
        sorted(evaluation.gains_table(scored_df).drop("split_name").collect())
        == expected
    )


def test_backtest_averages_predictions_per_customer(spark):
    key_schema = "customer_id string, snapshot_date date"
    prediction_rows = [
        ("a", JULY, 0.5),
        ("a", JULY, 1.0),
        ("b", JULY, 0.25),
        (None, JULY, 0.9),
    ]
    label_rows = [
        ("a", JULY, 1),
        ("a", JULY, 0),
        ("b", JULY, 0),
        ("b", JULY, 0),
        (None, JULY, 1),
    ]
    report_df = evaluation.backtest_by_month(
        create_literal_df(
            spark, prediction_rows, f"{key_schema}, model_predictions double"
        ),
        create_literal_df(
            spark,
            [*label_rows, ("a", day("2024-09-01"), 1)],
            f"{key_schema}, label int",
        ),
        TRAINING_WINDOW,
    )
    assert sorted(report_df.collect()) == [
        (JULY, "train_test", 5, 4, 1, 0.25, 0.5, 2.5 / 3),
        (day("2024-09-01"), "after", 1, 0, 0, None, None, None),
    ]


def test_sampled_hyperparameters_are_distinct_and_reproducible():
    assert len(set(draw_settings(10))) == 10
    assert draw_settings(10) == draw_settings(10) != draw_settings(10, seed=1)
    assert len({astuple(params)[:-1] for params in draw_settings(96)}) == 96
    assert {params.min_split_gain for params in draw_settings(3)} == {0.0, 0.1}
    assert (len(set(draw_settings(100))), len(set(draw_settings(500)))) == (100, 192)


def test_truncated_ensemble_matches_fit_with_fewer_trees(split):
    vectors_df = prepare_examples(dataset.train_rows(split)).vectors
    small_model = fit_trees(vectors_df, Hyperparameters(trees=2))
    truncated_model = truncate_ensemble(fit_trees(vectors_df, FEW_TREES), 2)
    assert column(predict(truncated_model, vectors_df, "p"), "p") == column(
        predict(small_model, vectors_df, "p"), "p"
    )


def test_trial_row_limit_preserves_class_proportions(spark):
    df = spark.range(1000).selectExpr(
        "int(id < 100) AS label", "0 AS fold", "id % 7D AS x"
    )
    examples = prepare_examples(df, ["x"])
    assert Counter(column(examples.at_most(200), "label")) == {0: 180, 1: 20}
    assert examples.at_most(1000).count() == 1000


def test_large_fit_is_independent_of_file_layout_and_parallelism(spark, tmp_path):
    # A third of the rows are duplicates of a single row.
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, 0, id) AS id")
    df = df.selectExpr("hash(id) % 997 / 7 AS x", "hash(id, 1) % 89 / 3 AS y", "id")
    df = df.selectExpr("*", "int(x + y + hash(id, 2) % 150 > 0) AS label", "0 AS fold")
    probabilities = []
    for num_files, parallelism in [(2, "3"), (5, "11")]:
        df.repartition(num_files).write.parquet(path := str(tmp_path / str(num_files)))
        config_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.leafNodeDefaultParallelism",
        )
        with override_settings(spark, dict.fromkeys(config_keys, parallelism)):
            examples = prepare_examples(spark.read.parquet(path), ["x", "y"])
            model = DefaultRiskModel(
                examples.scaler, fit_trees(examples.vectors, Hyperparameters(trees=5))
            )
        partition_sizes = column(
            examples.vectors.groupBy(spark_partition_id()).count(), "count"
        )
        assert partition_sizes == pytest.approx([20_000] * 3, rel=0.05)
        probabilities.append(column(model.score(df), "probability"))
    assert probabilities[0] == pytest.approx(probabilities[1], abs=1e-12)


@pytest.mark.parametrize("metric", ["auc", "balanced_accuracy"])
def test_cross_validation_averages_out_of_fold_scores(split, metric):
    train_df = dataset.train_rows(split)
    params = Hyperparameters(trees=2, max_depth=2)
    vectors_df = prepare_examples(train_df).vectors
    fold_scores = []
    for fold in range(3):
        ensemble = fit_trees(vectors_df.filter(f"fold != {fold}"), params)
        predictions = predict(
            ensemble, vectors_df.filter(f"fold = {fold}"), "p"
        ).collect()
        label_score_pairs = [
            (row.label, row.p if metric == "auc" else row.p > 0.5)
            for row in predictions
        ]
        fold_scores.append(pairwise_auc(label_score_pairs))
    trials_df = random_search_cv(train_df, [params, params], metric).trials
    assert column(trials_df, f"cv_{metric}") == pytest.approx([fmean(fold_scores)] * 2)
    assert column(trials_df, "is_best") == [1, 0]


def test_saving_existing_name_overwrites_only_that_model(mart, split, model):
    card_df = build_model_card(model, FEW_TREES, split, TRAINING_WINDOW)
    single_tree_model = train_gbt(dataset.train_rows(split), Hyperparameters(trees=1))
    for name, model_to_save in [
        ("first", model),
        ("second", model),
        ("first", single_tree_model),
    ]:
        mart.models.save(name, model_to_save, card_df)
    with pytest.raises(Exception, match="lost executor"):
        failing_card_df = card_df.withColumn(
            "train_date", raise_error("lost executor").cast("date")
        )
        mart.models.save("second", single_tree_model, failing_card_df)

    assert {
        name: mart.models.load(name).trees.getNumTrees for name in mart.models.names()
    } == {
        "first": 1,
        "second": 3,
    }
    assert sorted(column(training.list_models(mart), "model_version")) == [
        "first",
        "second",
    ]


def test_unknown_and_unsafe_model_names_are_rejected(spark, mart):
    assert training.list_models(mart).count() == 0
    with pytest.raises(UnknownModelError, match="no model 'absent'"):
        score_dates(mart, make_clickstream(spark), [JULY], "absent")
    with pytest.raises(ValueError, match="not a valid model name"):
        mart.models.load("../elsewhere")


def test_scoring_overwrites_only_target_model_and_date_partitions(
    spark, mart, split, model
):
    card_df = build_model_card(model, FEW_TREES, split, TRAINING_WINDOW)
    rows = [
        {},
        {"customer_id": None},
        dict.fromkeys(MEASURES),
        {"snapshot_date": "8/1/2023"},
    ]
    for name in ("first", "second"):
        mart.models.save(name, model, card_df)
        predictions_df = score_dates(
            mart, make_clickstream(spark, *rows), [JULY, AUGUST], name
        )
    assert sorted(Counter(column(predictions_df, "model_predictions")).values()) in (
        [1, 3],
        [4],
    )

    table_path = mart.path("gold/model_predictions")
    rerun_partition = f"model_name=first/snapshot_date={JULY}"
    other_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(table_path).items()
        if rerun_partition not in str(path)
    }
    score_dates(mart, make_clickstream(spark, {}), [JULY], "first")
    assert other_mtimes.items() <= get_file_mtimes(table_path).items()
    assert Counter(column(spark.read.parquet(table_path), "model_name")) == {
        "first": 2,
        "second": 4,
    }

"""Tests that hyperparameter search avoids redundant work and trains on all rows by default."""

from creditmart.jobs.training import TuningConfig
from creditmart.modeling import boosting, evaluation, search
from tests.tables import column


def make_labelled_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "int(id % 2) AS label",
        "int(id % 3) AS fold",
        "hash(id) % 9 + id % 2 * 4D AS x",
        "hash(id, 1) % 9 + id % 2 * 4D AS y",
    )


def test_large_training_set_is_not_over_partitioned(spark):
    vectors_df = boosting.prepare_examples(
        make_labelled_df(spark, 300_000), ["x"]
    ).vectors
    assert (vectors_df.rdd.getNumPartitions(), vectors_df.count()) == (6, 300_000)


def test_trials_are_fitted_on_all_rows_by_default(spark, monkeypatch):
    examples = boosting.prepare_examples(make_labelled_df(spark, 60), ["x"])
    fake_large_examples = boosting.TrainingData(
        examples.scaler, examples.vectors, row_count=4_000_000
    )
    assert fake_large_examples.at_most(TuningConfig().max_trial_rows).count() == 60
    fit_row_counts = []

    def spy_fit_trees(vectors, params):
        fit_row_counts.append(vectors.count())
        return boosting.fit_trees(vectors, params)

    monkeypatch.setattr(
        search, "prepare_examples", lambda train, features: fake_large_examples
    )
    monkeypatch.setattr(search, "fit_trees", spy_fit_trees)
    search_result = search.random_search_cv(
        examples.vectors, [boosting.Hyperparameters(trees=1)]
    )
    assert fit_row_counts == [40, 40, 40, 60] and column(
        search_result.trials, "is_best"
    ) == [1]


def test_candidates_sharing_a_fit_are_scored_in_one_pass(spark, monkeypatch):
    df = make_labelled_df(spark, 120)
    candidates = [
        boosting.Hyperparameters(trees=num_trees, max_depth=1) for num_trees in (1, 4)
    ]
    single_trial_dfs = [
        search.random_search_cv(df, [params], features=["x", "y"]).trials
        for params in candidates
    ]
    expected = [column(trial_df, "cv_auc")[0] for trial_df in single_trial_dfs]
    calls = []
    original_ordered_slices = evaluation.ordered_slices

    def spy_ordered_slices(*args):
        calls.append(args)
        return original_ordered_slices(*args)

    monkeypatch.setattr(evaluation, "ordered_slices", spy_ordered_slices)
    batched_trials_df = search.random_search_cv(
        df, candidates, features=["x", "y"]
    ).trials
    assert (
        column(batched_trials_df, "cv_auc") == expected and expected[0] != expected[1]
    )
    assert len(calls) == 3

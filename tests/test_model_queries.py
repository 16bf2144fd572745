"""End-to-end tests for the model queries, evaluated on holdout data."""

import math

import numpy as np
import pytest

from creditmart.plans.gold import CUSTOMER_MONTH
from creditmart.queries import models, sql
from creditmart.queries.inputs import TRAINING_WINDOW
from tests.brute_force import pairwise_auc, population_stability_index
from tests.comparing import run_sql
from tests.tables import collect_multiset, column, day

STATEMENTS = sql.load_statements()
ROW_KEY_COLUMNS = ("loan_id", "customer_id", "snapshot_date", "label", "period_name")
MIN_AUC = 0.65


def get_expected_rows(query_name, data_dir, *columns):
    table = run_sql(STATEMENTS[query_name], data_dir).select(columns)
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_auc_above_minimum(predictions, data_dir, start_date):
    scores = {
        (row.customer_id, row.snapshot_date): row.model_predictions
        for row in predictions
    }
    labels = get_expected_rows(
        "label_store_backfill", data_dir, *CUSTOMER_MONTH, "label"
    )
    label_score_pairs = [
        (label, scores.get((customer_id, date)))
        for customer_id, date, label in labels
        if date >= start_date
    ]
    assert all(0 <= score <= 1 for score in scores.values())
    assert pairwise_auc(label_score_pairs) > MIN_AUC


@pytest.mark.query("feature_importance", "small_dir")
def test_features_correlated_with_delinquency_rank_in_top_five(result):
    ranked_df = result.orderBy("rank_no")
    importances = column(ranked_df, "importance")
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)
    assert {"fe_1", "fe_4"} <= set(column(ranked_df, "feature_name")[:5])


@pytest.mark.query("score_deciles", "small_dir")
def test_highest_risk_deciles_capture_most_defaults(result):
    capture_rates = column(result.orderBy("decile"), "captured_share")
    assert (
        len(capture_rates) == 10 and capture_rates[2] > 0.5 and capture_rates[-1] == 1
    )


@pytest.mark.query("hyperparameter_search", "small_dir")
def test_search_runs_ten_distinct_trials_and_flags_best(result):
    trials = result.collect()
    assert [trial.trial for trial in trials] == list(range(1, 11))
    assert len({trial[1:7] for trial in trials}) == 10
    [best_trial] = [trial for trial in trials if trial.is_best]
    assert best_trial.cv_auc == max(trial.cv_auc for trial in trials) > MIN_AUC


@pytest.mark.query("model_promotion", "small_dir", trials=1)
def test_both_models_are_evaluated_on_challenger_holdout(result):
    challenger, incumbent = result.orderBy("model_role").collect()
    assert incumbent[1:6] == ("credit_model_2024_09_01", "30dpd_6mob", 12, 2, 0.8)
    assert challenger[1:6] == ("credit_model_2024_12_01", "30dpd_6mob", 9, 3, 0.75)
    assert abs(challenger.train_rows - 3 * challenger.test_rows) <= 4
    assert challenger[9:11] == incumbent[9:11] and incumbent.holdout_auc > MIN_AUC
    should_promote = challenger.holdout_auc > incumbent.holdout_auc
    assert (challenger.is_chosen, incumbent.is_chosen) == (
        should_promote,
        not should_promote,
    )


@pytest.mark.query("model_bank_versions", "small_dir")
def test_reloaded_models_reproduce_recorded_auc(result):
    versions = result.orderBy("train_date").collect()
    assert [row.oot_start_date.month for row in versions] == [4, 7, 10]
    assert all(row.auc_oot == row.reloaded_auc_oot > MIN_AUC for row in versions)


@pytest.fixture(scope="module")
def backfill(spark, small_dir):
    return models.scoring_backfill(spark, small_dir)


@pytest.mark.query("score_snapshot", "small_dir")
def test_snapshot_scores_match_backfill(result, backfill):
    assert collect_multiset(result) == collect_multiset(
        backfill.where("snapshot_date = DATE '2024-09-01'")
    )


@pytest.mark.query("prediction_drift", "small_dir")
def test_prediction_drift_uses_fit_period_as_baseline(result, backfill):
    backfill_pdf = backfill.toPandas()
    baseline = backfill_pdf.model_predictions[
        backfill_pdf.snapshot_date.between(*TRAINING_WINDOW.fit_period)
    ]
    assert sorted(result.collect()) == [
        (
            month,
            len(scores),
            pytest.approx(population_stability_index(scores, baseline)),
        )
        for month, scores in backfill_pdf.groupby("snapshot_date").model_predictions
    ]

"""Tests for training jobs: input validation, model registration, promotion and scoring."""

from threading import Barrier

import pytest

from creditmart.jobs import applications, labels, training
from creditmart.modeling.bank import UnknownModelError
from creditmart.modeling.boosting import Hyperparameters
from creditmart.modeling.dataset import TrainingWindow
from creditmart.queries.inputs import Inputs
from creditmart.run_dates import month_starts
from tests.tables import (
    attributes,
    make_clickstream,
    column,
    day,
    get_file_mtimes,
    make_ledger,
    write_sources,
)

MONTHS = JUNE, JULY, AUGUST = month_starts("2023-06-01", "2023-08-01")
EARLIER_WINDOW = TrainingWindow(AUGUST, fit_months=1, oot_months=1)
LATER_WINDOW = TrainingWindow(
    day("2023-09-01"), fit_months=1, oot_months=1, train_ratio=0.5
)
STUMP = Hyperparameters(trees=1, row_share=1, column_share=1, min_leaf_weight=1)

# Twelve customers per month; every other customer defaults.
KEYS = [
    {"customer_id": str(n), "snapshot_date": str(month)}
    for month in MONTHS
    for n in range(12)
]
LOANS = [
    key | {"loan_id": f"L{n}", "overdue_amt": n % 2 * 2000.0}
    for n, key in enumerate(KEYS)
]


def test_training_rejects_mixed_label_definitions(spark, mart):
    labels.backfill_labels(mart, make_ledger(spark, *LOANS), MONTHS)
    labels.redefine_labels(mart, [JULY], dpd=60, mob=6)
    with pytest.raises(ValueError, match="30dpd_6mob, 60dpd_6mob"):
        training.run_training(mart, make_clickstream(spark), EARLIER_WINDOW)
    assert mart.models.names() == []


@pytest.mark.parametrize(
    "june_misleads, winner", [(True, LATER_WINDOW), (False, EARLIER_WINDOW)]
)
def test_challenger_is_promoted_only_if_strictly_better(
    spark, mart, monkeypatch, june_misleads, winner
):
    monkeypatch.setattr(training, "draw_settings", lambda trials: [STUMP])
    labels.backfill_labels(mart, make_ledger(spark, *LOANS), MONTHS)
    signals = [float(n % 2 != (june_misleads and n < 12)) for n in range(len(KEYS))]
    clicks_df = make_clickstream(
        spark, *(key | {"fe_1": signal} for key, signal in zip(KEYS, signals))
    )
    training.run_training(mart, clicks_df, EARLIER_WINDOW)
    with pytest.raises(UnknownModelError, match="no model has been chosen"):
        mart.models.chosen()
    incumbent_mtimes = get_file_mtimes(mart.models.path)

    report_df = training.challenge_model(
        mart, clicks_df, EARLIER_WINDOW.model_version, LATER_WINDOW
    )
    assert sorted(
        report_df.drop("model_version", "label_def", "min_split_gain").collect()
    ) == [
        ("challenger", 1, 1, 0.5, 6, 6, 12, 6, 1.0, winner == LATER_WINDOW),
        (
            "incumbent",
            1,
            1,
            0.8,
            10,
            2,
            12,
            6,
            float(not june_misleads),
            winner == EARLIER_WINDOW,
        ),
    ]
    assert mart.models.chosen() == winner.model_version
    assert incumbent_mtimes.items() <= get_file_mtimes(mart.models.path).items()
    for window, message in [
        (LATER_WINDOW, "would replace"),
        (EARLIER_WINDOW, "has learned from the holdout"),
    ]:
        with pytest.raises(ValueError, match=message):
            training.challenge_model(
                mart, clicks_df, LATER_WINDOW.model_version, window
            )


def test_incumbent_and_challenger_are_evaluated_concurrently(spark, mart, monkeypatch):
    monkeypatch.setattr(training, "draw_settings", lambda trials: [STUMP])
    labels.backfill_labels(mart, make_ledger(spark, *LOANS), MONTHS)
    clicks_df = make_clickstream(
        spark, *(key | {"fe_1": float(n % 2)} for n, key in enumerate(KEYS))
    )
    split = training.stratified_split(
        training.build_training_set(mart.labels.read(), clicks_df, EARLIER_WINDOW)
    )
    incumbent = training.register_model(mart, split, EARLIER_WINDOW, STUMP)
    original_evaluate = training.reloaded_oot_auc
    barrier = Barrier(2, timeout=30)
    evaluated_models = []

    def evaluate_with_barrier(mart, name, split):
        evaluated_models.append(name)
        # Skip the barrier on the first call, which only verifies that the challenger was saved intact.
        if len(evaluated_models) > 1:
            barrier.wait()
        return original_evaluate(mart, name, split)

    monkeypatch.setattr(training, "reloaded_oot_auc", evaluate_with_barrier)
    report_df = training.challenge_model(mart, clicks_df, incumbent, LATER_WINDOW)
    assert column(report_df, "holdout_auc") == [1.0, 1.0] and len(evaluated_models) == 3


def test_application_scoring_uses_features_as_of_loan_start(spark, mart, tmp_path):
    as_of_records = [
        {
            "customer_id": str(n),
            "occupation": "AB"[n % 2],
            "snapshot_date": "2023-01-01",
        }
        for n in range(12)
    ]
    future_record = {
        "customer_id": "1",
        "occupation": "A",
        "snapshot_date": "2023-01-02",
    }
    unseasoned_loan = {"loan_id": "young", "customer_id": "0", "installment_num": 1}
    conflicting_loans = [
        unseasoned_loan,
        unseasoned_loan | {"customer_id": "1", "loan_start_date": None},
    ]
    source_dir = write_sources(
        spark,
        tmp_path / "sources",
        loan_ledger=make_ledger(spark, *LOANS, *conflicting_loans, {"loan_id": None}),
        customer_attributes=attributes(spark, *as_of_records, future_record),
    )
    inputs = Inputs(spark, source_dir)
    applications_df = applications.build_application_dataset(
        inputs.loans, inputs.sources, LATER_WINDOW
    )
    model_name = applications.train_application_model(
        mart, applications_df, LATER_WINDOW, STUMP
    )
    for _ in range(2):
        scores_df = applications.score_applications(mart, applications_df, model_name)
    assert sorted(column(scores_df, "period_name")) == sorted(
        ["before", "train_test", "oot"] * 12 + ["unlabelled"]
    )
    assert all(
        (row.probability > 0.5) == (row.label != 0) for row in scores_df.collect()
    )

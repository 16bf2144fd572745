"""Test the command-line interface."""

import shutil

import pytest

from creditmart.cli import main
from creditmart.jobs import training
from creditmart.modeling.boosting import Hyperparameters
from tests.tables import column, day

JULY = day("2023-07-01")


@pytest.fixture
def run(spark, mart, tiny_dir):
    """Return a CLI runner that expands {sources} and {mart} to the corresponding options."""

    def run_command(template):
        command = template.format(
            sources=f"--sources {tiny_dir}", mart=f"--mart {mart.root}"
        )
        return main(command.split())

    return run_command


def test_ingest_logs_row_count(run, mart, caplog):
    assert run("ingest {sources} {mart} --snapshot-date 2023-07-01") == 0
    assert (
        f"landed {mart.bronze_ledger.read().count()} ledger rows for {JULY}"
        in caplog.text
    )


@pytest.mark.parametrize(
    "option", ["", "--snapshot-date 7/1/2023", "--snapshot-date 2023-02-30"]
)
def test_ingest_requires_valid_snapshot_date(run, option):
    with pytest.raises(SystemExit, match="2"):
        run("ingest {sources} {mart} " + option)


@pytest.mark.parametrize(
    "dates", ["", "--start 2023-07-01", "--start 2023-07-01 --end 2023-01-01"]
)
def test_backfill_requires_date_or_valid_range(run, caplog, dates):
    assert run("labels {sources} {mart} " + dates) == 1
    assert "give either --snapshot-date" in caplog.text


def test_labels_use_requested_definition(run, mart, capsys):
    assert (
        run("labels {sources} {mart} --start 2023-06-15 --end 2023-07-01 --resume") == 0
    )
    assert run("relabel {mart} --snapshot-date 2023-07-01 --dpd 60 --mob 3") == 0
    assert set(column(mart.labels.read(), "label_def")) == {"30dpd_6mob", "60dpd_3mob"}
    assert run("audit {mart}") == 0
    assert "feature_store" in capsys.readouterr().out


def test_train_challenge_and_score_respect_cli_options(run, mart, monkeypatch):
    monkeypatch.setattr(
        training, "draw_settings", lambda trials: [Hyperparameters(trees=1)] * trials
    )
    window_args = "--fit-months 9 --oot-months 3"
    tuning_args = "--train-ratio 0.75 --trials 1 --max-trial-rows 40"
    for command in [
        "labels --start 2023-07-01 --end 2024-11-01",
        f"train --train-date 2024-09-01 {window_args} {tuning_args}",
        f"challenge --train-date 2024-12-01 {tuning_args} --incumbent credit_model_2024_09_01",
        "score --snapshot-date 2023-07-01",
        f"applications --train-date 2024-09-01 {window_args}",
    ]:
        assert run(command + " {sources} {mart}") == 0
    model_cards_df = mart.models.cards().select(
        "model_version", "fit_months", "oot_months", "train_ratio"
    )
    assert sorted(model_cards_df.collect()) == [
        ("application_model_2024_09_01", 9, 3, 1.0),
        ("credit_model_2024_09_01", 9, 3, 0.75),
        ("credit_model_2024_12_01", 12, 2, 0.75),
    ]
    assert mart.predictions(mart.models.chosen()).dates() == [JULY]


def test_score_fails_and_logs_error_for_unknown_model(run, caplog):
    assert (
        run("score {sources} {mart} --snapshot-date 2023-07-01 --model-name absent")
        == 1
    )
    assert "no model 'absent'" in caplog.text


def test_stream_processes_available_files_and_stops(run, mart, tiny_dir, tmp_path):
    (tmp_path / "loan_ledger").mkdir()
    shutil.copy(f"{tiny_dir}/loan_ledger.parquet", tmp_path / "loan_ledger")
    assert run(f"stream alerts {{mart}} --arrivals {tmp_path}") == 0
    assert set(column(mart.live_alerts.read(), "status")) == {"open", "cured"}


def test_query_writes_full_result(run, spark, tmp_path):
    assert run(f"query label_definition_grid {{sources}} --output {tmp_path}/grid") == 0
    assert spark.read.parquet(f"{tmp_path}/grid").count() == 9

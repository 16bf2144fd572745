"""Tests that streaming output is independent of arrival order, batching and restarts."""

from collections import Counter
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from creditmart.jobs.training import register_model
from creditmart.modeling.boosting import Hyperparameters, batch_score
from creditmart.modeling.dataset import stratified_split
from creditmart.plans import bronze
from creditmart.queries.inputs import TRAINING_WINDOW
from creditmart.queries.models import training_set
from creditmart.session import create_literal_df
from creditmart.sources.versioned import VersionedDirectory
from creditmart.streaming import customers, matching, scoring
from creditmart.streaming import ledger as ledger_stream
from creditmart.streaming.arrivals import read_file_stream
from creditmart.streaming.seen import BucketedRowStore
from creditmart.streaming.sinks import STATE_SETTINGS, await_all
from tests.tables import (
    collect_multiset,
    make_clickstream,
    column,
    daily_activity,
    day,
    financials,
    make_ledger,
)

JUNE = day("2023-06-01")
JULY = day("2023-07-01")
AUGUST = day("2023-08-01")
IN_JUNE = {"snapshot_date": "6/1/2023"}
IN_AUGUST = {"snapshot_date": "8/1/2023"}
TWO_MISSED_INSTALLMENTS = {"overdue_amt": 2000.0}


@pytest.fixture(params=["in order, one run", "reversed, restarted after each file"])
def stream(request, spark, mart, tmp_path):
    """Return a job runner that delivers each (table, df) input as one file and one micro-batch."""
    should_restart = "restarted" in request.param

    def read_source(table):
        return read_file_stream(spark, table, str(tmp_path / table), files_per_batch=1)

    def run_job(job, *batches):
        source_dirs = {table: tmp_path / table for table, _ in batches}
        for source_dir in source_dirs.values():
            source_dir.mkdir()
        for batch_num, (table, df) in enumerate(
            batches[::-1] if should_restart else batches, 1
        ):
            df.coalesce(1).write.mode("append").parquet(str(source_dirs[table]))
            if should_restart or batch_num == len(batches):
                queries = job(mart, *map(read_source, source_dirs))
                await_all(*(queries if isinstance(queries, tuple) else [queries]))

    return run_job


def test_rows_are_ingested_exactly_once_by_snapshot_date(spark, mart, stream):
    first_df = make_ledger(spark, {}, {}, {"snapshot_date": "2/30/2023"})
    second_df = make_ledger(
        spark, {"loan_id": "L2"}, {"snapshot_date": "6/15/2023", "balance": None}
    )
    stream(
        ledger_stream.ingest_ledger,
        ("loan_ledger", first_df),
        ("loan_ledger", second_df),
    )
    assert collect_multiset(ledger_stream.summarize_ingestion(mart)) == Counter(
        [(JULY, 3, 2, 12000.0), (day("2023-06-15"), 1, 1, 0.0), (None, 1, 1, 4000.0)]
    )
    assert column(ledger_stream.read_quarantined_rows(mart), "date_text") == [
        "2/30/2023"
    ]


def test_conflicting_labels_count_as_a_default(spark, mart, stream):
    first_df = make_ledger(
        spark,
        TWO_MISSED_INSTALLMENTS | {"customer_id": None},
        {"snapshot_date": "2023-07-02"},
    )
    second_df = make_ledger(spark, {}, {}, {"loan_id": None})
    stream(
        ledger_stream.maintain_labels,
        ("loan_ledger", first_df),
        ("loan_ledger", second_df),
    )
    assert mart.live_labels.read().collect() == [("L1", "C1", 1, "30dpd_6mob", JULY)]
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_late_arriving_delinquency_creates_cured_alert(spark, mart, stream):
    july_df = make_ledger(
        spark, TWO_MISSED_INSTALLMENTS, {"loan_id": "L2"}, {"loan_id": "sound"}
    )
    august_df = make_ledger(
        spark, IN_AUGUST, IN_AUGUST | TWO_MISSED_INSTALLMENTS | {"loan_id": "L2"}
    )
    stream(
        ledger_stream.track_alerts, ("loan_ledger", july_df), ("loan_ledger", august_df)
    )
    assert sorted(mart.live_alerts.read().collect()) == [
        ("L1", JULY, 61, AUGUST, 0, "cured"),
        ("L2", AUGUST, 61, AUGUST, 61, "open"),
    ]


def test_profile_ties_are_broken_by_raw_string_order(spark, mart, stream):
    first_df = financials(spark, {"annual_income": "9_"})
    second_df = financials(
        spark, {"annual_income": "100"}, IN_JUNE | {"annual_income": "99"}
    )
    batches = [("customer_financials", df) for df in (first_df, second_df)]
    stream(customers.maintain_financials, *batches)
    assert column(mart.live_financials.read(), "annual_income") == [9.0]


def test_late_arriving_activity_updates_monthly_aggregate(spark, mart, stream):
    visit = {"customer_id": None, "session_duration": "1.5", "page_views": "2"}
    first_df = daily_activity(spark, visit, visit)
    second_df = daily_activity(
        spark, visit | {"session_duration": "3"}, {"snapshot_date": "n/a"}
    )
    stream(
        customers.maintain_activity,
        ("daily_activity", first_df),
        ("daily_activity", second_df),
    )
    assert mart.live_activity.read().collect() == [(None, AUGUST, 3, 2, 6, None)]


def test_labels_join_clicks_regardless_of_arrival_order(spark, mart, stream):
    stream(
        partial(matching.match_labels_to_clicks, dates=[JUNE, JULY]),
        ("loan_ledger", make_ledger(spark, {}, {"customer_id": None})),
        ("clickstream", make_clickstream(spark, {}, {"customer_id": None}, IN_JUNE)),
        (
            "loan_ledger",
            make_ledger(spark, TWO_MISSED_INSTALLMENTS | {"loan_id": "L2"}),
        ),
        ("clickstream", make_clickstream(spark, {}, {"fe_1": float("nan")})),
    )
    assert collect_multiset(
        matching.read_matched_pairs(mart), "loan_id", "label", "fe_1"
    ) == {
        ("L1", 0, 1.0): 2,
        ("L1", 0, None): 1,
        ("L2", 1, 1.0): 2,
        ("L2", 1, None): 1,
    }


def test_streamed_activity_is_not_rounded_before_truncation(spark, mart, stream):
    values = {"session_duration": "59.9999999999", "time_on_site": "28.999999999999996"}
    stream(
        customers.maintain_activity,
        ("daily_activity", daily_activity(spark, values)),
        (
            "daily_activity",
            daily_activity(spark, values | {"page_views": "0.9999999999"}),
        ),
    )
    assert mart.live_activity.read().collect() == [("C1", AUGUST, 2, 59, 0, 28)]


def test_row_store_returns_rows_once_across_compactions_and_replays(spark, tmp_path):
    store = BucketedRowStore(spark, str(tmp_path), matching.LABEL_SCHEMA, fan_in=2)
    for batch_id in (0, 1, 1, 2, 3, 4):
        rows = [(str(batch_id), "C1", JULY, 0), ("elsewhere", "C1", JUNE, 0)][
            : 5 - batch_id
        ]
        stored_batch = store.add(
            create_literal_df(spark, rows, matching.LABEL_SCHEMA), batch_id
        )
    for num_batches in range(6):
        assert (
            sorted(column(store.read(stored_batch.buckets, num_batches), "loan_id"))
            == [*"01234"][:num_batches]
        )
    assert len(store.read(stored_batch.buckets, 5).inputFiles()) == 2


def test_late_row_lookup_avoids_full_month_scan(spark, tmp_path):
    store = BucketedRowStore(spark, str(tmp_path), matching.LABEL_SCHEMA)
    july_df = spark.range(100_000).selectExpr(
        "'L' AS loan_id",
        "string(id) AS customer_id",
        f"DATE '{JULY}' AS snapshot_date",
        "0 AS label",
    )
    store.add(july_df, 0)
    batch_df = july_df.filter("customer_id = '7'")
    for other_month in (JUNE, AUGUST):
        batch_df = batch_df.union(
            july_df.limit(500).withColumn("snapshot_date", lit(other_month))
        )
    result_df = store.read(store.add(batch_df, 1).buckets, batches=1)
    assert "7" in [row.customer_id for row in result_df.collect()]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2000


def test_streamed_predictions_equal_batch_predictions(spark, mart, stream, tiny_dir):
    split = stratified_split(training_set(spark, tiny_dir))
    model_name = register_model(mart, split, TRAINING_WINDOW, Hyperparameters(trees=2))
    first_df = make_clickstream(
        spark, {}, {"fe_1": None, "fe_4": -300.0}, {"snapshot_date": ""}
    )
    second_df = make_clickstream(
        spark, {"fe_1": 300.0, "fe_4": 300.0, "snapshot_date": "6/1/2023"}
    )
    job = partial(scoring.score_stream, model_name=model_name)
    stream(job, ("clickstream", first_df), ("clickstream", second_df))
    bronze_df = bronze.clickstream(first_df.union(second_df), [JUNE, JULY])
    expected_df = batch_score(bronze_df, mart.models.load(model_name), model_name)
    assert collect_multiset(
        scoring.read_streamed_predictions(mart, model_name)
    ) == collect_multiset(expected_df)


def test_batch_replay_after_crash_is_idempotent(spark, mart, tmp_path, monkeypatch):
    sources = {
        "daily_activity": daily_activity(spark, {"page_views": "2"}),
        "loan_ledger": make_ledger(spark, {}),
        "clickstream": make_clickstream(spark, {}),
    }
    for table, df in sources.items():
        df.coalesce(1).write.csv(str(tmp_path / table), header=True)
    activity_df, loans_df, clicks_df = (
        read_file_stream(spark, t, str(tmp_path / t), "csv") for t in sources
    )
    original_write = VersionedDirectory.write

    def crash_after_writing(*args):
        original_write(*args)
        raise OSError("stopped before the progress was saved")

    for start_query in (
        partial(customers.maintain_activity, mart, activity_df),
        partial(matching.match_labels_to_clicks, mart, loans_df, clicks_df, [JULY]),
    ):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionedDirectory, "write", crash_after_writing)
            await_all(start_query())
        await_all(start_query())
    assert column(mart.live_activity.read(), "page_views") == [2]
    assert matching.read_matched_pairs(mart).count() == 1

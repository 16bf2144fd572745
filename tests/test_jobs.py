"""Test batch job idempotency, failure recovery and handling of missing inputs."""

import itertools
from collections import Counter
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from creditmart.datamart import Datamart
from creditmart.jobs import core, corrections, customers, exports, labels
from creditmart.plans.gold import PERSONAL_IDENTIFIERS
from creditmart.queries import sql
from creditmart.run_dates import month_starts
from creditmart.sources.raw import CORE_SOURCES, DAILY_FEEDS, SourceCatalog
from creditmart.sources.snapshots import SnapshotTable
from creditmart.sources.versioned import VersionedDirectory
from tests.comparing import assert_same_table, run_sql
from tests.tables import (
    attributes,
    collect_multiset,
    column,
    day,
    get_file_mtimes,
    make_ledger,
)

SUMMER = JUNE, JULY, AUGUST = month_starts("2023-06-01", "2023-08-01")


@pytest.fixture(scope="module")
def csv_sources(spark, odd_dir, tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("csv")
    csv_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "escape": '"',
    }
    for name, df in (
        SourceCatalog(spark, odd_dir).tables(*CORE_SOURCES, *DAILY_FEEDS).items()
    ):
        df.write.csv(str(csv_dir / f"{name}.csv"), header=True, **csv_options)
    return SourceCatalog(spark, str(csv_dir))


@pytest.fixture
def summer_ledger(spark):
    """Return a ledger with a current and a defaulted loan at MOB 6 in June and August, none in July."""
    rows = [
        {
            "loan_id": f"{month}/{overdue}",
            "snapshot_date": str(month),
            "overdue_amt": overdue,
        }
        for month in (JUNE, AUGUST)
        for overdue in (0.0, 2000.0)
    ]
    return make_ledger(spark, *rows)


def assert_july_matches_backfill(actual_df, query_name, data_dir):
    statement = f"SELECT * FROM ({sql.load_statements()[query_name]}) WHERE snapshot_date = DATE '{JULY}'"
    expected = run_sql(statement, data_dir)
    assert sorted(actual_df.columns) == sorted(expected.column_names)
    assert_same_table(actual_df.select(*expected.column_names), expected)


def test_audit_reports_missing_stores(mart, summer_ledger):
    assert core.audit_stores(mart).first().missing_stores == "feature_store,label_store"
    labels.backfill_labels(mart, summer_ledger, SUMMER)
    assert core.audit_stores(mart).first() == (
        0,
        0,
        4,
        0,
        0,
        0,
        "",
        "",
        "feature_store",
    )


def test_interrupted_backfill_resumes_without_reprocessing_completed_dates(
    mart, summer_ledger, monkeypatch
):
    original_write = SnapshotTable.write

    def fail_august_write(table, rows, dates, **options):
        if table == mart.labels and AUGUST in dates:
            original_write(
                table, rows.withColumn("loan_id", lit("half written")), dates
            )
            raise OSError("storage went away")
        return original_write(table, rows, dates, **options)

    run_backfill = partial(
        labels.resume_label_backfill, mart, summer_ledger, SUMMER, dates_per_step=2
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SnapshotTable, "write", fail_august_write)
        run_backfill()
    june_mtimes = get_file_mtimes(mart.labels.folder(JUNE))

    assert run_backfill() == [AUGUST]
    assert get_file_mtimes(mart.labels.folder(JUNE)) == june_mtimes
    assert "half written" not in column(mart.labels.read(), "loan_id")
    assert collect_multiset(labels.build_backfill_report(mart, SUMMER)) == Counter(
        [(JUNE, 1, 2, 1), (JULY, 1, 0, 0), (AUGUST, 2, 2, 1)]
    )

    completed_mtimes = get_file_mtimes(mart.root)
    assert run_backfill() == [] and get_file_mtimes(mart.root) == completed_mtimes
    assert run_backfill(dpd=90) == list(SUMMER)

    # An interrupted label definition change invalidates every date it may have overwritten.
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SnapshotTable, "write", fail_august_write)
        run_backfill()
    assert run_backfill(dpd=90) == list(SUMMER)


def test_late_rows_reprocess_only_affected_run_dates(spark, mart, summer_ledger):
    labels.backfill_labels(mart, summer_ledger, SUMMER)
    june_mtimes = get_file_mtimes(mart.labels.folder(JUNE))
    late_df = make_ledger(
        spark, *({"snapshot_date": text} for text in ("7/1/2023", "2023-06-15", "n/a"))
    )
    for _ in range(2):
        assert labels.rerun_late_dates(mart, summer_ledger, late_df, SUMMER) == [JULY]
    assert Counter(column(mart.labels.read(), "snapshot_date")) == {
        JUNE: 2,
        JULY: 1,
        AUGUST: 2,
    }
    assert get_file_mtimes(mart.labels.folder(JUNE)) == june_mtimes


def test_resume_reprocesses_relabelled_dates(mart, summer_ledger):
    labels.resume_label_backfill(mart, summer_ledger, SUMMER)
    expected = collect_multiset(mart.labels.read())
    labels.redefine_labels(mart, [JULY, AUGUST], dpd=90, mob=6)
    assert labels.resume_label_backfill(mart, summer_ledger, SUMMER) == [JULY, AUGUST]
    assert collect_multiset(mart.labels.read()) == expected


def test_feature_backfill_preserves_late_rows_from_all_batches(spark, mart, tiny_dir):
    sources = SourceCatalog(spark, tiny_dir)
    for batch in (["late", "late"], ["later"], ["late", "later"]):
        late_df = make_ledger(spark, *({"loan_id": loan_id} for loan_id in batch))
        labels.rerun_late_dates(mart, sources.table("loan_ledger"), late_df, [JULY])
    core.backfill_features(mart, sources, [JULY])
    counts_by_loan = Counter(
        column(labels.redefine_labels(mart, [JULY], 30, 6), "loan_id")
    )
    assert (counts_by_loan["late"], counts_by_loan["later"]) == (2, 1)


def test_merge_interrupted_during_commit_loses_no_data(
    spark, mart, summer_ledger, monkeypatch
):
    corrections.load_keyed_ledger(mart, summer_ledger)
    initial_rows = collect_multiset(mart.keyed_ledger.read())
    original_write = VersionedDirectory.write
    late_df = make_ledger(spark, *({"snapshot_date": str(month)} for month in SUMMER))
    late_df = late_df.withColumn("received_at", lit(datetime(2023, 9, 1)))

    def fail_after_partial_write(versioned_dir, rows, *args):
        no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
        original_write(
            versioned_dir,
            rows.filter(col("snapshot_date") == JUNE).limit(1),
            *args,
            **no_success_marker,
        )
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedDirectory, "write", fail_after_partial_write)
        corrections.merge_corrections(mart, late_df)
    assert collect_multiset(mart.keyed_ledger.read()) == initial_rows
    corrections.merge_corrections(mart, late_df)
    counts_by_date = Counter(column(mart.keyed_ledger.read(), "snapshot_date"))
    assert counts_by_date == {JUNE: 3, JULY: 1, AUGUST: 3}


def test_merge_corrections_is_order_independent(spark, tmp_path):
    def make_batch(hour, *rows):
        return make_ledger(spark, *rows).withColumn(
            "received_at", lit(datetime(2023, 8, 1, hour))
        )

    base_df = make_ledger(
        spark, {}, {"balance": 1.0}, {"snapshot_date": "6/1/2023"}, {"loan_id": ""}
    )
    early_df = make_batch(
        1, {"balance": 9999.0}, {"loan_id": "L2"}, {"snapshot_date": "n/a"}
    )
    late_df = make_batch(2, {"balance": None})
    for name, batches in {
        "forward": [early_df, late_df],
        "backward": [late_df, early_df, early_df],
    }.items():
        mart = Datamart(spark, str(tmp_path / name))
        corrections.load_keyed_ledger(mart, base_df)
        june_mtimes = get_file_mtimes(mart.keyed_ledger.folder(JUNE))
        for batch_df in batches:
            assert corrections.merge_corrections(mart, batch_df) == [JULY]
        assert get_file_mtimes(mart.keyed_ledger.folder(JUNE)) == june_mtimes
        corrections.load_keyed_ledger(mart, base_df)
        merged_df = mart.keyed_ledger.read()
        assert collect_multiset(
            merged_df, "loan_id", "snapshot_date", "balance", "change_type"
        ) == {
            ("L1", JUNE, 4000.0, "kept"): 1,
            ("L1", JULY, None, "updated"): 1,
            ("L2", JULY, 4000.0, "inserted"): 1,
        }
        quarantined = column(
            corrections.get_quarantine_table(mart).read(), "delivered_row"
        )
        assert len(quarantined) == 2 and any(
            '"snapshot_date":"n/a"' in row for row in quarantined
        )


def test_upsert_never_overwrites_newer_version_with_older(spark, tmp_path):
    old_df = attributes(spark, {"occupation": "Teacher", "snapshot_date": "6/1/2023"})
    new_df = attributes(
        spark, {"occupation": "Doctor"}, {"occupation": None}, {"customer_id": None}
    )
    for i, batches in enumerate(itertools.permutations([old_df, new_df])):
        mart = Datamart(spark, str(tmp_path / str(i)))
        for batch_df in (*batches, batches[0]):
            customers.upsert_attributes(mart, batch_df)
        assert mart.current_customers.read().collect() == [
            ("C1", None, None, None, "Doctor", JULY, JUNE)
        ]


def test_load_export_is_idempotent(spark, mart, small_dir):
    lines_df = SourceCatalog(spark, small_dir).table("export_lines")
    exports.load_export(mart, lines_df.filter(col("line_no") < 100), "ledger")
    first_load = [
        collect_multiset(df) for df in exports.load_export(mart, lines_df, "ledger")
    ]
    assert [
        collect_multiset(df) for df in exports.load_export(mart, lines_df, "ledger")
    ] == first_load
    assert all(
        row_counts and max(row_counts.values()) == 1 for row_counts in first_load
    )

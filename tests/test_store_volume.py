"""Tests for the shuffle and write volume of the store jobs."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from creditmart.jobs import core, landing
from creditmart.operators import joins
from creditmart.sources.raw import SourceCatalog
from creditmart.sources.snapshots import SnapshotTable
from tests import tables
from tests.test_plans import get_physical_plan

DATES = JULY, AUGUST = tables.day("2023-07-01"), tables.day("2023-08-01")


@pytest.fixture
def sources(spark, tmp_path):
    source_dir = tables.write_sources(
        spark,
        tmp_path / "sources",
        loan_ledger=tables.make_ledger(spark, {}),
        clickstream=tables.make_clickstream(spark, {}),
        customer_attributes=tables.attributes(spark, {}),
        customer_financials=tables.financials(spark, {}),
    )
    return SourceCatalog(spark, source_dir)


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the physical plan of the first write to each table, keyed by table path."""
    plans, original_writer = {}, SnapshotTable._writer

    def spy_writer(table, df):
        plans.setdefault(table.path, get_physical_plan(df))
        return original_writer(table, df)

    monkeypatch.setattr(SnapshotTable, "_writer", spy_writer)
    return plans


def test_bronze_files_are_compressed_csv_with_header(mart, sources):
    landing.land_ledger(mart, sources.table("loan_ledger"), [JULY])
    (file,) = Path(mart.bronze_ledger.folder(JULY)).glob("*.csv.gz")
    header, row = gzip.decompress(file.read_bytes()).decode().splitlines()
    assert header.startswith("loan_id,customer_id,") and row.startswith("L1,C1,")


def test_core_store_is_written_without_rebalance(mart, sources, write_plans):
    features_df = core.backfill_features(mart, sources, [JULY])
    assert tables.collect_multiset(features_df, "loan_id", "fe_sum") == {("L1", 20): 1}
    assert not any("REBALANCE" in plan for plan in write_plans.values())


@pytest.mark.parametrize("words, most_kept", [(joins.BITMAP_WORDS, 105), (1, 1000)])
def test_join_prefilter_keeps_all_matching_keys(spark, monkeypatch, words, most_kept):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    keys_df = spark.range(0, 1000, 10)
    filtered_df = joins.prefilter_by_keys(
        spark.range(1000), keys_df.union(keys_df), ["id"]
    )
    retained_keys = tables.column(filtered_df, "id")
    assert sorted(key for key in retained_keys if key % 10 == 0) == list(
        range(0, 1000, 10)
    )
    assert len(retained_keys) <= most_kept


def test_datamart_build_rebalances_only_labels(mart, sources, write_plans):
    counts = tables.collect_multiset(core.build_datamart(mart, sources, DATES))
    assert {("bronze_loan", JULY, 1), ("bronze_loan", AUGUST, 0)} < set(counts)
    assert [path for path, plan in write_plans.items() if "REBALANCE" in plan] == [
        mart.labels.path
    ]

"""Tests for table storage: round trips, reruns and interrupted writes."""

import itertools
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from creditmart.schemas import DATE, DOUBLE, INT, TEXT, build_schema
from creditmart.session import create_literal_df
from creditmart.sources.appended import AppendTable
from creditmart.sources.raw import SourceCatalog, scan_csv
from creditmart.sources.snapshots import SnapshotTable
from creditmart.sources.versioned import KeyedTable
from tests.tables import collect_multiset, day, get_file_mtimes

JANUARY = day("2023-01-01")
FEBRUARY = day("2023-02-01")
MARCH = day("2023-03-01")
SCHEMA = build_schema(text=TEXT, snapshot_date=DATE, amount=DOUBLE, last=TEXT)
KEY_VALUE_SCHEMA = build_schema(key=TEXT, value=INT)


@pytest.fixture(params=["csv", "parquet"])
def table(request, spark, tmp_path):
    schema = SCHEMA if request.param == "csv" else None
    return SnapshotTable(
        spark, str(tmp_path / "table"), file_format=request.param, schema=schema
    )


def make_dated_df(spark, *rows):
    return create_literal_df(
        spark,
        [(text, snapshot_date, 1.0, None) for text, snapshot_date in rows],
        SCHEMA,
    )


def test_round_trip_preserves_edge_case_values(spark, table):
    # Synthetic strings covering the characters that CSV readers tend to treat specially.
    characters = ['"', ",", "\\", " ", "\n", "\r", "\t", "#", "\0", "﻿", "ヴ"]
    texts = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product(characters, repeat=n)
    ]
    texts += ["NaN", "null", "NA", "text", "x" * 100_000, None]
    amounts = itertools.cycle(
        [0.1 + 0.2, -1e-320, 1.7e308, float("inf"), float("-inf"), None]
    )
    rows = [(text, JANUARY, amount, text) for text, amount in zip(texts, amounts)]
    rows.append((None, JANUARY, None, None))
    assert collect_multiset(
        table.write(create_literal_df(spark, rows, SCHEMA), [JANUARY])
    ) == Counter(rows)


def test_rerun_overwrites_only_target_partitions(spark, table, any_size):
    months = [JANUARY, FEBRUARY, MARCH]
    table.write(make_dated_df(spark, *(("old", month) for month in months)), months)
    january_mtimes = get_file_mtimes(table.folder(JANUARY))

    table.write(
        make_dated_df(spark, ("new", FEBRUARY), ("stray", JANUARY), ("undated", None)),
        months[1:],
    )
    stored_rows = collect_multiset(table.read(), "text", "snapshot_date")
    assert stored_rows == Counter([("old", JANUARY), ("new", FEBRUARY)])
    assert get_file_mtimes(table.folder(JANUARY)) == january_mtimes
    assert table.dates() == months
    march_df = table.read([MARCH])
    assert (march_df.count(), set(march_df.columns)) == (0, set(SCHEMA.names))


def test_failed_rerun_preserves_existing_rows(spark, table):
    table.write(make_dated_df(spark, ("old", JANUARY)), [JANUARY])
    failing_df = table.read().withColumn(
        "text", raise_error("lost executor").cast("string")
    )
    with pytest.raises(SparkRuntimeException):
        table.write(failing_df, [JANUARY])
    assert collect_multiset(table.read(), "text") == Counter([("old",)])


def test_upserts_replace_rows_across_compactions(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    assert not keyed_table.exists()
    expected = {}
    for changes in [{"a": 5, None: 1}, {"b": 2}, {"a": 3}, {}, {None: None}]:
        keyed_table.upsert(create_literal_df(spark, changes.items(), KEY_VALUE_SCHEMA))
        expected |= changes
        assert collect_multiset(keyed_table.read()) == Counter(expected.items())
        null_key_df = keyed_table.read(
            only=create_literal_df(spark, [(None,), ("z",)], "key string")
        )
        assert null_key_df.collect() == [(None, expected[None])]
    assert {path.split("/")[-2] for path in keyed_table.read().inputFiles()} == {
        "version=4",
        "version=5",
    }


def test_uncommitted_upsert_is_ignored(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"])
    keyed_table.upsert(create_literal_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    uncommitted_writer = create_literal_df(spark, [("a", 2)], KEY_VALUE_SCHEMA).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(str(tmp_path / "changes" / "version=2"))
    assert keyed_table.read().collect() == [("a", 1)]
    keyed_table.upsert(create_literal_df(spark, [("b", 3)], KEY_VALUE_SCHEMA))
    assert collect_multiset(keyed_table.read()) == Counter([("a", 1), ("b", 3)])


def test_append_skips_existing_keys(spark, tmp_path):
    append_table = AppendTable(
        spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["key"]
    )
    assert append_table.read().count() == 0
    append_table.append_new(
        create_literal_df(spark, [("a", 1), (None, 2)], KEY_VALUE_SCHEMA)
    )
    append_table.append_new(
        create_literal_df(spark, [("a", 9), (None, 9), ("b", 3)], KEY_VALUE_SCHEMA)
    )
    assert collect_multiset(append_table.read()) == Counter(
        [("a", 1), (None, 2), ("b", 3)]
    )


def test_csv_sources_are_read_as_strings_with_declared_column_names(spark, tmp_path):
    # Synthetic customer record.
    path = tmp_path / "people.csv"
    path.write_text('Customer_ID,Name,Age\nC1," Ann ""Bo"", Cy",23\n')
    sources = SourceCatalog(spark, str(tmp_path), {"customer_attributes": str(path)})
    assert sources.table("customer_attributes").first().asDict() == {
        "customer_id": "C1",
        "customer_name": ' Ann "Bo", Cy',
        "age": "23",
    }
    assert scan_csv(spark, str(path), infer_types=True).first().Age == 23
    with pytest.raises(FileNotFoundError, match="loan_ledger"):
        sources.table("loan_ledger")


def test_csv_scan_rejects_mismatched_column_order(spark, tmp_path):
    (tmp_path / "one.csv").write_text("age,credit_score\n45,650\n")
    (tmp_path / "other.csv").write_text("credit_score,age\n650,45\n")
    with pytest.raises(Exception, match="header does not conform"):
        scan_csv(spark, str(tmp_path)).select("age").collect()

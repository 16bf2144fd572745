"""Builders for small source DataFrames with defaults, so tests specify only the relevant values."""

from collections import Counter
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from creditmart.schemas import ATTRIBUTES, SOURCE_SCHEMAS, MEASURES, TEXT, amend_schema
from creditmart.session import create_literal_df
from creditmart.sources.raw import CORE_SOURCES

day = date.fromisoformat

VALID_LOAN = {
    "loan_id": "L1",
    "customer_id": "C1",
    "loan_start_date": "2023-01-01",
    "tenure": 10,
    "installment_num": 6,
    "loan_amt": 10000.0,
    "due_amt": 1000.0,
    "paid_amt": 1000.0,
    "overdue_amt": 0.0,
    "balance": 4000.0,
    "snapshot_date": "2023-07-01",
}
DEFAULT_CUSTOMER_KEY = {"customer_id": "C1", "snapshot_date": "2023-07-01"}


def make_ledger(spark, *rows):
    return _build_df(spark, SOURCE_SCHEMAS["loan_ledger"], VALID_LOAN, rows)


def make_clickstream(spark, *rows):
    defaults = DEFAULT_CUSTOMER_KEY | dict.fromkeys(MEASURES, 1.0)
    return _build_df(spark, SOURCE_SCHEMAS["clickstream"], defaults, rows)


def attributes(spark, *rows):
    return _build_df(
        spark, amend_schema(ATTRIBUTES, snapshot_date=TEXT), DEFAULT_CUSTOMER_KEY, rows
    )


def financials(spark, *rows):
    return _build_df(
        spark, SOURCE_SCHEMAS["customer_financials"], DEFAULT_CUSTOMER_KEY, rows
    )


def daily_activity(spark, *rows):
    return _build_df(
        spark, SOURCE_SCHEMAS["daily_activity"], DEFAULT_CUSTOMER_KEY, rows
    )


def write_sources(spark, target_dir, **tables):
    """Write `tables` as Parquet sources in `target_dir`. Omitted core sources are written empty."""
    builders = (make_ledger, make_clickstream, attributes, financials)
    empty_tables = {name: build(spark) for name, build in zip(CORE_SOURCES, builders)}
    Path(target_dir).mkdir(exist_ok=True)
    for name, df in (empty_tables | tables).items():
        pq.write_table(df.toArrow(), f"{target_dir}/{name}.parquet")
    return str(target_dir)


def _build_df(spark, schema, defaults, rows):
    assert all(set(row) <= set(schema.names) for row in rows)
    values = [[(defaults | row).get(name) for name in schema.names] for row in rows]
    return create_literal_df(spark, values, schema)


def column(df, col):
    """Collect the values of one column or expression, in row order."""
    return [row[0] for row in df.select(col).collect()]


def collect_multiset(df, *cols):
    """Collect the rows of `df` as a multiset of tuples, selecting only `cols` if given."""
    return Counter(map(tuple, df.select(*(cols or df.columns)).collect()))


def get_file_mtimes(directory):
    """Return the modification time of every file under `directory`, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def override_settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

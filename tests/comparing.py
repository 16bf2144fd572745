"""Helpers for comparing Spark results with DuckDB queries over the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run `statement` in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order, with a float tolerance of 1e-9."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    assert actual.column_names == expected.column_names
    assert list(map(_get_field_signature, actual.schema)) == list(
        map(_get_field_signature, expected.schema)
    )
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual.cast(expected.schema))
    expected = _sort_rows(expected)
    for name in expected.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            assert actual_col.equals(
                expected_col
            ), f"{name}: {next(p for p in pairs if p[0] != p[1])}"


def _get_field_signature(field: pa.Field) -> tuple[str, str]:
    return field.name, (
        "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort `table` by non-float columns first so rounding errors do not affect row order."""
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_cols
    }
    sort_keys |= {
        name: table[name].cast(pa.float32(), safe=False) for name in float_cols
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )

"""Dirty and empty variants of the source tables. All data corruption is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from creditmart.sources.raw import CORE_SOURCES, DAILY_FEEDS

ROW_TABLES = (*CORE_SOURCES, *DAILY_FEEDS, "ledger_late_rows")
BAD_DATES = (
    "2/30/2023",
    "31/12/2023",
    "2023-7-1",
    " 2023-07-01",
    "2023-07-01T00:00",
    "n/a",
)
HOT_CUSTOMER_ID = "fleet"


def write_dirty_sources(source_dir: str, target_dir: Path) -> None:
    """Copy the sources, adding duplicates, conflicts, missing values, bad dates and customer skew."""
    rng = random.Random(7)
    for name in ROW_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        dirty_rows = [dict.fromkeys(table.column_names)]
        for row in rng.sample(rows, len(rows) // 2):
            dirty_rows.append(
                row | _pick_corruption(table.schema, rng.choice(rows), rng)
            )
        for row in rng.sample(rows, len(rows) // 3):
            row["customer_id"] = HOT_CUSTOMER_ID
        if name == "ledger_late_rows":
            dirty_rows = [row for row in dirty_rows if row["received_at"]]
        pq.write_table(
            pa.Table.from_pylist(rows + dirty_rows, table.schema),
            target_dir / f"{name}.parquet",
        )
    export_lines = pq.read_table(f"{source_dir}/export_lines.parquet")
    pq.write_table(export_lines, target_dir / "export_lines.parquet")


def write_empty_sources(source_dir: str, target_dir: Path) -> None:
    """Write an empty copy of each source table, preserving its schema."""
    for name in (*ROW_TABLES, "export_lines"):
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")


def _pick_corruption(schema: pa.Schema, other_row: dict, rng: random.Random) -> dict:
    field = rng.choice(list(schema))
    empty_value = {pa.string(): "", pa.float64(): float("nan")}.get(field.type)
    return rng.choice(
        [
            {},
            {field.name: None},
            {field.name: empty_value},
            {field.name: other_row[field.name]},
            {"customer_id": None},
            {"snapshot_date": rng.choice(BAD_DATES)},
        ]
    )

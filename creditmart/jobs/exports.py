"""Load CSV exports from the affiliated branch and quarantine malformed lines for repair."""

from functools import partial

from pyspark.sql import DataFrame

from creditmart import schemas
from creditmart.datamart import Datamart
from creditmart.session import run_concurrently
from creditmart.sources.appended import AppendTable
from creditmart.sources.exports import LINE_KEY, ParsedLines, parse_lines

# Schema of each exported source. Customer records stay as strings until they are cleaned in silver.
EXPORT_SCHEMAS = {
    "ledger": schemas.LEDGER,
    "clickstream": schemas.CLICKSTREAM,
    "attributes": schemas.amend_schema(schemas.ATTRIBUTES, snapshot_date=schemas.TEXT),
    "financials": schemas.amend_schema(schemas.FINANCIALS, snapshot_date=schemas.TEXT),
}


def load_export(mart: Datamart, lines: DataFrame, source_name: str) -> ParsedLines:
    """Append a source's well-formed lines to bronze, quarantine the rest, and return both tables.

    Lines are keyed by file name and line number, so loading a file is idempotent.
    """
    parsed = parse_lines(lines, source_name, EXPORT_SCHEMAS[source_name])

    def append_to_layer(df: DataFrame, layer: str) -> DataFrame:
        path = mart.path(f"{layer}/exported_{source_name}")
        table = AppendTable(mart.spark, path, df.schema, LINE_KEY)
        table.append_new(df)
        return table.read()

    stored_dfs = run_concurrently(
        mart.spark,
        partial(append_to_layer, parsed.rows, "bronze"),
        partial(append_to_layer, parsed.malformed.hint("rebalance"), "quarantine"),
    )
    return ParsedLines(*stored_dfs)

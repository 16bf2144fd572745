"""Readers for raw source tables stored as Parquet or as CSV files with a header."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from creditmart.sources.listing import path_exists

CORE_SOURCES = (
    "loan_ledger",
    "clickstream",
    "customer_attributes",
    "customer_financials",
)
DAILY_FEEDS = ("daily_activity", "daily_attributes", "daily_financials")

# Headers that some exports use in place of the declared column name.
HEADER_ALIASES = {"name": "customer_name"}


def scan_csv(spark: SparkSession, path: str, infer_types: bool = False) -> DataFrame:
    """Read CSV files with a header and one record per line, which keeps large files splittable.

    All columns are strings unless `infer_types` is set, which costs an extra pass over the files.
    A header mismatch in the selected columns fails the job with an error that names the file.
    """
    reader = spark.read.options(header=True, escape='"', enforceSchema=False)
    return reader.csv(path, inferSchema=infer_types)


@dataclass(frozen=True)
class SourceCatalog:
    """Resolves table `name` to `<folder>/<name>.parquet` or `<folder>/<name>.csv`.

    Either may be a single file or a directory. `paths` overrides the location of individual tables.
    """

    spark: SparkSession
    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """Read a raw table, lowercasing its column names and applying `HEADER_ALIASES`."""
        path = self.paths.get(name) or self._find(name)
        if path.rstrip("/").lower().endswith((".csv", ".csv.gz")):
            df = scan_csv(self.spark, path)
        else:
            df = self.spark.read.parquet(path)
        headers = [header.lower() for header in df.columns]
        return df.toDF(*(HEADER_ALIASES.get(header, header) for header in headers))

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Read several tables into a dict keyed by name."""
        return {name: self.table(name) for name in names}

    def _find(self, name: str) -> str:
        for suffix in ("parquet", "csv"):
            path = f"{self.folder}/{name}.{suffix}"
            if path_exists(self.spark, path):
                return path
        raise FileNotFoundError(
            f"neither {name}.parquet nor {name}.csv is in {self.folder}"
        )

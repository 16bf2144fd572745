"""Date-partitioned tables where a rerun overwrites only its target partitions."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from creditmart.operators.columns import select_features
from creditmart.operators.filters import filter_snapshot
from creditmart.session import (
    WIDE_TABLE_SETTINGS,
    use_default_settings,
    create_literal_df,
)
from creditmart.sources.listing import (
    find_first_entry,
    list_entry_suffixes,
    list_partition_values,
    path_exists,
    touch,
)

FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    # These options round-trip strings with surrounding whitespace, quotes and line breaks.
    # Multiline CSV files are not splittable, hence the limit on records per file.
    "csv": {
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": True,
        "maxRecordsPerFile": 1_000_000,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
    },
}

# Opening a file costs as much as writing many rows, so spread even small partitions across cores.
WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    **WIDE_TABLE_SETTINGS,
}

# Each task keeps up to this many partition writers open, then falls back to sorting remaining rows.
UNSORTED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    **WRITE_SETTINGS,
}

# Spark readers ignore files whose names start with an underscore.
NOTE_PREFIX = "_note_"


@dataclass(frozen=True)
class SnapshotTable:
    """A Parquet or CSV table partitioned by `date_column`. CSV tables require a `schema`."""

    spark: SparkSession
    path: str
    date_column: str = "snapshot_date"
    file_format: str = "parquet"
    schema: StructType | None = None

    def dates(self) -> list[date]:
        """Return the sorted partition dates, including those of empty partitions."""
        values = list_partition_values(self.spark, self.path, self.date_column)
        return sorted(map(date.fromisoformat, values))

    def folder(self, day: date) -> str:
        """Return the partition path for `day`."""
        return f"{self.path}/{self.date_column}={day.isoformat()}"

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or list and read only the partitions for `dates`."""
        return self._load(dates, self.schema)

    def write(
        self,
        rows: DataFrame,
        dates: Collection[date],
        *,
        regroup: bool = True,
        in_date_order: bool = False,
    ) -> DataFrame:
        """Overwrite exactly the partitions for `dates` with their `rows`, and read them back.

        A date with no rows gets an empty partition with the full schema. Pass `regroup=False` to
        skip the shuffle and sort: each task then writes one file per date it contains. Rows that
        are `in_date_order` within each task need neither step, and only one open file at a time.
        """
        if not dates:
            raise ValueError(f"no dates to write to {self.path}")
        old_files = {
            day: find_first_entry(self.spark, self.folder(day))
            for day in self.dates()
            if day in dates
        }
        output_df = filter_snapshot(rows, dates, self.date_column)
        if regroup and not in_date_order:
            # Rebalance by date for well-sized files; large partitions are split across tasks.
            output_df = output_df.hint("rebalance", self.date_column)
        settings = (
            WRITE_SETTINGS if regroup or in_date_order else UNSORTED_WRITE_SETTINGS
        )
        self._overwrite_partitions(output_df, settings)

        # Dynamic overwrite skips dates with no rows, leaving their partitions missing or stale.
        missing_dates = set(dates).difference(self.dates())
        stale_dates = {
            day for day, name in old_files.items() if self._still_holds(day, name)
        }
        for day in missing_dates | stale_dates:
            self._writer(self._no_rows(rows.schema)).save(self.folder(day))
        return self._load(dates, rows.schema)

    def mark(self, day: date, note: str) -> None:
        """Record `note` as a marker file in a partition. Overwriting the partition removes it."""
        touch(self.spark, f"{self.folder(day)}/{NOTE_PREFIX}{note}")

    def notes(self, day: date) -> list[str]:
        """Return the notes recorded for a partition since it was last written."""
        return list_entry_suffixes(self.spark, self.folder(day), NOTE_PREFIX)

    def _overwrite_partitions(
        self, rows: DataFrame, settings: Mapping[str, str]
    ) -> None:
        writer = self._writer(rows).option("partitionOverwriteMode", "dynamic")
        with use_default_settings(self.spark, settings):
            writer.partitionBy(self.date_column).save(self.path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = rows.write.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )
        return writer.mode("overwrite")

    def _still_holds(self, day: date, old_file: str | None) -> bool:
        if old_file is None:
            return find_first_entry(self.spark, self.folder(day)) is None
        return path_exists(self.spark, f"{self.folder(day)}/{old_file}")

    def _no_rows(self, schema: StructType) -> DataFrame:
        return create_literal_df(self.spark, [], schema).drop(self.date_column)

    def _load(
        self, dates: Collection[date] | None, schema: StructType | None
    ) -> DataFrame:
        paths = (
            self.path
            if dates is None
            else [self.folder(day) for day in sorted(set(dates))]
        )
        reader = self.spark.read.options(
            basePath=self.path, **FORMAT_OPTIONS[self.file_format]
        )
        df = reader.load(paths, self.file_format, schema)
        return select_features(df, schema.names) if schema else df

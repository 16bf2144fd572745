"""Versioned Parquet directories that are visible only once committed, and tables built on them."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditmart.operators.columns import select_features, union_all
from creditmart.operators.versions import latest_per_key
from creditmart.session import create_literal_df
from creditmart.sources.listing import list_partition_values, path_exists


@dataclass(frozen=True)
class VersionedDirectory:
    """Versions stored at `<path>/version=<n>`. Those without a `_SUCCESS` marker are ignored."""

    spark: SparkSession
    path: str

    def folder(self, version: int) -> str:
        """Return the directory path for `version`."""
        return f"{self.path}/version={version}"

    def next_version(self) -> int:
        """Return the next unused version number, accounting for uncommitted writes."""
        return max(self._started(), default=0) + 1

    def complete(self, after: int = -1) -> list[int]:
        """Return the committed versions greater than `after`, in ascending order."""
        return [
            version
            for version in self._started()
            if version > after and self._done(version)
        ]

    def newest(self) -> int | None:
        """Return the latest committed version, if any."""
        return next(filter(self._done, reversed(self._started())), None)

    def write(
        self, rows: DataFrame, version: int, *partition_by: str, **options
    ) -> None:
        """Write `rows` as `version`, overwriting any previous attempt."""
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.options(**options).parquet(
            self.folder(version), "overwrite", list(partition_by)
        )

    def read(
        self, versions: Sequence[int], schema: StructType | None = None
    ) -> DataFrame:
        """Read `versions`, including the `version` partition column."""
        paths = [self.folder(version) for version in versions]
        return self.spark.read.load(paths, "parquet", schema, basePath=self.path)

    def _started(self) -> list[int]:
        return sorted(map(int, list_partition_values(self.spark, self.path, "version")))

    def _done(self, version: int) -> bool:
        return path_exists(self.spark, f"{self.folder(version)}/_SUCCESS")


class VersionedSnapshotTable:
    """A single-writer table partitioned by `snapshot_date`, safe to overwrite from its own data.

    Each write creates a version containing only the changed partitions. A partition is read from
    the latest committed version that has it, so a write that fails, even mid-commit, has no effect.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._versions = VersionedDirectory(spark, path)

    def dates(self) -> list[date]:
        """Return the sorted partition dates."""
        return sorted(self._folders())

    def folder(self, day: date) -> str:
        """Return the path to the current version of an existing partition."""
        return self._folders()[day]

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the existing partitions for `dates`."""
        paths = [
            path
            for day, path in self._folders().items()
            if dates is None or day in dates
        ]
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        df = self.spark.read.load(
            paths, "parquet", self.schema, basePath=self._versions.path
        )
        return select_features(df, self.schema.names)

    def replace_dates(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`. `snapshot_date` must not be null."""
        rebalanced_df = rows.hint("rebalance", "snapshot_date")
        self._versions.write(
            rebalanced_df, self._versions.next_version(), "snapshot_date"
        )

    def _folders(self) -> dict[date, str]:
        return {
            date.fromisoformat(day): f"{version_dir}/snapshot_date={day}"
            for version_dir in map(self._versions.folder, self._versions.complete())
            for day in list_partition_values(self.spark, version_dir, "snapshot_date")
        }


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    An upsert writes only its own rows to a new version, so its cost is independent of table size
    and a partial write has no effect. Reads return the latest row per key. Every `compact_after`
    upserts are merged into one version (minor compaction), and every `compact_after` merges the
    whole table is rewritten (major compaction). Superseded versions are no longer read.
    """

    TIERS = ("compacted", "merged", "changes")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ):
        self.path = path
        self.keys = keys
        self.compact_after = compact_after
        self._tiers = [
            VersionedDirectory(spark, f"{path}/{tier}") for tier in self.TIERS
        ]

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return any(self._live())

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys present in `only`."""
        active_versions = self._live()
        if not any(active_versions):
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self._newest_rows(active_versions, only)

    def upsert(self, rows: DataFrame) -> None:
        """Upsert `rows`, which must have unique keys, and run compaction when due."""
        (base_versions, merged_versions, change_versions), (
            compacted,
            merged,
            changes,
        ) = (self._live(), self._tiers)
        version = max(
            changes.next_version(), max(base_versions + merged_versions, default=0) + 1
        )
        changes.write(rows, version)
        change_versions.append(version)
        if len(change_versions) < self.compact_after:
            return
        if len(merged_versions) + 1 < self.compact_after:
            merged.write(self._newest_rows([[], [], change_versions]), version)
        else:
            compacted.write(
                self._newest_rows([base_versions, merged_versions, change_versions]),
                version,
            )

    def _live(self) -> list[list[int]]:
        """Return each tier's active versions: those not yet superseded by compaction."""
        compacted, merged, changes = self._tiers
        base_version = compacted.newest() or 0
        merged_versions = merged.complete(after=base_version)
        return [
            [base_version] if base_version else [],
            merged_versions,
            changes.complete(after=max([base_version, *merged_versions])),
        ]

    def _newest_rows(
        self, tier_versions: Sequence[list[int]], only: DataFrame | None = None
    ) -> DataFrame:
        df = union_all(
            tier.read(versions)
            for tier, versions in zip(self._tiers, tier_versions)
            if versions
        )
        if only is not None:
            df = df.join(
                only, [df[key].eqNullSafe(only[key]) for key in self.keys], "semi"
            )
        if sum(map(len, tier_versions)) > 1:
            df = latest_per_key(df, self.keys, order=["version"])
        return df.drop("version")

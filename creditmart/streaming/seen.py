"""Storage for a stream's processed rows, bucketed for efficient lookup by customer."""

import itertools
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, unix_date, xxhash64
from pyspark.sql.types import StructType

from creditmart.operators.columns import select_features
from creditmart.schemas import LONG, amend_schema
from creditmart.session import create_literal_df
from creditmart.sources.listing import list_partition_values
from creditmart.sources.versioned import VersionedDirectory

# Buckets per date. Stored bucket IDs depend on this, so it must not change for an existing stream.
NUM_BUCKETS = 1024

# Files are sorted by bucket, so Parquet's page index can skip pages outside the requested buckets.
PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}

# Parquet pushdown would prune an IN list only by its min and max, so use range predicates instead.
MAX_RANGES = 128


class StoredBatch(NamedTuple):
    """A batch's stored `rows` and their `buckets`, grouped by date."""

    rows: DataFrame
    buckets: Mapping[date, Collection[int]]


@dataclass(frozen=True)
class BucketedRowStore:
    """Stores micro-batches partitioned by `snapshot_date` and hash-bucketed by `customer_id`.

    Uses tiered compaction: each batch is a level 0 segment, and every `fan_in` segments of a level
    are merged into one at the next level. Read and write amplification therefore grow only
    logarithmically with the number of batches.
    """

    spark: SparkSession
    path: str
    schema: StructType
    fan_in: int = 8

    def add(self, df: DataFrame, batch_id: int) -> StoredBatch:
        """Write a batch, overwriting any previous attempt. Batch IDs are consecutive from 0."""
        bucket = unix_date("snapshot_date").cast("long") * NUM_BUCKETS + pmod(
            xxhash64("customer_id"), lit(NUM_BUCKETS)
        )
        bucketed_df = select_features(df, self.schema.names).withColumn(
            "bucket", bucket
        )
        self._write(bucketed_df, 0, batch_id)

        level, count = 0, batch_id + 1
        while count % self.fan_in == 0:
            merged_df = self._load(
                (level, version) for version in range(count - self.fan_in, count)
            )
            level, count = level + 1, count // self.fan_in
            self._write(merged_df, level, count - 1)

        stored_df = self._load([(0, batch_id)])
        # Safe to collect: at most `NUM_BUCKETS` IDs per date.
        buckets = (
            stored_df.groupBy("snapshot_date").agg(collect_set("bucket")).collect()
        )
        return StoredBatch(stored_df.drop("bucket"), dict(buckets))

    def read(self, buckets: Mapping[date, Collection[int]], batches: int) -> DataFrame:
        """Read `buckets` from the first `batches` batches. Buckets in between may be included."""
        segments, level = [], 0
        while batches:
            segments += [
                (level, n) for n in range(batches - batches % self.fan_in, batches)
            ]
            level, batches = level + 1, batches // self.fan_in
        ranges = _compute_covering_ranges(sorted(itertools.chain(*buckets.values())))
        predicate = " OR ".join(
            f"bucket >= {first} AND bucket <= {last}" for first, last in ranges
        )
        return self._load(segments, buckets).filter(predicate or "false").drop("bucket")

    def _level(self, level: int) -> VersionedDirectory:
        return VersionedDirectory(self.spark, f"{self.path}/level={level}")

    def _write(self, df: DataFrame, level: int, version: int) -> None:
        sorted_df = df.hint("rebalance", "snapshot_date").sortWithinPartitions(
            "snapshot_date", "bucket"
        )
        self._level(level).write(sorted_df, version, "snapshot_date", **PAGE_OPTIONS)

    def _load(
        self, segments: Iterable[tuple[int, int]], dates: Collection[date] | None = None
    ) -> DataFrame:
        paths = [
            f"{segment_dir}/snapshot_date={day}"
            for segment_dir in (
                self._level(level).folder(version) for level, version in segments
            )
            for day in list_partition_values(self.spark, segment_dir, "snapshot_date")
            if dates is None or date.fromisoformat(day) in dates
        ]
        schema = amend_schema(self.schema, bucket=LONG)
        if not paths:
            return create_literal_df(self.spark, [], schema)
        df = self.spark.read.load(paths, "parquet", schema, basePath=self.path)
        return select_features(df, schema.names)


def _compute_covering_ranges(sorted_ids: Sequence[int]) -> list[tuple[int, int]]:
    """Cover `sorted_ids` with at most `MAX_RANGES` inclusive ranges, excluding the widest gaps."""
    gaps = [
        (low, high) for low, high in itertools.pairwise(sorted_ids) if high > low + 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds = sorted(itertools.chain(sorted_ids[:1], *widest_gaps, sorted_ids[-1:]))
    return list(zip(bounds[::2], bounds[1::2]))

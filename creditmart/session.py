"""Spark session setup, shared scratch storage and concurrent job submission."""

import os
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

LOCAL_SCRATCH_ENV_VAR = "CREDITMART_LOCAL_SCRATCH"

# The JVM does not JIT-compile larger methods, which would halve throughput on the widest tables.
WIDE_TABLE_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing a Python call site for every expression dominates plan building for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **WIDE_TABLE_SETTINGS,
}

_settings_lock = threading.Lock()
_settings_in_use = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("creditmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` the user has not set. Contexts may safely overlap."""
    with _settings_lock:
        applied_keys = [
            key
            for key in settings
            if _settings_in_use[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            _settings_in_use[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _settings_lock:
            for key in applied_keys:
                _settings_in_use[spark, key] -= 1
                if not _settings_in_use[spark, key]:
                    del _settings_in_use[spark, key]
                    spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder of `spark.checkpoint.dir`.

    Only a local session may do without that setting. It then uses the folder that the environment
    names in `LOCAL_SCRATCH_VARIABLE`, or else one inside its warehouse.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        shared_dir = os.environ.get(LOCAL_SCRATCH_ENV_VAR, f"{warehouse_dir}/scratch")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path accessible to all executors."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage to truncate lineage, preserving partitions and order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back.

    This truncates lineage and keeps nondeterministic values stable, even after executor loss.
    """
    path = new_scratch_dir(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of settings or statistics without starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize_small(small_df: DataFrame) -> DataFrame:
    """Materialize a DataFrame on the driver to avoid recomputation. It must be small."""
    return small_df.sparkSession.createDataFrame(small_df.toArrow(), small_df.schema)


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], T], at_once: int | None = None
) -> list[T]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(at_once or len(jobs) or 1) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)

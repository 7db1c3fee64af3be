"""Spark session configuration, and the shared scratch storage that jobs use to truncate lineage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfledger.sources.filesystem import FileSystem

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Settings the jobs depend on. They are applied to any session that leaves them unset.
SQL_SETTINGS = {
    # Split skewed join partitions even if a downstream aggregation on the join key then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Accept JSON objects with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8

# The scratch directory of each DataFrame returned by `materialize`. `release` only deletes these.
_SCRATCH_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("shelfledger").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_default_settings(builder.getOrCreate())


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = SQL_SETTINGS
) -> SparkSession:
    """Apply `settings` without overriding values already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. If it is unset, only local mode falls back to a temp directory."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfledger-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that exists for the lifetime of the application."""
    return FileSystem(spark).make_temporary_folder(
        get_shared_dir(spark), f"shelfledger-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Truncate lineage by writing `df` to shared storage and reading it back.

    The result survives executor loss. Unlike a checkpoint, it also gives the optimizer accurate size
    statistics and allows column pruning, which keeps the query plans of iterative jobs small.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark)
    df.write.parquet(f"{scratch_dir}/rows", compression=compression)
    materialized = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    _SCRATCH_DIRS[materialized] = scratch_dir
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames returned by `materialize`, ignoring any other DataFrames.

    Call this only after all reads of them have finished.
    """
    for df in dfs:
        if scratch_dir := _SCRATCH_DIRS.pop(df, None):
            FileSystem(df.sparkSession).remove_temporary_folder(scratch_dir)


def run_concurrently(
    spark: SparkSession, action: Callable, arguments: Iterable
) -> list:
    """Run independent Spark actions in a thread pool, inheriting the caller's job group."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]

"""Bucketed tables registered in the session catalog, so that Spark can use their layout.

Spark can then prune a hash key lookup to one bucket, and join or aggregate tables with the same bucket count without
a shuffle. However, each bucket is processed by a single task. Skewed hash keys, those with more rows than the average
bucket, are therefore stored in an unbucketed *overflow* table whose joins Spark can split across tasks.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    zeroifnull,
)

from shelfledger.operators.joins import listed, unlisted
from shelfledger.operators.unions import stacked
from shelfledger.session import materialize, release
from shelfledger.sources.filesystem import FileSystem
from shelfledger.sources.outputs import Run

# A single task sorts and groups a whole bucket, so buckets are limited by in-memory size as well as row count.
BUCKET_ROWS = 4_000_000
BUCKET_BYTES = 128 << 20
MIN_BUCKETS = 8

_BUCKETS_FILE = "_buckets"


@dataclass(frozen=True)
class BucketedOutput:
    """An output bucketed by the hash key (the first column of `key`), one file per bucket, sorted by the full key."""

    rows: DataFrame
    key: Sequence[str]
    buckets: int

    def write(self, path: str) -> None:
        spark = self.rows.sparkSession
        table_name = f"shelfledger_{uuid.uuid4().hex}"
        writer = self.rows.repartition(self.buckets, self.key[0]).write.bucketBy(
            self.buckets, self.key[0]
        )
        writer.sortBy(*self.key).saveAsTable(
            table_name, "parquet", path=FileSystem(spark).qualified(path)
        )
        # Spark only writes buckets through saveAsTable. The table is external, so dropping it keeps the data files.
        spark.sql(f"drop table {table_name}")


class BucketedTable(NamedTuple):
    """A table stored as two parts with disjoint hash keys. `name` is the catalog name of the `bucketed` part."""

    name: str
    hash_key: str
    bucketed: DataFrame
    overflow: DataFrame

    def fetch(self, value: object) -> DataFrame:
        """Return the rows for one hash key."""
        return self.bucketed.unionByName(self.overflow).filter(
            col(self.hash_key) == value
        )


def write_cobucketed_tables(
    run: Run, bucket_rows: int, **tables: tuple[DataFrame, Sequence[str]]
) -> None:
    """Write `(rows, key)` tables so that each hash key maps to the same bucket, or to overflow, in all of them."""
    spark = run.spark
    row_sizes = [
        rows.select(col(key[0]).alias("hash_key"), _estimate_row_bytes(rows))
        for rows, key in tables.values()
    ]
    key_sizes = (
        stacked(*row_sizes)
        .groupBy("hash_key")
        .agg(expr("count(*) as count"), expr("sum(bytes) as bytes"))
    )
    key_sizes = materialize(key_sizes)
    total_rows, total_bytes = (
        total or 0 for total in key_sizes.agg(F.sum("count"), F.sum("bytes")).first()
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = min(
        max_buckets,
        max(
            MIN_BUCKETS,
            math.ceil(total_rows / bucket_rows),
            math.ceil(total_bytes / BUCKET_BYTES),
        ),
    )
    # Each threshold is exceeded by fewer keys than there are buckets, so Spark can broadcast the skewed keys.
    skewed_keys = materialize(
        key_sizes.filter(
            (col("count") > total_rows / num_buckets) | (col("bytes") > BUCKET_BYTES)
        )
    )
    outputs = {}
    for name, (rows, key) in tables.items():
        overflow_keys = skewed_keys.withColumnRenamed("hash_key", key[0])
        outputs[name] = BucketedOutput(
            unlisted(rows.filter(isnotnull(key[0])), overflow_keys, key[0]),
            key,
            num_buckets,
        )
        outputs[f"{name}_overflow"] = listed(rows, overflow_keys, key[0]).unionByName(
            rows.filter(isnull(key[0]))
        )
    run.write(**outputs)
    release(key_sizes, skewed_keys)
    FileSystem(spark).write_text(run.draft(_BUCKETS_FILE), str(num_buckets))


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's in-memory size: 8 bytes per row and per column, plus its string and binary values."""
    variable_sizes = [
        octet_length(rows[i])
        for i, (_, dtype) in enumerate(rows.dtypes)
        if dtype in ("string", "binary")
    ]
    fixed_size = lit(8 * (len(rows.columns) + 1)).cast("long")
    return sum((zeroifnull(size) for size in variable_sizes), fixed_size).alias("bytes")


def register_bucketed_table(
    spark: SparkSession, folder: str, table: str, key: Sequence[str]
) -> BucketedTable:
    """Register a table from a published `write_cobucketed_tables` run in the catalog of this or a later application.

    The catalog name ends in a hash of the table's location, so it never replaces another table.
    """
    fs = FileSystem(spark)
    location = fs.qualified(f"{folder}/{table}")
    table_name = f"{table}_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
    overflow_df = spark.read.parquet(f"{location}_overflow")
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"""create table if not exists {table_name} ({overflow_df.schema.toDDL()}) using parquet
            clustered by ({key[0]}) sorted by ({", ".join(key)})
            into {int(fs.read_text(f"{folder}/{_BUCKETS_FILE}"))} buckets location '{escaped_location}'"""
    )
    return BucketedTable(table_name, key[0], spark.table(table_name), overflow_df)


def apply_per_key(
    transform: Callable[..., DataFrame], *tables: BucketedTable
) -> DataFrame:
    """Apply a transformation to co-bucketed tables. It must only combine rows that have the same hash key."""
    return transform(*[table.bucketed for table in tables]).unionByName(
        transform(*[table.overflow for table in tables])
    )

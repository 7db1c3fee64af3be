"""Incremental tables, stored as numbered increments that are each published atomically and exactly once.

Increments are periodically compacted into an *archive*, and archives into larger ones at the same ratio. Archives
are partitioned by bucket, so a lookup over a long history reads few directories and only the relevant buckets.
The bucket count scales with the row count, so the cost of a key lookup is roughly independent of archive size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    desc,
    lit,
    pmod,
    posexplode,
    rank,
    struct,
    unix_date,
    xxhash64,
)

from shelfledger.sources.filesystem import FileSystem
from shelfledger.sources.outputs import (
    OutputPath,
    PartitionedOutput,
    Run,
    resolve_output_root,
)

COMPACT_EVERY = 32
BUCKET_ROWS = 100_000

_BUCKETS_FILE = "_buckets"

# Fallback for archives that do not record their hash bucket count.
_LEGACY_BUCKET_COUNT = 256


@dataclass(frozen=True)
class IncrementalTable:
    """An incremental table definition. Append-only without a key; otherwise a key's latest rows replace older ones.

    The lookup columns are `found_by`, defaulting to the key. Rows are bucketed by a hash of those columns, or by
    `day` if it is one of the `found_by` columns.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    found_by: tuple[str, ...] = ()

    @property
    def stored_schema(self) -> str:
        return f"{self.schema}, increment bigint" if self.key else self.schema

    @property
    def handle(self) -> Column:
        """The lookup key, wrapped in a struct so that joins on it are null-safe."""
        return struct(*(self.found_by or self.key))

    @property
    def by_day(self) -> bool:
        return "day" in self.found_by

    def bucket(self, num_buckets: int) -> Column:
        return (
            unix_date("day")
            if self.by_day
            else pmod(xxhash64(self.handle), lit(num_buckets))
        )


class IncrementStore:
    """Storage for one job's increments, under `<out>/<name>/<number>`."""

    def __init__(self, spark: SparkSession, out: OutputPath, name: str):
        self.spark = spark
        self.folder = f"{resolve_output_root(spark, out)}/{name}"
        self._files = FileSystem(spark)
        self._count = sum(name.isdigit() for name in self._files.children(self.folder))

    def published(self) -> int:
        """Return the number of published increments, which are numbered consecutively from 0."""
        while self._files.exists(f"{self.folder}/{_format_dir_name(self._count)}"):
            self._count += 1
        return self._count

    def begin(self, number: int | None = None) -> Increment:
        """Return the increment with the given number, defaulting to the next one."""
        return Increment(self, self.published() if number is None else number)

    def pattern(self, table: IncrementalTable) -> str:
        """Return a glob path that any Spark reader can use to load all published rows of an append-only table."""
        return f"{self.folder}/[0-9]*/{table.name}"

    def read(
        self, table: IncrementalTable, touching: DataFrame | None = None
    ) -> DataFrame:
        """Read a table's current published state, optionally filtered to the lookup keys in `touching`."""
        spans = list(self._spans(table, 0, self.published()))
        paths = [
            f"{self.folder}/{_format_dir_name(first)}/{table.name}"
            for first, end in spans
            if end - first == 1
        ]
        archives = [
            self._archive(table, first, end) for first, end in spans if end - first > 1
        ]
        rows = self._stored(
            table, paths + self._bucket_folders(table, archives, touching)
        )
        if touching is not None:
            lookup_keys = touching.select(table.handle.alias("_handle")).distinct()
            rows = (
                rows.withColumn("_handle", table.handle)
                .join(lookup_keys, "_handle", "left_semi")
                .drop("_handle")
            )
        return _get_latest_versions(table, rows).drop("increment")

    def compact(self, table: IncrementalTable) -> None:
        """Compact the latest increments into an archive when at a compaction boundary. The originals are retained."""
        end = self.published()
        first = end - _compaction_span(end)
        if (
            end - first > 1
            and not (archive := self._archive(table, first, end)).published
        ):
            paths = [
                (
                    f"{self.folder}/{_format_dir_name(span_start)}/{table.name}"
                    if span_end - span_start == 1
                    else self._archive(table, span_start, span_end).path("rows")
                )
                for span_start, span_end in self._spans(table, first, end)
            ]
            versions = self._stored(table, paths)
            # Include superseded versions so that the count can be served from Parquet footers.
            num_buckets = max(1, math.ceil(versions.count() / BUCKET_ROWS))
            rows = _get_latest_versions(table, versions).withColumn(
                "archive_bucket", table.bucket(num_buckets)
            )
            archive.write(rows=PartitionedOutput(rows, "archive_bucket"))
            self._files.write_text(archive.draft(_BUCKETS_FILE), str(num_buckets))
            archive.publish()

    def _bucket_folders(
        self, table: IncrementalTable, archives: list[Run], touching: DataFrame | None
    ) -> list[str]:
        """List the archives' bucket directories, optionally pruned to those for the lookup keys in `touching`."""
        bucket_paths = {
            (archive_index, name.rpartition("=")[2]): f"{archive.path('rows')}/{name}"
            for archive_index, archive in enumerate(archives)
            for name in self._files.children(archive.path("rows"))
            if "=" in name
        }
        if touching is None or not bucket_paths:
            return list(bucket_paths.values())
        bucket_ids = array(
            *[
                table.bucket(self._hash_buckets(archive)).cast("string")
                for archive in archives
            ]
        )
        # The collect is bounded: per archive, at most one row per hash bucket or calendar day.
        required_buckets = set(
            map(tuple, touching.select(posexplode(bucket_ids)).distinct().collect())
        )
        return [
            path for bucket, path in bucket_paths.items() if bucket in required_buckets
        ]

    def _hash_buckets(self, archive: Run) -> int:
        count_path = archive.path(_BUCKETS_FILE)
        return (
            int(self._files.read_text(count_path))
            if self._files.exists(count_path)
            else _LEGACY_BUCKET_COUNT
        )

    def _spans(
        self, table: IncrementalTable, first: int, end: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the ranges of the fewest archives and single increments that cover `[first, end)`."""
        while end > first:
            span = _compaction_span(end)
            while span > 1 and not self._archive(table, end - span, end).published:
                span //= COMPACT_EVERY
            yield end - span, end
            end -= span

    def _archive(self, table: IncrementalTable, first: int, end: int) -> Run:
        return Run(
            self.spark, f"{self.folder}/archives", f"{table.name}-{first}-{end - 1}"
        )

    def _stored(self, table: IncrementalTable, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], table.stored_schema).filter("false")
        return self.spark.read.schema(table.stored_schema).parquet(
            *paths, recursiveFileLookup=True
        )


class Increment(Run):
    """A single increment. Until it is published, readers of the job's tables see only earlier increments."""

    def __init__(self, store: IncrementStore, number: int):
        super().__init__(store.spark, store.folder, _format_dir_name(number))
        self.number = number

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Tag `rows` with the increment number so that, once published, they replace earlier rows with the same key."""
        return rows.withColumn("increment", lit(self.number).cast("bigint"))


def _get_latest_versions(table: IncrementalTable, versions: DataFrame) -> DataFrame:
    if not table.key:
        return versions
    version_rank = rank().over(
        Window.partitionBy(*table.key).orderBy(desc("increment"))
    )
    return versions.withColumn("_age", version_rank).filter("_age = 1").drop("_age")


def _compaction_span(end: int) -> int:
    """Return the largest power of `COMPACT_EVERY` that divides `end`, or 1 if `end` is 0."""
    span = 1
    while end and end % (span * COMPACT_EVERY) == 0:
        span *= COMPACT_EVERY
    return span


def _format_dir_name(number: int) -> str:
    return f"{number:08d}"

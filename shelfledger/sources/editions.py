"""A versioned, copy-on-write keyed table whose updates rewrite only the affected buckets.

The table is stored as Parquet, partitioned into buckets by hash key. Each update is published as the next *edition*
(table version), which holds a change log and new files for the changed buckets only. Unlike a partition overwrite,
this is atomic across buckets, can leave a bucket empty, and never deletes files that a concurrent reader may need.

Buckets are split incrementally as the table grows, so updating a few keys costs the same at any table size. Every
edition records a digest per bucket, so two tables can be compared to find differing buckets without reading any rows.
"""

from __future__ import annotations

import json
import math
import os
import posixpath
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit
from pyspark.sql.types import StructType

from shelfledger.operators.changes import net_changes, put
from shelfledger.operators.joins import flag_matching_keys, listed
from shelfledger.session import materialize, release
from shelfledger.sources.buckets import (
    Digest,
    compute_bucket_digests,
    get_bucket_id,
    diff_digests,
    key_bucket,
    row_hash,
)
from shelfledger.sources.filesystem import FileSystem
from shelfledger.sources.increments import Increment, IncrementStore
from shelfledger.sources.outputs import Output, PartitionedOutput

BUCKET_ROWS = 500_000
MIN_BUCKETS = 16

# Buckets are added once the average bucket exceeds this multiple of its target row count.
SPLIT_LOAD_FACTOR = 2

_BUCKET_COLUMN = "key_bucket"
_LAYOUT_FILE = "_layout.json"


class KeyedTable:
    """A table in a folder, opened at its latest `edition`, or at an earlier one for time-travel reads.

    The primary key is a hash key followed by any range keys; it must be unique and non-null.
    """

    def __init__(
        self, spark: SparkSession, folder: str | os.PathLike, edition: int | None = None
    ):
        parent, name = posixpath.split(os.fspath(folder).rstrip("/"))
        self.spark = spark
        self._files = FileSystem(spark)
        self._editions = IncrementStore(spark, parent or ".", name)
        num_editions = self._editions.published()
        if edition is not None and not 0 <= edition < num_editions:
            raise ValueError(f"{folder} has no edition {edition}")
        self.edition = num_editions - 1 if edition is None else edition
        if self.exists:
            self._adopt(
                json.loads(
                    self._files.read_text(
                        self._editions.begin(self.edition).path(_LAYOUT_FILE)
                    )
                )
            )

    @property
    def exists(self) -> bool:
        return self.edition >= 0

    @property
    def buckets(self) -> int:
        return len(self._homes)

    @property
    def row_count(self) -> int:
        return sum(digest.rows for digest in self._digests)

    def create(
        self, rows: DataFrame, key: Sequence[str], bucket_rows: int = BUCKET_ROWS
    ) -> KeyedTable:
        """Write the first edition, deriving the number of buckets from the row count."""
        if self.exists:
            raise FileExistsError(self._editions.folder)
        rows = materialize(rows)
        self.key, self.schema, self._bucket_rows = list(key), rows.schema, bucket_rows
        self._homes, self._digests, self._surplus, self._labels = [], [], [], {}
        num_buckets = max(MIN_BUCKETS, math.ceil(rows.count() / bucket_rows))
        self._refuse_bad_keys(rows.withColumn("_allowed", lit(True)))
        edition = self._editions.begin(0)
        self._publish(
            edition, self._write(edition, rows, range(num_buckets), num_buckets)
        )
        release(rows)
        return self

    def read(self, touching: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those whose hash key is in `touching`, pruning other buckets before file listing."""
        if touching is None:
            return self._stored(range(self.buckets))
        return listed(
            self._stored(self._buckets_of(touching)), touching, self.key[0]
        ).select(self.schema.names)

    def fetch(self, hash_key: object) -> DataFrame:
        """Return the rows for one hash key, reading only its bucket."""
        key_df = self.spark.range(0, 1, numPartitions=1).select(
            lit(hash_key).alias(self.key[0])
        )
        return self._stored(self._buckets_of(key_df)).filter(
            col(self.key[0]) == hash_key
        )

    def update(
        self,
        touching: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        compare_columns: Sequence[str] | None = None,
        label: str | None = None,
        **outputs: Output,
    ) -> DataFrame:
        """Replace the rows for the hash keys in `touching` with the result of `transform`; return the change log.

        `transform` is any operator that maps a table to its next state, such as `put` or `apply_changes`. A row that
        is equal in `compare_columns` counts as unchanged and keeps its stored values. Additional `outputs` are
        published with the edition. If another writer has published an edition since this table was opened, the whole
        update fails.

        For a non-idempotent transform, such as adding quantities, pass a `label` as an idempotency key. If an edition
        already has that label, the update is skipped and that edition's change log is returned.
        """
        if label in self._labels:
            return self.changes(self._labels[label])
        edition, layout = self._draft(touching, transform, compare_columns, **outputs)
        if label is not None:
            layout["labels"] = {**self._labels, label: edition.number}
        self._publish(edition, layout)
        return self.changes(self.edition)

    def sync_from(self, source: KeyedTable, delete: bool = False) -> DataFrame:
        """Upsert new and changed rows from `source` as a single edition; return the change log.

        Keys that exist only in this table are kept unless `delete` is set. Buckets with equal digests are skipped on
        both sides, as are buckets that differ only by the target-only rows kept by the last sync, so repeated syncs
        are incremental. For the remaining buckets, only hash keys and row hashes are shuffled.
        """
        if (self.key, self.schema.simpleString()) != (
            source.key,
            source.schema.simpleString(),
        ):
            raise ValueError("only tables with the same key and columns can be synced")
        digest_diffs = diff_digests(self._digests, source._digests)
        ignored_diffs = {Digest()} if delete else {Digest(), *self._surplus}

        def read_row_hashes(table: KeyedTable) -> DataFrame:
            changed_buckets = [
                bucket
                for bucket in range(table.buckets)
                if digest_diffs[get_bucket_id(bucket, len(digest_diffs))]
                not in ignored_diffs
            ]
            return table._stored(changed_buckets).select(
                self.key[0], *row_hash(self.schema.names)
            )

        source_hashes = read_row_hashes(source)
        target_hashes = read_row_hashes(self)
        tagged_hashes = source_hashes.withColumn("_side", lit(1)).union(
            target_hashes.withColumn("_side", lit(-1))
        )
        net_counts = tagged_hashes.groupBy(source_hashes.columns).agg(
            F.sum("_side").alias("_side")
        )
        changed_keys = materialize(
            net_counts.filter("_side != 0" if delete else "_side > 0").select(
                self.key[0]
            )
        )
        source_df = source.read(changed_keys)
        edition, layout = self._draft(
            changed_keys,
            lambda target_df: (
                source_df if delete else put(target_df, source_df, self.key)
            ),
        )
        self._publish(
            edition,
            {**layout, "surplus": diff_digests(layout["digests"], source._digests)},
        )
        release(changed_keys)
        return self.changes(self.edition)

    def damaged_buckets(self) -> list[int]:
        """Scan the whole table and return the IDs of buckets whose rows no longer match their published digests."""
        actual_digests = compute_bucket_digests(self.read(), self._bucket(self.buckets))
        return [
            bucket
            for bucket, digest in enumerate(self._digests)
            if actual_digests.get(bucket, Digest()) != digest
        ]

    def changes(self, edition: int) -> DataFrame:
        """Return the change log of an edition after the first: each key's `action` and its `old` and `new` values."""
        return self._editions.begin(edition).read("changes")

    def undo(self, edition: int) -> DataFrame:
        """Publish an edition that reverts each key changed in `edition` to its old values; return its change log."""
        return self._revert(self.changes(edition))

    def changes_since(self, edition: int) -> DataFrame:
        """Return the net changes after `edition` as one change log, omitting keys with no net change.

        Only the change logs are read, so a lagging consumer can catch up without a table scan.
        """
        if not 0 <= edition <= self.edition:
            raise ValueError(f"{self._editions.folder} has no edition {edition}")
        if edition == self.edition:
            return net_changes(self._stored([]), self._stored([]), self.key)
        log_paths = [
            self._editions.begin(number).path("changes")
            for number in range(edition + 1, self.edition + 1)
        ]
        # Edition folders sort by edition number, and each key appears at most once per change log.
        log_entries = self.spark.read.parquet(*log_paths).selectExpr(
            "*", "_metadata.file_path as _log"
        )
        collapsed_df = log_entries.groupBy(*self.key).agg(
            expr("min_by(old, _log) as old"), expr("max_by(new, _log) as new")
        )
        before_df, after_df = (
            collapsed_df.filter(isnotnull(side)).select(*self.key, f"{side}.*")
            for side in ("old", "new")
        )
        return net_changes(before_df, after_df, self.key)

    def restore(self, edition: int) -> DataFrame:
        """Roll back to `edition` by publishing a new one that rewrites only what differs; return its change log."""
        change_log = materialize(self.changes_since(edition))
        rollback_changes = self._revert(change_log)
        release(change_log)
        return rollback_changes

    def _revert(self, change_log: DataFrame) -> DataFrame:
        restored_df = change_log.filter("old is not null").select(*self.key, "old.*")
        return self.update(
            change_log,
            lambda df: df.join(change_log, self.key, "left_anti").unionByName(
                restored_df
            ),
        )

    def _bucket(self, buckets: int) -> Column:
        return key_bucket(
            col(self.key[0]).cast(self.schema[self.key[0]].dataType), buckets
        )

    def _buckets_of(self, rows: DataFrame) -> list[int]:
        """Collect the distinct bucket IDs of `rows`. The result is bounded by the bucket count, not the row count."""
        return [
            bucket
            for bucket, in rows.select(self._bucket(self.buckets)).distinct().collect()
        ]

    def _stored(self, buckets: Iterable[int]) -> DataFrame:
        bucket_editions = {
            bucket: self._homes[bucket]
            for bucket in buckets
            if self._homes[bucket] is not None
        }
        edition_paths = {
            edition: self._editions.begin(edition).path("rows")
            for edition in set(bucket_editions.values())
        }
        paths = [
            f"{edition_paths[edition]}/{_BUCKET_COLUMN}={bucket}"
            for bucket, edition in bucket_editions.items()
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _refuse_bad_keys(self, rows: DataFrame) -> None:
        is_invalid = " or ".join(
            ["count > 1", "not _allowed", *(f"{name} is null" for name in self.key)]
        )
        if (
            invalid_key := rows.groupBy(*self.key, "_allowed")
            .count()
            .filter(is_invalid)
            .select(self.key)
            .first()
        ):
            raise ValueError(
                f"the key {invalid_key.asDict()} is null, repeated, or not among those to be touched"
            )

    def _draft(
        self,
        touching: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        compare_columns: Sequence[str] | None = None,
        **outputs: Output,
    ) -> tuple[Increment, dict]:
        """Stage the next edition, splitting buckets if the new row count requires it; return it and its layout."""
        edition = self._editions.begin(self.edition + 1)
        touching = materialize(touching.select(self.key[0]).distinct())
        before_df = materialize(self.read(touching))
        after_df = materialize(
            transform(before_df).select(
                [col(field.name).cast(field.dataType) for field in self.schema]
            )
        )
        self._refuse_bad_keys(
            flag_matching_keys(after_df, touching, self.key[0], "_allowed")
        )
        changes = edition.save(
            "changes", net_changes(before_df, after_df, self.key, compare_columns)
        )
        row_deltas = dict(
            changes.groupBy(self._bucket(self.buckets))
            .agg(expr("count(new) - count(old)"))
            .collect()
        )
        num_buckets = max(
            self.buckets,
            math.ceil(
                (self.row_count + sum(row_deltas.values()))
                / (SPLIT_LOAD_FACTOR * self._bucket_rows)
            ),
        )
        affected_buckets = {
            *row_deltas,
            *(
                get_bucket_id(new_bucket, self.buckets)
                for new_bucket in range(self.buckets, num_buckets)
            ),
        }
        unchanged_df = self._stored(affected_buckets).join(
            changes, self.key, "left_anti"
        )
        upserts_df = changes.filter("new is not null").select(*self.key, "new.*")
        layout = self._write(
            edition,
            unchanged_df.unionByName(upserts_df),
            affected_buckets,
            num_buckets,
            **outputs,
        )
        release(touching, before_df, after_df)
        return edition, layout

    def _write(
        self,
        edition: Increment,
        rows: DataFrame,
        buckets: Iterable[int],
        count: int,
        **outputs: Output,
    ) -> dict:
        """Write `rows` to replace `buckets` in a table with `count` buckets in total; return the new layout."""
        edition.write(
            rows=PartitionedOutput(
                rows.withColumn(_BUCKET_COLUMN, self._bucket(count)),
                _BUCKET_COLUMN,
                self.key,
            ),
            **outputs,
        )
        written_df = self.spark.read.schema(self.schema).parquet(
            edition.draft("rows"), recursiveFileLookup=True
        )
        new_digests = compute_bucket_digests(written_df, self._bucket(count))
        num_added = count - self.buckets
        bucket_editions = self._homes + [None] * num_added
        digests = self._digests + [Digest()] * num_added
        for bucket in {*buckets, *new_digests}:
            bucket_editions[bucket], digests[bucket] = (
                (edition.number, new_digests[bucket])
                if bucket in new_digests
                else (None, Digest())
            )
        table_spec = {
            "key": self.key,
            "schema": self.schema.jsonValue(),
            "bucket_rows": self._bucket_rows,
        }
        return {
            **table_spec,
            "homes": bucket_editions,
            "digests": digests,
            "surplus": self._surplus,
            "labels": self._labels,
        }

    def _publish(self, edition: Increment, layout: dict) -> None:
        self._files.write_text(edition.draft(_LAYOUT_FILE), json.dumps(layout))
        edition.publish()
        self.edition = edition.number
        self._adopt(layout)

    def _adopt(self, layout: dict) -> None:
        self.key, self.schema = layout["key"], StructType.fromJson(layout["schema"])
        self._bucket_rows, self._labels = layout["bucket_rows"], layout["labels"]
        # For each bucket, the edition that holds its data files, or None if the bucket is empty.
        self._homes = layout["homes"]
        self._digests = [Digest(*digest) for digest in layout["digests"]]
        # Per-bucket digests of the rows that were in this table but not in the source after the last sync.
        self._surplus = [Digest(*digest) for digest in layout["surplus"]]

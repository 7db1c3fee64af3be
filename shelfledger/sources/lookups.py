"""A static lookup table, bucketed once so that each small batch reads only the buckets it needs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfledger.operators.joins import listed
from shelfledger.session import create_scratch_dir
from shelfledger.sources.buckets import key_bucket
from shelfledger.sources.filesystem import FileSystem
from shelfledger.sources.outputs import PartitionedOutput

BUCKET_ROWS = 100_000

_BUCKET_COLUMN = "key_bucket"


class LookupTable:
    """A copy of a table on shared storage, bucketed by `key`. Null and duplicate keys are allowed.

    The bucket count scales with the table's size, and a batch reads at most one bucket per key.
    A table that fits in one bucket is not copied.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._rows = rows
        self._key = key
        self._files = FileSystem(rows.sparkSession)
        self._buckets = math.ceil(rows.count() / BUCKET_ROWS)
        if self._buckets > 1:
            self._folder = create_scratch_dir(rows.sparkSession)
            PartitionedOutput(
                rows.withColumn(_BUCKET_COLUMN, self._bucket()), _BUCKET_COLUMN, [key]
            ).write(f"{self._folder}/rows")
            self._filled = set(self._files.children(f"{self._folder}/rows"))

    def covering(self, batch: DataFrame, column: str) -> DataFrame:
        """Return a subset with every row whose key is in the batch's `column`, to join in place of the full table."""
        if self._buckets <= 1:
            return self._rows
        keys = batch.select(
            col(column).cast(self._rows.schema[self._key].dataType).alias(self._key)
        )
        required_partitions = {
            f"{_BUCKET_COLUMN}={bucket}"
            for bucket, in keys.select(self._bucket()).distinct().collect()
        }
        paths = [
            f"{self._folder}/rows/{name}"
            for name in sorted(required_partitions & self._filled)
        ]
        if not paths:
            return self._rows.limit(0)
        pruned_df = self._rows.sparkSession.read.schema(self._rows.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return listed(pruned_df, keys, self._key).select(self._rows.columns)

    def release(self) -> None:
        """Delete the bucketed copy. Call this only after all reads have finished."""
        if self._buckets > 1:
            self._files.remove_temporary_folder(self._folder)

    def _bucket(self) -> Column:
        return key_bucket(col(self._key), self._buckets)

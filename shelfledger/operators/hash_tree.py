"""Merkle-style hash trees for diffing two copies of a keyed table without joining their rows.

Keys are bucketed by hash. A *range* at level `bits` contains the keys whose hashes share that many leading bits,
so ranges are balanced for any key distribution and have the same boundaries in both copies. A tree stores a
128-bit digest of the rows in each range. Two trees are compared top-down, descending only into ranges that differ.

Building a tree shuffles only a few numbers per row. The full rows, however wide, are only scanned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from shelfledger.session import materialize, release

LEAF_ROWS = 8
LEVEL_BITS = 8


@dataclass(frozen=True)
class HashTree:
    """Configuration that two trees must share to be comparable. Each `table` value has its own root.

    Only the row with the highest `version` per `key` is included. Rows are equal if their key and `values` match.
    """

    table: str
    key: Sequence[str]
    values: Sequence[str]
    version: str
    leaf_bits: int

    @staticmethod
    def bits_for(row_count: int, leaf_rows: int = LEAF_ROWS) -> int:
        """Return the depth at which a table of `row_count` rows averages at most `leaf_rows` rows per leaf."""
        return (row_count // leaf_rows).bit_length()

    @property
    def levels(self) -> list[int]:
        return [*range(0, self.leaf_bits, LEVEL_BITS), self.leaf_bits]

    def build(self, df: DataFrame) -> DataFrame:
        """Return one row per table, level (`bits`) and non-empty `range`, with its row count (`rows`) and digest."""
        # xxhash64 skips nulls, so include a null indicator for each value column.
        hash_inputs = [*self.key, *self.values, *map(isnull, self.values)]
        row_hashes = {
            "high": xxhash64(lit(1), *hash_inputs),
            "low": xxhash64(lit(2), *hash_inputs),
        }
        latest = df.groupBy(
            self.table, xxhash64(*self.key).alias("place"), xxhash64(lit(0), *self.key)
        ).agg(
            *[
                max_by(row_hash, self.version).alias(name)
                for name, row_hash in row_hashes.items()
            ]
        )
        digest_aggs = [bit_xor(name).alias(name) for name in row_hashes]
        leaves = latest.groupBy(self.table, self._leaf(col("place")).alias("leaf"))
        levels = explode(lit(self.levels)).alias("bits")
        leaves_by_level = leaves.agg(count("*").alias("rows"), *digest_aggs).select(
            "*", levels
        )
        ranges = leaves_by_level.groupBy(
            self.table,
            "bits",
            expr(f"shiftright(leaf, {self.leaf_bits} - bits) as range"),
        )
        return materialize(
            ranges.agg(F.sum("rows").alias("rows"), *digest_aggs).sortWithinPartitions(
                "bits", "range"
            )
        )

    def differing_leaves(self, source: DataFrame, destination: DataFrame) -> DataFrame:
        """Return the table and `range` of each source leaf that is missing or different in the destination tree."""
        mismatches = parent_bits = None
        for bits in self.levels:
            source_nodes, dest_nodes = (
                tree.filter(col("bits") == bits) for tree in (source, destination)
            )
            if mismatches is not None:
                parent_range = shiftright("range", bits - parent_bits)
                source_nodes, dest_nodes = (
                    self._within(nodes, parent_range, mismatches)
                    for nodes in (source_nodes, dest_nodes)
                )
            level_mismatches = materialize(
                source_nodes.join(dest_nodes, source_nodes.columns, "left_anti").select(
                    self.table, "range"
                )
            )
            if mismatches is not None:
                release(mismatches)
            mismatches, parent_bits = level_mismatches, bits
        return mismatches

    def rows_in(self, df: DataFrame, leaves: DataFrame) -> DataFrame:
        """Return all versions of the rows whose keys hash to the given leaves."""
        return self._within(df, self._leaf(xxhash64(*self.key)), leaves)

    def _leaf(self, key_hash: Column) -> Column:
        return shiftright(shiftrightunsigned(key_hash, 1), 63 - self.leaf_bits)

    def _within(self, df: DataFrame, range_id: Column, ranges: DataFrame) -> DataFrame:
        target_ranges = ranges.withColumnRenamed("range", "_home")
        return (
            df.withColumn("_home", range_id)
            .join(target_ranges, [self.table, "_home"], "left_semi")
            .select(df.columns)
        )

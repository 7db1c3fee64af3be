"""Hash buckets that can be split incrementally, and digests for checking whether two buckets hold the same rows.

Keys are assigned by linear hashing (Litwin 1980): each new bucket takes half the keys of exactly one existing bucket.
Of any two layouts, the one with more buckets is therefore a refinement of the other. Digests can be merged along the
same splits, so tables with different bucket counts can be compared without reading any rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_xor,
    count,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Row serialization must be lossless and independent of the session configuration.
_ROW_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": _TIMESTAMP_FORMAT,
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
}


def get_bucket_id(hash_value: int, buckets: int) -> int:
    """Return the bucket ID for a hash value, or the parent bucket for a bucket ID from a finer layout."""
    modulus = 1 << buckets.bit_length()
    return (
        hash_value % modulus
        if hash_value % modulus < buckets
        else hash_value % (modulus // 2)
    )


def key_bucket(key: Column, buckets: int) -> Column:
    """Return a column expression equivalent to `get_bucket_id` applied to the key's hash."""
    modulus = 1 << buckets.bit_length()
    key_hash = xxhash64(key)
    fine_bucket = pmod(key_hash, lit(modulus))
    coarse_bucket = pmod(key_hash, lit(modulus // 2))
    return when(fine_bucket < buckets, fine_bucket).otherwise(coarse_bucket)


class Digest(NamedTuple):
    """A checksum of a set of distinct rows: the row count and the XOR of their 128-bit hashes."""

    rows: int = 0
    high: int = 0
    low: int = 0

    def plus(self, other: Digest) -> Digest:
        return Digest(
            self.rows + other.rows, self.high ^ other.high, self.low ^ other.low
        )

    def minus(self, other: Digest) -> Digest:
        """Return the digest of the set difference, provided that `other` covers a subset of these rows."""
        return self.plus(other._replace(rows=-other.rows))


def row_hash(columns: Sequence[str]) -> list[Column]:
    """Hash a row into two 64-bit columns. It is serialized to JSON first, as Spark's hashes skip nulls at any depth."""
    row_json = to_json(struct(*columns), _ROW_JSON_OPTIONS)
    return [xxhash64(lit(name), row_json).alias(name) for name in ("_high", "_low")]


def compute_bucket_digests(df: DataFrame, bucket_col: Column) -> dict[int, Digest]:
    """Compute a digest for each non-empty bucket. Only partial aggregates are shuffled, not the rows themselves."""
    hashed_df = df.select(bucket_col.alias("bucket"), *row_hash(df.columns))
    digests_df = hashed_df.groupBy("bucket").agg(
        count("*"), bit_xor("_high"), bit_xor("_low")
    )
    return {bucket_id: Digest(*digest) for bucket_id, *digest in digests_df.collect()}


def diff_digests(left: Sequence[Digest], right: Sequence[Digest]) -> list[Digest]:
    """Subtract the `right` digests from the `left` digests, for each bucket of the coarser layout."""
    diffs = [Digest()] * min(len(left), len(right))
    for digests, combine in ((left, Digest.plus), (right, Digest.minus)):
        for bucket, digest in enumerate(digests):
            parent_bucket = get_bucket_id(bucket, len(diffs))
            diffs[parent_bucket] = combine(diffs[parent_bucket], digest)
    return diffs

"""Shared helpers for operators that compare documents with each other."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    first,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
)

from shelfledger.llm.arrays import (
    Batches,
    RaggedArray,
    with_memory_release,
    argsort_hashes,
    mix64,
    run_start_mask,
    find_runs,
    hash_to_bucket,
    slice_batches,
    to_ragged_bytes,
)
from shelfledger.operators.joins import lookup
from shelfledger.session import (
    apply_default_settings,
    materialize,
    release,
    get_shuffle_partitions,
)

# Number of keys a task sorts at once, on both the map and reduce sides of the shuffle.
KEYS_PER_BUCKET = 500_000

# A packed record is six 16-bit fields: the four parts of a 64-bit key, the text's offset within a page (a fixed range
# of `text_no` values), and the number of texts the record represents. Each field is stored in its own column, so the
# nearly constant ones compress well.
_RECORD_FIELDS = ("key_0", "key_1", "key_2", "key_3", "place", "stands_for")
_TEXTS_PER_PAGE = 1 << 14

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScreeningKeys(NamedTuple):
    """For each text: its `keys`, a caller-defined size, and the number of shared keys it tolerates (`spare`)."""

    keys: RaggedArray
    sizes: np.ndarray
    spare: np.ndarray


KeyExtractor = Callable[[RaggedArray], RaggedArray | ScreeningKeys]


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing a compressed table to shared storage, and clean up the upstream shuffle files."""
    conf = apply_default_settings(df.sparkSession).conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def documents(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.selectExpr(
        "cast(doc_id as bigint) as doc_id", "coalesce(text, '') as text"
    )


def text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def total(df: DataFrame, sql_expr: str) -> int:
    return df.agg(F.sum(expr(sql_expr))).first()[0] or 0


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return one row per distinct `text`, with its `digest`, a unique `text_no`, `n_bytes`, `first_id` and `copies`.

    `first_id` is the lowest `doc_id` and `copies` is the number of documents with that text. Duplicates are combined
    map-side before the shuffle, so a heavily duplicated text does not become a hot key.
    """
    texts = documents(docs).groupBy(text_digest())
    texts = texts.agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("copies"),
        first("text").alias("text"),
    )
    return checkpoint_to_storage(
        texts.withColumns(
            {"text_no": monotonically_increasing_id(), "n_bytes": octet_length("text")}
        )
    )


def find_shared_keys(
    texts: DataFrame,
    keys_of: Callable[[RaggedArray], RaggedArray],
    keys_per_byte: float,
) -> DataFrame:
    """Return the 64-bit `keys` that each text shares with another text, omitting texts that share none.

    `texts` is the output of `deduplicate_texts`. Two parallel arrays give the number of texts containing each key
    (`holders`) and their minimum `text_no` (`lowest`). `keys_of` extracts the keys from text, and `keys_per_byte` is
    an upper estimate of how many it yields.

    Nearly all keys are unique, so they are shuffled as packed records, bucketed by key range. For a key that repeats
    within a batch, only one pre-aggregated record goes to its bucket; the other records are salted across buckets
    and get their totals from a join that Spark can split. This keeps hot keys from skewing any bucket.
    """
    frequencies = _compute_key_frequencies(texts, keys_of, keys_per_byte)
    key_lists = _collect_key_lists(frequencies, frequencies)
    release(frequencies)
    return key_lists


def screen_shared_keys(
    texts: DataFrame,
    key_extractor: Callable[[RaggedArray], ScreeningKeys],
    keys_per_byte: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the `find_shared_keys` result for texts with more than `spare` shared keys, and every text's `size`."""
    frequencies = _compute_key_frequencies(texts, key_extractor, keys_per_byte)
    size = expr("max(if(stands_for < 0, key, null)) as size")
    exceeds_tolerance = expr(
        "count_if(stands_for >= 0) > -1 - min(stands_for) as beyond"
    )
    sizes = checkpoint_to_storage(
        frequencies.groupBy("text_no").agg(size, exceeds_tolerance)
    )
    key_lists = _collect_key_lists(
        frequencies.join(sizes.filter("beyond"), "text_no", "left_semi"), frequencies
    )
    release(frequencies)
    return key_lists, sizes


def _compute_key_frequencies(
    texts: DataFrame, keys_of: KeyExtractor, keys_per_byte: float
) -> DataFrame:
    estimated_keys = int(total(texts, "n_bytes") * keys_per_byte)
    num_buckets = max(
        get_shuffle_partitions(texts.sparkSession), estimated_keys // KEYS_PER_BUCKET
    )
    partition_fn = partial(_partition_keys, keys_of=keys_of, buckets=num_buckets)
    schema = ", ".join(
        ["bucket long", "page long", *(f"{field} binary" for field in _RECORD_FIELDS)]
    )
    packed = texts.select("text_no", "text").mapInArrow(partition_fn, schema)
    return checkpoint_to_storage(
        packed.groupBy("bucket").applyInArrow(
            with_memory_release(_count_texts_per_key),
            "text_no long, key long, stands_for long, holders long, lowest long",
        )
    )


def _collect_key_lists(selected: DataFrame, frequencies: DataFrame) -> DataFrame:
    totals = (
        frequencies.filter("stands_for > 1")
        .select("key", "holders", "lowest")
        .distinct()
    )
    salted = lookup(
        selected.filter("stands_for = 0").select("text_no", "key"), totals, "key"
    )
    shared_keys = (
        selected.filter("stands_for > 0").drop("stands_for").unionByName(salted)
    )
    key_lists = shared_keys.groupBy("text_no").agg(
        collect_list(struct("key", "holders", "lowest")).alias("held")
    )
    return checkpoint_to_storage(
        key_lists.selectExpr(
            "text_no",
            "held.key as keys",
            "held.holders as holders",
            "held.lowest as lowest",
        )
    )


def _partition_keys(
    batches: Batches, keys_of: KeyExtractor, buckets: int
) -> Iterator[pa.RecordBatch]:
    for page, page_batches in groupby(_split_by_page(batches), key=itemgetter(0)):
        keys, page_offsets, metadata = [], [], []
        for _, batch in page_batches:
            batch_keys = keys_of(to_ragged_bytes(batch["text"]))
            batch_offsets = batch["text_no"].to_numpy() % _TEXTS_PER_PAGE
            if isinstance(batch_keys, ScreeningKeys):
                metadata.append((batch_keys.sizes, batch_offsets, batch_keys.spare))
                batch_keys = batch_keys.keys
            keys.append(batch_keys.values)
            page_offsets.append(
                np.repeat(batch_offsets.astype(np.int16), batch_keys.lengths)
            )
            if sum(map(len, keys)) >= KEYS_PER_BUCKET:
                yield _pack_key_records(
                    page, np.concatenate(keys), np.concatenate(page_offsets), buckets
                )
                keys, page_offsets = [], []
        if keys:
            yield _pack_key_records(
                page, np.concatenate(keys), np.concatenate(page_offsets), buckets
            )
        if metadata:
            yield _pack_metadata_records(page, *map(np.concatenate, zip(*metadata)))


def _split_by_page(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (page, slice) pairs, splitting batches so that every `text_no` in a slice falls in the same page."""
    for batch in slice_batches(batches):
        pages = batch["text_no"].to_numpy() // _TEXTS_PER_PAGE
        for start, count in zip(*find_runs(pages)):
            yield int(pages[start]), batch.slice(start, count)


def _pack_key_records(
    page: int, keys: np.ndarray, page_offsets: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack and bucket records of a key, a text containing it, and the number of texts the record represents."""
    order = argsort_hashes(keys)
    keys = keys[order]
    page_offsets = page_offsets[order]
    is_distinct = run_start_mask(keys, page_offsets)
    keys = keys[is_distinct]
    page_offsets = page_offsets[is_distinct]
    duplicate_indices, starts, counts = _find_duplicate_keys(keys)
    is_representative = page_offsets[duplicate_indices] == np.repeat(
        np.minimum.reduceat(page_offsets[duplicate_indices], starts), counts
    )
    weights = np.ones(len(keys), np.int16)
    bucket_ids = hash_to_bucket(keys, buckets)
    salted_indices = duplicate_indices[~is_representative]
    weights[duplicate_indices] = np.repeat(counts, counts) * is_representative
    text_nos = page * _TEXTS_PER_PAGE + page_offsets[salted_indices].astype(np.int64)
    bucket_ids[salted_indices] = hash_to_bucket(
        mix64(keys[salted_indices] + text_nos.view(np.uint64)), buckets
    )
    order = np.argsort(bucket_ids, kind="stable")
    return _bucket_rows(
        page, bucket_ids[order], keys[order], page_offsets[order], weights[order]
    )


def _pack_metadata_records(
    page: int, sizes: np.ndarray, page_offsets: np.ndarray, tolerances: np.ndarray
) -> pa.RecordBatch:
    """Pack one metadata record per text, storing its size as the key and `-1 - tolerance` as `stands_for`.

    These records go to negative buckets, so they never collide with real keys. Tolerances are clamped to the int16
    range, which at worst causes a text to be rechecked unnecessarily.
    """
    encoded_tolerances = -1 - np.minimum(tolerances, np.iinfo(np.int16).max)
    return _bucket_rows(
        page,
        np.full(len(sizes), -1 - page),
        sizes.astype(np.int64),
        page_offsets,
        encoded_tolerances,
    )


def _bucket_rows(
    page: int, bucket: np.ndarray, keys: np.ndarray, *other_fields: np.ndarray
) -> pa.RecordBatch:
    """Build one row per run of `bucket`. Rows are just offsets into column buffers, so more buckets add no work."""
    starts, _ = find_runs(bucket)
    offsets = 2 * np.append(starts, len(bucket))
    fields = (*keys.view(np.int16).reshape(-1, 4).T, *other_fields)
    packed = [
        RaggedArray(
            np.ascontiguousarray(field, np.int16).view(np.uint8), offsets
        ).as_binary()
        for field in fields
    ]
    return pa.record_batch(
        {
            "bucket": bucket[starts],
            "page": np.full(len(starts), page),
            **dict(zip(_RECORD_FIELDS, packed)),
        }
    )


def _count_texts_per_key(bucket: pa.Table) -> pa.Table:
    fields = [to_ragged_bytes(bucket[field]) for field in _RECORD_FIELDS]
    *key_parts, page_offsets, weights = (
        field.values.view(np.int16) for field in fields
    )
    keys = np.column_stack(key_parts).view(np.int64).reshape(-1)
    order = argsort_hashes(keys)
    keep_mask = weights != 1
    keep_mask[order[_find_duplicate_keys(keys[order])[0]]] = True
    order = order[keep_mask[order]]
    text_nos = (
        np.repeat(bucket["page"].to_numpy(), fields[0].lengths // 2)[order]
        * _TEXTS_PER_PAGE
        + page_offsets[order]
    )
    keys = keys[order]
    weights = weights[order].astype(np.int64)
    starts, counts = find_runs(keys)
    text_counts = np.repeat(np.add.reduceat(weights, starts), counts)
    min_text_nos = np.repeat(np.minimum.reduceat(text_nos, starts), counts)
    return pa.table(
        {
            "text_no": text_nos,
            "key": keys,
            "stands_for": weights,
            "holders": text_counts,
            "lowest": min_text_nos,
        }
    )


def _find_duplicate_keys(
    sorted_keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of keys that occur more than once, and the start and length of each run among them."""
    is_run_start = run_start_mask(sorted_keys)
    indices = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
    return indices, *find_runs(sorted_keys[indices])

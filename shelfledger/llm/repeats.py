"""Exact substring deduplication across documents, by merging Burrows-Wheeler transforms (BWTs).

A *window* is a substring of the minimum length that counts as a duplicate. A single merge over the whole corpus
would need dozens of full shuffles, so the windows are first partitioned such that equal ones are co-located:

1. A window's *minimizer* is the minimum hash of its k-mers, so equal windows have equal minimizers. A window whose
   minimizer occurs in no other text cannot be a duplicate. Every other window gets a group key (column `home`):
   the lowest-numbered text with that minimizer.
2. A run of windows with the same group key is a *chunk* (column `piece`), usually a whole shared passage. Chunks
   are hash-partitioned into buckets by group key, then into shards within a bucket. Skewed groups are subdivided.
3. One task builds each shard's BWT. Another merges the BWTs of a bucket, which yields longest common prefixes (LCP)
   and so the intervals of suffixes that start with the same window. The window is removed from all but the
   earliest document in its interval.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shelfledger.llm import arrays, bwt
from shelfledger.llm.arrays import Batches, RaggedArray
from shelfledger.llm.corpus import (
    deduplicate_texts,
    documents,
    find_shared_keys,
    checkpoint_to_storage,
    text_digest,
    total,
)
from shelfledger.operators.unions import stacked
from shelfledger.session import release, get_shuffle_partitions

WINDOW_BYTES = 50

# Target average bytes per merge bucket, and the multiple of it above which a single group is subdivided.
BUCKET_BYTES = 120_000
_OVERSIZED_BUCKET_FACTOR = 3

SHARDS = 4

# Number of k-mers per window that the minimizer is chosen from. Oversized groups are subdivided with progressively
# fewer k-mers, which are longer and so more selective. With a single k-mer, every window is its own minimizer.
_MINIMIZER_WINDOW = 19
_FINER_MINIMIZER_WINDOWS = (8, 3, 1)

# A minimizer shared by more texts than this becomes its own group key, so its many equal chunks are deduplicated.
_SMALL_GROUP_SIZE = 16

# Runs with more windows than this are split into chunks that overlap by window - 1 bytes.
_MAX_CHUNK_WINDOWS = 400

_CHUNK_SCHEMA = "text_no long, first_id long, start long, home long, piece binary"


def remove_repeats(
    docs: DataFrame, *, window: int = WINDOW_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove passages that also occur in an earlier document.

    For each row of (`doc_id`, `text`), returns `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes.

    A UTF-8 byte is removed if it lies in a substring of `window` bytes (at least 8) that also occurs in a document
    with a lower id. Matching uses the original input. Spans are the maximal removed runs, sorted, each with a byte
    offset `start` and an exclusive `end`. They may split a multi-byte character, which is why `kept` is binary.

    A null text is treated as empty. Rows with the same id are not deduplicated against each other, so duplicate
    rows get the same result. A row with a null id is left unchanged and does not affect other rows. Texts are
    never truncated, and empty input gives empty output.
    """
    if window < 8:
        raise ValueError(f"a window has at least 8 bytes, not {window}")
    texts = deduplicate_texts(
        docs.filter(f"doc_id is not null and octet_length(text) >= {window:d}")
    )
    first_ids = checkpoint_to_storage(texts.select("text_no", "digest", "first_id"))
    minimizers_per_byte = 2 / min(_MINIMIZER_WINDOW, window - 6)
    shared_keys = find_shared_keys(
        texts, partial(_compute_minimizers, window=window), minimizers_per_byte
    )
    chunks = checkpoint_to_storage(
        texts.selectExpr("text_no", "first_id", "0L as start", "text")
        .join(shared_keys, "text_no")
        .mapInArrow(partial(_extract_shared_chunks, window=window), _CHUNK_SCHEMA)
    )
    release(texts, shared_keys)
    spans = checkpoint_to_storage(
        _merge_intervals(_find_duplicate_intervals(chunks, window, bucket_bytes))
    )
    release(chunks)

    rows = documents(docs).select(
        "doc_id", text_digest(), col("text").cast("binary").alias("bytes")
    )
    rows = rows.join(first_ids.join(spans, "text_no", "left"), "digest", "left")
    full_span_sql = "array(named_struct('start', 0, 'end', length(bytes)))"
    spans_sql = f"coalesce(case when doc_id > first_id then {full_span_sql} when doc_id = first_id then spans end, array())"
    # Casts between binary and string preserve the underlying bytes.
    kept_sql = """cast(array_join(zip_with(
        array_prepend(spans.end, 0), array_append(spans.start, length(bytes)),
        (low, high) -> cast(substring(bytes, low + 1, high - low) as string)), '') as binary)"""
    rows = rows.withColumn("spans", expr(spans_sql))
    return rows.selectExpr(
        "doc_id",
        "cast(length(bytes) as bigint) as n_bytes",
        "spans",
        f"{kept_sql} as kept",
    )


def _find_duplicate_intervals(
    chunks: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return the byte intervals (`start`, `end`) of each text that occur in earlier documents. They may overlap.

    Each distinct chunk is merged or subdivided only for its earliest document. In later documents, the whole chunk
    is a duplicate.
    """
    occurrences = [chunks]
    subdivided = []
    to_merge = []
    distinct_chunks = _deduplicate_chunks(chunks)
    for choices in _FINER_MINIMIZER_WINDOWS:
        group_sizes = distinct_chunks.groupBy("home").agg(F.sum("size").alias("load"))
        skewed_keys = checkpoint_to_storage(
            group_sizes.filter(col("load") > _OVERSIZED_BUCKET_FACTOR * bucket_bytes)
        )
        if skewed_keys.isEmpty():
            break
        to_merge.append(distinct_chunks.join(skewed_keys, "home", "left_anti"))
        subdivided.append(
            distinct_chunks.drop("piece").join(skewed_keys, "home", "left_semi")
        )
        earliest = _join_chunk_results(
            chunks.join(skewed_keys, "home", "left_semi"), subdivided[-1]
        ).filter("first_id = earliest_id")
        chunks = checkpoint_to_storage(
            earliest.mapInArrow(
                partial(_subdivide_chunks, window=window, choices=choices),
                _CHUNK_SCHEMA,
            )
        )
        occurrences.append(chunks)
        distinct_chunks = _deduplicate_chunks(chunks)

    to_merge = stacked(*to_merge, distinct_chunks)
    buckets = max(
        get_shuffle_partitions(chunks.sparkSession),
        total(to_merge, "size") // bucket_bytes,
    )
    chunk_results = stacked(
        checkpoint_to_storage(_merge_buckets(to_merge, buckets, window)), *subdivided
    )
    intervals_sql = "inline(if(first_id > earliest_id, array(named_struct('low', 0L, 'high', size)), lost))"
    intervals = _join_chunk_results(stacked(*occurrences), chunk_results).selectExpr(
        "text_no", "start", intervals_sql
    )
    return intervals.selectExpr(
        "text_no", "int(start + low) as start", "int(start + high) as end"
    )


def _deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Deduplicate chunks, combining them before the shuffle, so that a very common passage is merged only once."""
    distinct_chunks = chunks.groupBy("home", "piece").agg(
        F.min("first_id").alias("earliest_id")
    )
    return checkpoint_to_storage(
        distinct_chunks.selectExpr(
            "*", "xxhash64(piece) as piece_hash", "bigint(length(piece)) as size"
        )
    )


def _join_chunk_results(chunks: DataFrame, chunk_results: DataFrame) -> DataFrame:
    """Join each chunk occurrence to the results for that chunk, on group key and chunk hash."""
    return chunks.withColumn("piece_hash", xxhash64("piece")).join(
        chunk_results, ["home", "piece_hash"]
    )


def _merge_buckets(distinct_chunks: DataFrame, buckets: int, window: int) -> DataFrame:
    """For each distinct chunk, find the intervals (`lost`) that also occur in chunks of earlier documents."""

    def merge_bucket(shards: pa.Table) -> pa.Table:
        return _repeated_intervals(shards, window)

    bucket = pmod(xxhash64("home"), lit(buckets))
    shard = pmod(F.hash("piece_hash"), lit(SHARDS))
    bucketed = distinct_chunks.withColumns({"bucket": bucket, "shard": shard})
    transforms = bucketed.groupBy("bucket", "shard").applyInArrow(
        _transform_shard,
        "bucket long, preceding binary, whole_rows array<long>, "
        "home array<long>, piece_hash array<long>, earliest_id array<long>",
    )
    schema = "home long, piece_hash long, earliest_id long, size long, lost array<struct<low: long, high: long>>"
    return transforms.groupBy("bucket").applyInArrow(merge_bucket, schema)


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge the overlapping and adjacent intervals of each text. The interval count is bounded by the text length."""
    window_spec = Window.partitionBy("text_no").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn("opens", col("start") > prev_max_end)
    numbered = flagged.withColumn("span", count_if("opens").over(window_spec))
    spans = numbered.groupBy("text_no", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("text_no").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows, each with a text index, offset in the concatenated texts, window count and key."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray


def _minimizer_runs(
    texts: RaggedArray, window: int, choices: int = _MINIMIZER_WINDOW
) -> _WindowRuns:
    """Group consecutive windows into runs with the same minimizer. Each text must have at least `window` bytes."""
    block_hashes = arrays.mix64(arrays.sliding_uint64(texts.values))
    kmer_bytes = max(8, window + 1 - choices)
    min_hashes = block_hashes[kmer_bytes - 8 : len(block_hashes) - 7]
    for offset in range(0, kmer_bytes - 8, 8):
        min_hashes = (
            min_hashes * arrays.GOLDEN_RATIO_64
            + block_hashes[offset : offset + len(min_hashes)]
        )
    covered, num_kmers = 1, window + 1 - kmer_bytes
    while covered < num_kmers:
        step = min(covered, num_kmers - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    is_run_start = arrays.run_start_mask(min_hashes)
    limits = texts.offsets[1:] - window + 1
    is_run_start[texts.offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    row_ids = RaggedArray(starts, np.searchsorted(starts, texts.offsets)).owners
    counts = (
        np.minimum(np.append(starts[1:], len(min_hashes)), limits[row_ids]) - starts
    )
    row_ids, starts, counts = (
        column[counts > 0] for column in (row_ids, starts, counts)
    )
    return _WindowRuns(
        row_ids,
        starts,
        counts,
        arrays.mix64(min_hashes[starts] + choices).view(np.int64),
    )


def _compute_minimizers(texts: RaggedArray, window: int) -> RaggedArray:
    runs = _minimizer_runs(texts, window)
    return arrays.from_row_ids(runs.key.view(np.uint64), runs.text, len(texts.lengths))


def _extract_shared_chunks(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        texts = arrays.to_ragged_bytes(batch["text"])
        runs = _minimizer_runs(texts, window)
        shared_keys, first_indices = np.unique(
            arrays.to_ragged_numbers(batch["keys"]).values, return_index=True
        )
        positions = arrays.find(shared_keys, runs.key)
        text, start, windows, minimizer = (column[positions >= 0] for column in runs)
        key_indices = first_indices[positions[positions >= 0]]
        text_counts, min_text_no = (
            arrays.to_ragged_numbers(batch[name]).values[key_indices]
            for name in ("holders", "lowest")
        )
        group_key = np.where(text_counts <= _SMALL_GROUP_SIZE, min_text_no, minimizer)
        # Two runs are contiguous if the same number of windows was skipped before each of them.
        run_starts, _ = arrays.find_runs(
            group_key, start - arrays.lengths_to_offsets(windows)[:-1]
        )
        merged_runs = _WindowRuns(
            text[run_starts],
            start[run_starts],
            np.add.reduceat(windows, run_starts),
            group_key[run_starts],
        )
        yield _build_chunk_batch(batch, texts, merged_runs, window)


def _subdivide_chunks(
    batches: Batches, window: int, choices: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "piece"):
        texts = arrays.to_ragged_bytes(batch["piece"])
        yield _build_chunk_batch(
            batch, texts, _minimizer_runs(texts, window, choices), window
        )


def _build_chunk_batch(
    batch: pa.RecordBatch, texts: RaggedArray, runs: _WindowRuns, window: int
) -> pa.RecordBatch:
    chunk_counts = (runs.windows + _MAX_CHUNK_WINDOWS - 1) // _MAX_CHUNK_WINDOWS
    text, start, windows, group_key = (
        np.repeat(column, chunk_counts) for column in runs
    )
    chunk_offsets = arrays.concat_ranges(0, chunk_counts) * _MAX_CHUNK_WINDOWS
    lengths = np.minimum(windows - chunk_offsets, _MAX_CHUNK_WINDOWS) + window - 1
    return pa.record_batch(
        {
            "text_no": batch["text_no"].take(text),
            "first_id": batch["first_id"].take(text),
            "start": start
            + chunk_offsets
            + (batch["start"].to_numpy() - texts.offsets[:-1])[text],
            "home": group_key,
            "piece": arrays.gather_spans(
                texts.values, start + chunk_offsets, lengths
            ).as_binary(),
        }
    )


def _transform_shard(shard: pa.Table) -> pa.Table:
    preceding, whole_rows = bwt.compute_bwt(arrays.to_ragged_bytes(shard["piece"]))
    columns = {
        name: shard[name].to_numpy() for name in ("home", "piece_hash", "earliest_id")
    }
    columns, single_row_offsets = {"whole_rows": whole_rows, **columns}, np.array(
        [0, len(shard)]
    )
    columns = {
        name: RaggedArray(values, single_row_offsets).as_lists()
        for name, values in columns.items()
    }
    return pa.table(
        {"bucket": shard["bucket"][:1], "preceding": [preceding.tobytes()], **columns}
    )


def _repeated_intervals(shards: pa.Table, window: int) -> pa.Table:
    preceding = arrays.to_ragged_bytes(shards["preceding"])
    whole_rows = arrays.to_ragged_numbers(shards["whole_rows"])
    merged = bwt.merge(
        [
            bwt.BurrowsWheelerTransform(preceding.row(row), whole_rows.row(row))
            for row in range(len(shards))
        ],
        window,
    )
    chunk_columns = {
        name: arrays.to_ragged_numbers(shards[name]).values
        for name in ("home", "piece_hash", "earliest_id")
    }

    matches_previous = merged.common >= window
    in_interval = matches_previous | np.append(matches_previous[1:], False)
    chunk_idx = merged.string[in_interval]
    suffix_length = merged.length[in_interval]
    doc_ids = chunk_columns["earliest_id"][chunk_idx]
    starts, counts = arrays.find_runs(np.cumsum(~matches_previous[in_interval]))
    is_duplicate = doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), counts)

    # Locate the duplicate windows in the concatenated chunks, then collapse consecutive positions into runs.
    offsets = arrays.lengths_to_offsets(np.bincount(merged.string) - 1)
    positions = np.sort(
        offsets[chunk_idx[is_duplicate] + 1] - suffix_length[is_duplicate]
    )
    starts, counts = arrays.find_runs(positions - np.arange(len(positions)))
    starts_by_chunk = RaggedArray(
        positions[starts], np.searchsorted(positions[starts], offsets)
    )
    low = starts_by_chunk.values - offsets[starts_by_chunk.owners]
    intervals = pa.StructArray.from_arrays(
        [low, low + counts + window - 1], ["low", "high"]
    )
    intervals_by_chunk = pa.ListArray.from_arrays(
        starts_by_chunk.offsets.astype(np.int32), intervals
    )
    return pa.table(
        {**chunk_columns, "size": np.diff(offsets), "lost": intervals_by_chunk}
    )

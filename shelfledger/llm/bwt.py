"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

A BWT has one row per suffix of its strings, in sorted order, and stores the byte preceding each suffix. String
terminators sort before every byte, with ties broken by string index. Merging (Holt and McMillan 2014; Egidi
and Manzini 2017) never compares suffixes directly: each pass is a counting sort on those bytes, which extends the
sorted prefix of the rows of all shards by two bytes. The pass that separates two adjacent rows gives the length of
their longest common prefix (LCP).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from shelfledger.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

# A symbol takes nine bits (256 byte values plus the terminator), so seven symbols fit into one 64-bit sort key.
_INITIAL_PREFIX_LENGTH = 7


class BurrowsWheelerTransform(NamedTuple):
    """The byte preceding each suffix, and the rows of the full strings, which have no preceding byte."""

    preceding: np.ndarray
    whole_rows: np.ndarray


class MergedSuffixes(NamedTuple):
    """For each suffix in merged order: its string index, its length, and its LCP length with the previous suffix."""

    string: np.ndarray
    length: np.ndarray
    common: np.ndarray


def compute_bwt(strings: RaggedArray) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard by prefix doubling, skipping suffixes whose rank is already final."""
    suffix_lengths = np.repeat(strings.lengths, strings.lengths + 1) - concat_ranges(
        0, strings.lengths + 1
    )
    num_rows = len(suffix_lengths)
    symbols = np.zeros(num_rows + _INITIAL_PREFIX_LENGTH, np.int64)
    symbols[:num_rows][suffix_lengths > 0] = strings.values.astype(np.int64) + 1
    keys = np.zeros(num_rows, np.int64)
    for offset in range(_INITIAL_PREFIX_LENGTH):
        keys = keys << 9 | symbols[offset : offset + num_rows] * (
            suffix_lengths > offset
        )

    rank = np.zeros(num_rows, np.int64)
    slots = np.arange(num_rows)
    suffixes = np.arange(num_rows)
    depth = _INITIAL_PREFIX_LENGTH
    while len(slots):
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        is_block_start = run_start_mask(keys[order]) | (
            suffix_lengths[suffixes] < depth
        )
        rank[suffixes] = np.maximum.accumulate(slots * is_block_start)
        is_tied = _non_singleton_mask(is_block_start)
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * num_rows + rank[suffixes + depth]
        depth *= 2

    preceding = np.zeros(num_rows, np.uint8)
    preceding[rank[1:][suffix_lengths[:-1] > 0]] = strings.values
    return BurrowsWheelerTransform(
        preceding, rank[lengths_to_offsets(strings.lengths + 1)[:-1]]
    )


def merge(shards: Sequence[BurrowsWheelerTransform], depth: int) -> MergedSuffixes:
    """Merge shards so that suffixes are sorted by their first `depth` bytes. LCP lengths are capped at `depth`.

    Strings are indexed consecutively across shards. A row in a singleton block (no other row shares its prefix) is
    in its final position and is skipped in later passes.
    """
    shard_offsets = lengths_to_offsets([len(shard.preceding) for shard in shards])
    num_rows = shard_offsets[-1]
    # Full strings have no predecessor and map to -1. The trailing sentinel makes index -1 map to itself.
    lf = np.concatenate(
        [
            *(
                _lf_mapping(shard, offset)
                for shard, offset in zip(shards, shard_offsets)
            ),
            [-1],
        ]
    )
    string_ids, suffix_lengths = _locate_suffixes(
        lf[:-1],
        concat_ranges(
            shard_offsets[:-1], np.array([len(shard.whole_rows) for shard in shards])
        ),
    )

    # A suffix's first two symbols are the BWT symbols of the next two shorter suffixes; 0 is the terminator.
    first_symbols, second_symbols = np.zeros((2, num_rows + 1), np.int32)
    first_symbols[lf[:-1]] = (
        np.concatenate([shard.preceding for shard in shards]).astype(np.int32) + 1
    )
    second_symbols[lf[:-1]] = first_symbols[:-1]
    bigrams = (first_symbols * 257 + second_symbols)[:-1]
    dense_ranks = np.cumsum(np.bincount(bigrams) > 0)
    bigram_ranks = dense_ranks.astype(np.min_scalar_type(dense_ranks[-1]))[bigrams]
    lf_twice = lf[lf]

    def refine(
        rows: np.ndarray, block_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Stable-sort rows by their first two symbols, returning the sorted rows and their block start mask.

        The input order and `block_ids` are those of the suffixes that remain after dropping these two symbols.
        """
        symbols = bigram_ranks.take(rows)
        order = np.argsort(symbols, kind="stable")
        return rows.take(order), run_start_mask(
            symbols.take(order), block_ids.take(order)
        )

    slots = np.arange(num_rows)
    was_block_start = np.zeros(num_rows, bool)
    is_active = np.append(np.ones(num_rows, bool), False)
    interleave = np.empty(num_rows, np.int64)
    lcp = np.full(num_rows, depth, np.int32)
    rows, is_block_start = refine(slots, was_block_start)
    is_block_start |= suffix_lengths[rows] < 2
    for prefix_length in range(0, depth, 2):
        lcp[slots.take(np.flatnonzero(is_block_start > was_block_start))] = (
            prefix_length
        )
        is_tied = (
            _non_singleton_mask(is_block_start)
            if prefix_length + 2 < depth
            else np.zeros_like(is_block_start)
        )
        resolved = np.flatnonzero(~is_tied)
        interleave[slots[resolved]], is_active[rows[resolved]] = rows[resolved], False
        slots = slots.compress(is_tied)
        was_block_start = is_block_start.compress(is_tied)
        rows = lf_twice.take(rows)
        active_indices = np.flatnonzero(is_active.take(rows))
        rows, is_block_start = refine(
            rows.take(active_indices),
            np.cumsum(is_block_start, dtype=np.int32).take(active_indices),
        )

    # Each pass covers two bytes, so adjacent rows that it separated may still match on the first of them.
    text_positions = (
        lengths_to_offsets(np.bincount(string_ids))[string_ids + 1] - 1 - suffix_lengths
    )
    symbols = np.zeros(num_rows + depth, np.int32)
    symbols[text_positions] = first_symbols[:-1]
    prev_symbols, curr_symbols = (
        symbols[text_positions[side] + lcp[1:]]
        for side in (interleave[:-1], interleave[1:])
    )
    lcp[1:] += (prev_symbols == curr_symbols) & (prev_symbols > 0) & (lcp[1:] < depth)
    return MergedSuffixes(string_ids[interleave], suffix_lengths[interleave], lcp)


def _non_singleton_mask(is_block_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose block contains more than one row."""
    return ~(
        is_block_start & np.append(is_block_start[1:], True)[: len(is_block_start)]
    )


def _lf_mapping(shard: BurrowsWheelerTransform, row_offset: int) -> np.ndarray:
    """Compute the last-to-first (LF) mapping, shifted by `row_offset`.

    Each row maps to the row of its suffix extended by the preceding byte, or to -1 if it is a full string.
    """
    extendable_rows = np.delete(np.arange(len(shard.preceding)), shard.whole_rows)
    order = np.argsort(shard.preceding[extendable_rows], kind="stable")
    lf = np.full(len(shard.preceding), -1)
    lf[extendable_rows[order]] = (
        row_offset + len(shard.whole_rows) + np.arange(len(order))
    )
    return lf


def _locate_suffixes(
    lf: np.ndarray, terminator_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's string index and suffix length by following the LF mapping back from every terminator."""
    string_ids = np.empty(len(lf), np.int32)
    suffix_lengths = np.empty(len(lf), np.int32)
    rows = terminator_rows
    active_ids = np.arange(len(terminator_rows))
    length = 0
    while len(rows):
        string_ids[rows], suffix_lengths[rows] = active_ids, length
        rows = lf[rows]
        rows, active_ids, length = rows[rows >= 0], active_ids[rows >= 0], length + 1
    return string_ids, suffix_lengths

"""PartEnum signatures for set-similarity joins (Arasu, Ganti and Kaushik 2006).

Sets of similar size that meet the similarity threshold share a signature. Such sets have a small Hamming distance,
so the hashed element domain is split into enough *partitions* that they differ by at most one element in at least
one of them. Each partition is split into three *parts*. A signature hashes a set's elements in two of the three
parts, so one signature of that partition excludes the differing element.

Signatures are computed per size band, because the number of partitions depends on set size. Two optimisations
reduce false positives without losing a matching pair: empty signatures are dropped, and prefix filtering keeps
only the rarest of the rest, just enough that the allowed differences cannot change them all.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np

from shelfledger.llm.arrays import (
    RaggedArray,
    from_row_ids,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    hash_to_bucket,
)

NUM_PARTITIONS = 3
SUBSETS = list(combinations(range(NUM_PARTITIONS), NUM_PARTITIONS - 1))

# Minimum number of differing elements needed for 0, 1, 2 or all 3 signatures of a partition to miss (not match).
_MIN_DIFFERENCES_BY_MISSES = np.array([0, 1, 1, 2])

# Multiplier on the minimum partition count. The extra signatures let prefix filtering skip common boilerplate.
_PARTITION_HEADROOM = 1.3

_MIN_BAND_SIZE = 8


class Signatures(NamedTuple):
    """Signatures for a batch of sets. In the field names, a *signing* is one (set, size band) entry."""

    keys: np.ndarray
    partition: np.ndarray
    signing_of_partition: np.ndarray
    set_of_signing: np.ndarray
    allowed_differences: np.ndarray

    def per_set(
        self,
        values: np.ndarray,
        num_sets: int,
        selected: np.ndarray | slice = slice(None),
    ) -> RaggedArray:
        """Group `values` (one per signature) by set, keeping only the `selected` signatures."""
        set_ids = self.set_of_signing[
            self.signing_of_partition[self.partition[selected]]
        ]
        return from_row_ids(
            values[selected][np.argsort(set_ids, kind="stable")], set_ids, num_sets
        )


def _band_upper_bounds(max_size: int, percent: int) -> np.ndarray:
    """Return each band's maximum set size. Bands are wide enough that similar sets fall in the same or adjacent ones."""
    bounds = [_MIN_BAND_SIZE]
    while len(bounds) < 2 or bounds[-2] < max_size:
        bounds.append(max(2 * bounds[-1], bounds[-1] * 100 // percent))
    return np.array(bounds)


def compute_signatures(sets: RaggedArray, percent: int) -> Signatures:
    """Compute signatures for sets of 64-bit hashes, for a Jaccard similarity threshold of `percent`."""
    sizes = sets.lengths
    bounds = _band_upper_bounds(sizes.max(initial=0), percent)
    primary_band = np.searchsorted(bounds, sizes)
    max_match_size = sizes * 100 // percent
    # A pair is matched in the band of its larger set.
    in_primary_band = np.flatnonzero(sizes)
    in_next_band = np.flatnonzero(max_match_size > bounds[primary_band])
    set_ids = np.concatenate([in_primary_band, in_next_band])
    band = np.concatenate(
        [primary_band[in_primary_band], primary_band[in_next_band] + 1]
    )
    max_distance = (
        (sizes[set_ids] + np.minimum(max_match_size[set_ids], bounds[band]))
        * (100 - percent)
        // (100 + percent)
    )

    min_partitions = bounds * (100 - percent) // (100 + percent) + 1
    partition_counts = np.ceil(
        _PARTITION_HEADROOM * min_partitions + 2 * np.sqrt(min_partitions)
    ).astype(np.int64)[band]
    entry_ids = np.repeat(np.arange(len(set_ids)), partition_counts)
    elements = sets.take(set_ids).values
    part_offsets = np.repeat(
        lengths_to_offsets(partition_counts)[:-1] * NUM_PARTITIONS, sizes[set_ids]
    )
    part_ids = part_offsets + hash_to_bucket(
        elements, np.repeat(partition_counts * NUM_PARTITIONS, sizes[set_ids])
    )
    part_hashes = np.zeros((len(entry_ids), NUM_PARTITIONS), np.uint64)
    occupied = np.zeros((len(entry_ids), NUM_PARTITIONS), bool)
    np.add.at(part_hashes.reshape(-1), part_ids, elements)
    occupied.reshape(-1)[part_ids] = True

    salt = (band[entry_ids] * len(SUBSETS)).view(np.uint64)
    keys = np.column_stack(
        [
            part_hashes[:, a] + part_hashes[:, b] + salt + index
            for index, (a, b) in enumerate(SUBSETS)
        ]
    )
    non_empty = np.flatnonzero(
        np.column_stack([occupied[:, a] | occupied[:, b] for a, b in SUBSETS])
    )
    signatures = Signatures(
        mix64(keys.reshape(-1)[non_empty]),
        non_empty // len(SUBSETS),
        entry_ids,
        set_ids,
        max_distance,
    )

    # Rarely, a set occupies too few parts to guarantee a match. It still matches any similar set that has the
    # guarantee. To match other sparse sets, it also falls back to one signature per element.
    _, distance_to_miss_all = _count_missed_signatures(signatures, signatures.partition)
    sparse_set_ids = np.unique(set_ids[distance_to_miss_all <= max_distance])
    sparse_sets = sets.take(sparse_set_ids)
    fallback_signatures = (
        sparse_sets.values,
        len(entry_ids) + np.arange(len(sparse_sets.values)),
        len(set_ids) + sparse_sets.owners,
        sparse_set_ids,
        sizes[sparse_set_ids] * (100 - percent) // 100,
    )
    return Signatures(*map(np.concatenate, zip(signatures, fallback_signatures)))


def _count_missed_signatures(
    signatures: Signatures, missed_partition_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the miss count per partition and the minimum Hamming distance it implies per (set, band) entry.

    `missed_partition_ids` holds the partition of each unmatched signature.
    """
    misses = np.bincount(
        missed_partition_ids, minlength=len(signatures.signing_of_partition)
    )
    return misses, np.bincount(
        signatures.signing_of_partition,
        _MIN_DIFFERENCES_BY_MISSES[misses],
        len(signatures.set_of_signing),
    )


def spare(signatures: Signatures, num_sets: int) -> np.ndarray:
    """Return how many signatures each set can share, in the worst case, with `select_prefix_signatures` keeping none."""
    _, distance_to_miss_all = _count_missed_signatures(signatures, signatures.partition)
    # Each shared signature reduces the lower bound on the distance by at most one.
    margins = (
        (distance_to_miss_all - signatures.allowed_differences - 1)
        .astype(np.int64)
        .clip(min=0)
    )
    min_margins = np.full(num_sets, margins.max(initial=0))
    np.minimum.at(min_margins, signatures.set_of_signing, margins)
    return min_margins


def select_prefix_signatures(
    signatures: Signatures, frequencies: np.ndarray
) -> np.ndarray:
    """Return the indices of the signatures to use as join keys, given how many sets in the corpus contain each.

    All sets use the same global ordering, rarest first. A set keeps a signature if a similar set could miss
    all earlier ones, so both sets of a similar pair keep the first signature they share.
    """
    partition_ids = signatures.partition
    max_distance = signatures.allowed_differences
    entry_ids = signatures.signing_of_partition[partition_ids]
    misses, min_distance = _count_missed_signatures(
        signatures, partition_ids[frequencies == 1]
    )
    candidates = np.flatnonzero(
        (frequencies > 1) & (min_distance <= max_distance)[entry_ids]
    )
    candidates = candidates[
        np.lexsort(
            (
                signatures.keys[candidates],
                frequencies[candidates],
                entry_ids[candidates],
            )
        )
    ]
    partition_ids = partition_ids[candidates]
    entry_ids = entry_ids[candidates]

    partition_order = np.argsort(partition_ids, kind="stable")
    prior_misses = misses[partition_ids]
    prior_misses[partition_order] += concat_ranges(
        0, find_runs(partition_ids[partition_order])[1]
    )
    cumulative_distance = lengths_to_offsets(
        _MIN_DIFFERENCES_BY_MISSES[prior_misses + 1]
        - _MIN_DIFFERENCES_BY_MISSES[prior_misses]
    )[:-1]
    starts, counts = find_runs(entry_ids)
    return candidates[
        min_distance[entry_ids]
        + cumulative_distance
        - np.repeat(cumulative_distance[starts], counts)
        <= max_distance[entry_ids]
    ]

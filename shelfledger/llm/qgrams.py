"""Approximate search for many short passages in long texts, by the q-gram lemma (Rasmussen, Stoye and Myers 2006).

A passage of n characters that matches with at most k edits shares at least n + 1 - q * (k + 1) q-grams with the
text, on at most k + 1 adjacent diagonals of the alignment matrix. Shared q-grams are therefore counted in
overlapping bands of diagonals, and only bands that reach this threshold are aligned. There are no false negatives.

Passages are substrings of items and may overlap: each q-gram is indexed once, however many passages contain it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfledger.llm import arrays
from shelfledger.llm.arrays import RaggedArray

# Batch sizes for enumerating q-gram hits and for aligning bands. These limit a task's memory usage.
_HITS = 1 << 20
_BANDS = 1 << 11

# Number of characters to align before pruning the bands that exceed their edit budget.
_ROWS = 16

_SPACE = ord(" ")


def build_normalization_table() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to lowercase and all others to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalnum() else _SPACE for char in characters),
        np.uint32,
    )


def normalize_texts(
    texts: list[str], table: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Normalize texts to lowercase words, each followed by at most one space.

    Returns the normalized texts and the original offset of each remaining character.
    """
    offsets = arrays.lengths_to_offsets([len(text) for text in texts])
    code_points = table.take(
        np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    )
    in_word = code_points != _SPACE
    after_word = np.append(False, in_word)
    after_word[offsets] = False
    kept_indices = np.flatnonzero(in_word | after_word[:-1])
    normalized = RaggedArray(
        code_points[kept_indices], np.searchsorted(kept_indices, offsets)
    )
    return normalized, kept_indices - np.repeat(offsets[:-1], normalized.lengths)


def min_shared_qgrams(length: np.ndarray, max_edits: np.ndarray, q: int) -> np.ndarray:
    """Return the q-gram lemma's lower bound on the number of q-grams a match shares with its passage."""
    return length + 1 - q * (max_edits + 1)


def _gram_hashes(code_points: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position, zero-padding the end of the input."""
    code_points = np.concatenate([code_points, np.zeros(q, np.uint32)])
    hashes = np.zeros(len(code_points) - q, np.uint32)
    for offset in range(q):
        hashes += code_points[offset : offset - q]
        hashes *= np.uint32(0x9E3779B1)
    return hashes


class Matches(NamedTuple):
    """Matches as offsets into the concatenated texts, sorted by text and passage."""

    text: np.ndarray
    passage: np.ndarray
    start: np.ndarray
    end: np.ndarray
    edits: np.ndarray


class Passages(NamedTuple):
    """Spans of the concatenated items, sorted by start offset."""

    starts: np.ndarray
    lengths: np.ndarray


def _select_best_matches(matches: list[np.ndarray]) -> np.ndarray:
    """From stacked `Matches`, keep the one with the fewest edits per text and passage, breaking ties by position."""
    matches = np.hstack([np.zeros((len(Matches._fields), 0), np.int64), *matches])
    text, passage, start, end, edits = matches
    order = np.lexsort((end, start, edits, passage, text))
    return matches[:, order[arrays.run_start_mask(text[order], passage[order])]]


class PassageIndex:
    """A hash index from q-grams to their positions in the items. By default, each item is a single passage."""

    def __init__(
        self,
        items: RaggedArray,
        budgets: np.ndarray,
        q: int,
        passages: Passages | None = None,
    ):
        self.points = items.values
        self.budgets = budgets
        self.q = q
        self.starts, self.lengths = passages or (items.offsets[:-1], items.lengths)
        self.bounds = min_shared_qgrams(self.lengths, budgets, q)
        # Bands are 2 * strip diagonals wide with a stride of strip, so any k + 1 adjacent diagonals fit in one band.
        self.strip, self.longest = int(budgets.max()) + 1, int(self.lengths.max())
        self.lowest_bounds = self._lowest_bounds()
        positions = arrays.concat_ranges(
            items.offsets[:-1], np.maximum(items.lengths - q + 1, 0)
        )
        hashes = _gram_hashes(self.points, q)[positions]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.places = positions[order]
        self.shift = 32 - min(len(positions).bit_length() + 2, 24)
        slot_sizes = np.bincount(
            self.hashes >> self.shift, minlength=1 << 32 - self.shift
        )
        self.occupied = slot_sizes > 0
        self.slots = arrays.lengths_to_offsets(slot_sizes).astype(np.int32)

    def search(self, texts: RaggedArray) -> Matches:
        """Return the best match of each passage in each text, if there is one within the passage's edit budget."""
        matches = []
        for passage, diagonal in self._dense_bands(texts.values):
            # Bands can cross text boundaries, so align each band once per text that it overlaps.
            extent = np.stack(
                [diagonal, diagonal + 2 * self.strip + self.lengths[passage]]
            )
            first, last = np.searchsorted(texts.offsets[1:-1], extent, side="right")
            text = arrays.concat_ranges(first, last - first + 1)
            bands = np.stack(
                [
                    text,
                    *(
                        np.repeat(column, last - first + 1)
                        for column in (passage, diagonal)
                    ),
                ]
            )
            batch_starts = range(0, len(text), _BANDS)
            matches.append(
                _select_best_matches(
                    [
                        self._align(texts, *bands[:, start : start + _BANDS])
                        for start in batch_starts
                    ]
                )
            )
        return Matches(*_select_best_matches(matches))

    def intact_ends(
        self, texts: RaggedArray, matches: Matches
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: whether each match starts with its passage's first q-gram, and ends with its last."""
        start = self.starts[matches.passage]
        end = start + self.lengths[matches.passage]
        prefix_equal = [
            self.points[start + offset] == texts.values[matches.start + offset]
            for offset in range(self.q)
        ]
        suffix_equal = [
            self.points[end + offset] == texts.values[matches.end + offset]
            for offset in range(-self.q, 0)
        ]
        return np.all(prefix_equal, axis=0), np.all(suffix_equal, axis=0)

    def _lowest_bounds(self) -> np.ndarray:
        """For each q-gram position, return the minimum hit threshold of the passages that contain it."""
        min_bounds = np.full(len(self.points), self.bounds.max(), np.int32)
        for bound in np.unique(self.bounds)[:-1][::-1]:
            mask = self.bounds == bound
            min_bounds[
                arrays.concat_ranges(self.starts[mask], self._grams_before_next(mask))
            ] = bound
        return min_bounds

    def _grams_before_next(self, mask: np.ndarray) -> np.ndarray:
        """Count the q-grams that the selected passages cover from the start of each to the start of the next."""
        starts = self.starts[mask]
        ends = np.maximum.accumulate(starts + self.lengths[mask] - self.q + 1)
        return np.minimum(ends, np.append(starts[1:], ends[-1])) - starts

    def _shared_grams(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of q-gram hits as (positions in the items, positions in `code_points`)."""
        hashes = _gram_hashes(code_points, self.q)
        slot = (hashes >> self.shift).astype(np.intp)
        positions = np.flatnonzero(self.occupied.take(slot))
        hashes = hashes[positions]
        first_entry = self.slots[slot[positions]]
        counts = self.slots[slot[positions] + 1] - first_entry
        for batch in arrays.split_by_weight(counts, _HITS):
            # Overlap batches by the length of a band, so that every band is fully contained in at least one batch.
            batch = slice(batch.start, batch.stop + self.longest + 2 * self.strip)
            entry = arrays.concat_ranges(first_entry[batch], counts[batch])
            is_hit = self.hashes[entry] == np.repeat(hashes[batch], counts[batch])
            yield self.places[entry[is_hit]], np.repeat(
                positions[batch], counts[batch]
            )[is_hit]

    def _dense_bands(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (passage, lowest diagonal) for the bands that reach the q-gram lemma's threshold."""
        size, width = len(self.points), 2 * self.strip
        position_bits = (size + self.longest).bit_length()
        for item_positions, text_positions in self._shared_grams(code_points):
            for shift in (size, size + self.strip):
                hits = np.sort(
                    (text_positions - item_positions + shift) // width << position_bits
                    | item_positions
                )
                for passage, band in self._dense_passages(hits, position_bits):
                    yield passage, band * width - shift + self.starts[passage]

    def _dense_passages(
        self, hits: np.ndarray, position_bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (passage, band) for the passages that reach their hit threshold within a band.

        `hits` is sorted. Each hit packs the item position into its low `position_bits` bits and the band above them.
        """
        position = hits & (1 << position_bits) - 1
        max_span = self.longest - self.q
        padded = np.append(hits, np.full(self.bounds.max(), np.iinfo(np.int64).max))
        candidates = np.flatnonzero(
            padded[np.arange(len(hits)) + self.lowest_bounds[position] - 1] - hits
            <= max_span
        )
        # Count each passage from its first hit, so a hit is only paired with passages starting after the previous hit.
        gaps = np.where(
            candidates > 0, hits[candidates] - hits[candidates - 1], max_span + 1
        ).clip(max=max_span + 1)
        first, stop = np.searchsorted(
            self.starts,
            [position[candidates] - gaps, position[candidates]],
            side="right",
        )
        counts = stop - first
        for batch in arrays.split_by_weight(counts, _HITS):
            passage = arrays.concat_ranges(first[batch], counts[batch])
            first_hit = np.repeat(candidates[batch], counts[batch])
            remaining = (
                self.starts[passage]
                + self.lengths[passage]
                - self.q
                - position[first_hit]
            )
            meets_threshold = (
                padded[first_hit + self.bounds[passage] - 1] - hits[first_hit]
                <= remaining
            )
            yield passage[meets_threshold], hits[
                first_hit[meets_threshold]
            ] >> position_bits

    def _align(
        self,
        texts: RaggedArray,
        text: np.ndarray,
        passage: np.ndarray,
        diagonal: np.ndarray,
    ) -> np.ndarray:
        """Compute the banded edit distance from whole passages to any substring of text, vectorized over bands.

        An alignment within its edit budget lies entirely in some band, which then contains all its q-gram hits.
        Each cell is encoded as cost * band width + start column.
        """
        width = 2 * self.strip
        starts = self.starts[passage]
        lengths = self.lengths[passage]
        text_start = texts.offsets[text]
        text_end = texts.offsets[text + 1]
        cutoff = (self.budgets[passage] + 1) * width
        columns = np.arange(
            width, dtype=np.min_scalar_type((self.longest + width) * width)
        )
        cells = np.repeat(columns[:, None], len(text), axis=1)
        active = np.arange(len(text))
        best = cutoff.copy()
        last_column = np.zeros(len(text), np.int64)
        for first_row in range(0, self.longest, _ROWS):
            rows = np.arange(first_row, first_row + _ROWS + width)[:, None]
            positions = diagonal[active] + rows
            remaining = lengths[active] - first_row
            text_chars = texts.values.take(positions, mode="clip") * (
                (positions >= text_start[active]) & (positions < text_end[active])
            )
            passage_chars = self.points.take(starts[active] + rows[:_ROWS], mode="clip")
            for row in range(_ROWS):
                cells = self._next_row(
                    cells, text_chars[row : row + width] != passage_chars[row]
                )
                if len(finished := np.flatnonzero(remaining == row + 1)):
                    last_row = cells.take(finished, axis=1)
                    best[active[finished]], last_column[active[finished]] = (
                        last_row.min(axis=0),
                        last_row.argmin(axis=0),
                    )
            still_active = (remaining > _ROWS) & (cells.min(axis=0) < cutoff[active])
            cells = cells.compress(still_active, axis=1)
            active = active[still_active]
            if not len(active):
                break
        start = np.maximum(diagonal + best % width, text_start)
        end = np.minimum(diagonal + last_column + lengths, text_end)
        return np.stack([text, passage, start, end, best // width])[:, best < cutoff]

    def _next_row(self, cells: np.ndarray, mismatches: np.ndarray) -> np.ndarray:
        """Advance the alignment by one character of each passage. Cells are indexed by (column, band)."""
        edit_cost = cells.dtype.type(len(cells))
        next_cells = cells + mismatches * edit_cost
        np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
        # Power-of-two gaps combine to cover any run of insertions within the edit budget.
        for gap in (1 << power for power in range((self.strip - 1).bit_length())):
            np.minimum(
                next_cells[gap:],
                next_cells[:-gap] + gap * edit_cost,
                out=next_cells[gap:],
            )
        return next_cells

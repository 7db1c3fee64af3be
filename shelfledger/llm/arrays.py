"""Ragged array utilities: store texts or lists as one flat array plus offsets to vectorize word and byte operations."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Bytes of text per slice. Intermediate arrays are tens of times larger and should fit in the CPU cache.
SLICE_BYTES = 1 << 18

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
NON_SPACE_MASK = np.array([not bytes([byte]).isspace() for byte in range(256)])
WORD_BYTE_MASK = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> RaggedArray:
        return gather_spans(
            self.values,
            self.offsets[indices],
            self.offsets[indices + 1] - self.offsets[indices],
        )

    def as_lists(self) -> pa.Array:
        """Convert to an Arrow list array. Spark has no unsigned types, so uint64 hashes are reinterpreted as int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)

    def as_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def from_row_ids(values: np.ndarray, row_ids: np.ndarray, num_rows: int) -> RaggedArray:
    """Build a ragged array from values that are already sorted by row ID."""
    return RaggedArray(
        values, lengths_to_offsets(np.bincount(row_ids, minlength=num_rows))
    )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def gather_spans(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> RaggedArray:
    return RaggedArray(
        values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    np.not_equal(columns[0][1:], columns[0][:-1], out=is_run_start[1:])
    for column in columns[1:]:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each with a total weight below `limit` when its last row is excluded."""
    starts, lengths = find_runs(lengths_to_offsets(weights)[:-1] // limit)
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def find(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return the index in `sorted_keys` of each key in `wanted`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(wanted), -1)
    indices = np.searchsorted(sorted_keys, wanted).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == wanted, indices, -1)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the stable sort order of 64-bit hashes, several times faster than a direct `argsort`.

    The low bits of each hash are replaced with its index, so a plain sort gives a nearly sorted order for the final pass.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed_keys = hashes.view(np.uint64) & ~index_mask | np.arange(
        len(hashes), dtype=np.uint64
    )
    order = (np.sort(packed_keys) & index_mask).view(np.int64)
    return order[np.argsort(hashes.view(np.uint64)[order], kind="stable")]


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def hash_to_bucket(hashes: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Map hashes to bucket IDs in `[0, num_buckets)`, preserving their sort order."""
    return ((hashes >> 32) * np.asarray(num_buckets).astype(np.uint64) >> 32).view(
        np.int64
    )


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_ragged_bytes(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Convert a string or binary column to a ragged array of bytes. Nulls become empty rows."""
    column = pc.fill_null(_combine_chunks(column).cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_strings(column: pa.Array) -> list[str]:
    """Decode a string column to Python strings. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in column.cast(pa.large_binary()).to_pylist()
    ]


def to_ragged_numbers(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Convert a column of numeric lists to a ragged array. Nulls become empty rows."""
    column = _combine_chunks(column)
    return RaggedArray(
        column.flatten().to_numpy(),
        lengths_to_offsets(pc.fill_null(column.value_lengths(), 0).to_numpy()),
    )


def slice_batches(
    batches: Batches, column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `limit` bytes of text. Individual texts are never split."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
        # Add a fixed per-row overhead to bound the row count of a batch of empty texts.
        yield from (
            batch[row_slice]
            for row_slice in split_by_weight(sizes.astype(np.int64) + 64, limit)
        )
    release_unused_memory()


def release_unused_memory() -> None:
    """Release unused memory to the OS. Spark reuses Python workers, and an idle one would otherwise retain its peak memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def with_memory_release(
    func: Callable[[pa.Table], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    """Wrap an `applyInArrow` function to call `release_unused_memory` after each group."""

    def wrapper(group: pa.Table) -> pa.Table:
        result = func(group)
        release_unused_memory()
        return result

    return wrapper


def translate_bytes(data: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    """Map bytes through a table of 256 bytes or flags into a read-only array. Indexing would first upcast each byte to 64 bits."""
    return np.frombuffer(
        data.tobytes().translate(lookup_table.tobytes()), lookup_table.dtype
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    windows = sliding_uint64(data)
    hash_sums = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    # Most words fit in the first 8-byte block, so only longer spans need further blocks.
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    block_offsets = concat_ranges(1, extra_block_counts) * 8
    blocks = windows[np.repeat(starts[long_spans], extra_block_counts) + block_offsets]
    blocks &= _LOW_BYTE_MASKS[
        np.minimum(
            np.repeat(lengths[long_spans], extra_block_counts) - block_offsets, 8
        )
    ]
    np.add.at(
        hash_sums,
        np.repeat(long_spans, extra_block_counts),
        mix64(blocks + block_offsets.view(np.uint64) * GOLDEN_RATIO_64),
    )
    return mix64(hash_sums + lengths.view(np.uint64))


def find_word_spans(
    texts: RaggedArray, word_byte_mask: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return word start offsets per text and a flat array of word lengths. A word is a run of bytes set in `word_byte_mask`."""
    is_word_byte = translate_bytes(texts.values, word_byte_mask)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    return (
        RaggedArray(starts, np.searchsorted(starts, texts.offsets)),
        inclusive_ends - starts + 1,
    )


def hash_words(texts: RaggedArray, word_byte_mask: np.ndarray) -> RaggedArray:
    """Hash every word of each text after lowercasing ASCII letters."""
    starts, lengths = find_word_spans(texts, word_byte_mask)
    return RaggedArray(
        hash_spans(translate_bytes(texts.values, ASCII_LOWER), starts.values, lengths),
        starts.offsets,
    )

"""Track string state and bracket depth across blocks of JSON text, for `documents`. Values are not parsed here.

These functions operate on Arrow batches and are pickled by value, so executors do not need this package installed.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

# Depth 1 is the top level of a document; depth 2 is the contents of its nested arrays and objects.
MAX_SPLIT_DEPTH = 2

_QUOTE = ord('"')
_IS_STRUCTURAL_CHAR = np.isin(np.arange(256), list(b'"[]{},'))
_DEPTH_DELTA = np.isin(np.arange(256), list(b"[{")).astype(np.int64) - np.isin(
    np.arange(256), list(b"]}")
)

_INITIAL_SCAN_STATE = {"flipped": False, "depth_outside": 0, "depth_inside": 0}


def gather_blocks(
    batches: Batches, layout: pa.Schema, block_bytes: int, several: bool
) -> Iterator[pa.RecordBatch]:
    """Concatenate each file split's pieces into blocks tagged with their starting scan state, then emit a totals row.

    A task cannot know whether its split begins inside a string, so it tracks the depth for both cases. Depth and
    quote parity are reset for each document that begins in the split.
    """
    for (path, size, split), chunks in groupby(
        _iter_split_chunks(batches), lambda chunk: chunk[0]
    ):
        state = {
            "file_path": path,
            "file_size": size,
            "split": split,
            "offset": 0,
            "documents": 0,
            **_INITIAL_SCAN_STATE,
        }
        for chunk_index, (_, text) in enumerate(chunks):
            is_file_start = split == chunk_index == 0
            text = text if is_file_start else b"," + text
            doc_starts = {
                *[0] * is_file_start,
                *(_find_document_starts(text, path) if several else ()),
            }
            rows = []
            for start, end in pairwise(
                [
                    *sorted({0, *doc_starts, *_find_block_starts(text, block_bytes)}),
                    len(text),
                ]
            ):
                if start in doc_starts:
                    state.update(_INITIAL_SCAN_STATE, documents=state["documents"] + 1)
                rows.append({**state, "text": text[start:end]})
                _advance_scan_state(state, text[start:end])
            yield pa.RecordBatch.from_pylist(rows, layout)
        yield pa.RecordBatch.from_pylist([state], layout)


def cut_blocks(batches: Batches, layout: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Split blocks with a resolved scan state into fragments at every bracket and comma up to `MAX_SPLIT_DEPTH`.

    Each fragment has its surrounding delimiters (`lead` and `trail`), its `start` offset and `depth`, and the
    `container` most recently opened at the maximum depth. Values that come from another block are null.
    """
    for block in (row for batch in batches for row in batch.to_pylist()):
        text, offset = block["text"], block["offset"]
        positions, chars, parity, _ = _find_structural_chars(text)
        positions, chars = (
            positions[parity == block["in_string"]],
            chars[parity == block["in_string"]],
        )
        deltas = _DEPTH_DELTA[chars]
        depths = block["depth"] + np.cumsum(deltas)
        mask = np.maximum(depths, depths - deltas) <= MAX_SPLIT_DEPTH
        positions, depths, chars = (
            positions[mask].tolist(),
            depths[mask].tolist(),
            list(chars[mask].tobytes().decode()),
        )
        containers = [None]
        for pos, depth, char in zip(positions, depths, chars):
            containers.append(
                (offset + pos + 1, char)
                if depth == MAX_SPLIT_DEPTH and char in "[{"
                else containers[-1]
            )
        columns = {
            **{
                name: [block[name]] * len(containers)
                for name in ("file_path", "line_no", "offset")
            },
            "start": [None, *(offset + pos + 1 for pos in positions)],
            "depth": [None, *depths],
            "container": containers,
            "lead": [None, *chars],
            "text": [
                text[left + 1 : right]
                for left, right in pairwise([-1, *positions, len(text)])
            ],
            "trail": [*chars, None],
        }
        yield pa.RecordBatch.from_pydict(columns, layout)


def _iter_split_chunks(batches: Batches) -> Iterator[tuple[tuple, bytes]]:
    """Yield the split key and comma-joined text for each run of consecutive pieces from the same file split."""
    for batch in filter(len, batches):
        key_columns = [batch[name] for name in ("file_path", "file_size", "split")]
        key_changes = [
            pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            for column in key_columns
        ]
        bounds = [
            0,
            *(np.flatnonzero(np.any(key_changes, axis=0)) + 1).tolist(),
            len(batch),
        ]
        texts = pc.binary_join(
            pa.ListArray.from_arrays(bounds, batch["piece"].cast(pa.binary())), b","
        )
        yield from zip(
            (
                tuple(column[row].as_py() for column in key_columns)
                for row in bounds[:-1]
            ),
            texts.to_pylist(),
        )


def _find_block_starts(text: bytes, block_bytes: int) -> Iterator[int]:
    """Yield block start offsets at commas, which never fall inside an escape sequence or a multi-byte character."""
    start = 0
    while (start := text.find(b",", start + block_bytes)) > 0:
        yield start


def _find_document_starts(text: bytes, path: str) -> Iterator[int]:
    """Yield the offsets at which new documents start.

    In JSON Lines files, every line is a document. Otherwise, a `{` at the start of a line begins a new document
    unless it follows an opening bracket, a comma or a colon, the only places a nested object can appear.
    """
    if path.endswith(".jsonl"):
        yield from (match.end() for match in re.finditer(b"\n", text))
        return
    for prev_start, start in pairwise(
        [0, *(match.start() + 1 for match in re.finditer(rb"\n\{", text))]
    ):
        if text[prev_start:start].rstrip()[-1:] not in b"[,:":
            yield start


def _find_structural_chars(
    text: bytes,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
    """Return the positions and byte values of all brackets and commas, the quote parity at each, and the total parity."""
    masked = np.frombuffer(
        text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    positions = np.flatnonzero(_IS_STRUCTURAL_CHAR[masked])
    quotes = masked[positions] == _QUOTE
    return (
        positions[~quotes],
        masked[positions[~quotes]],
        np.cumsum(quotes)[~quotes] % 2 == 1,
        bool(quotes.sum() % 2),
    )


def _advance_scan_state(state: dict, text: bytes) -> None:
    _, chars, parity, total_parity = _find_structural_chars(text)
    deltas = _DEPTH_DELTA[chars]
    matches_initial_state = parity == state["flipped"]
    state["depth_outside"] += int(deltas[matches_initial_state].sum())
    state["depth_inside"] += int(deltas[~matches_initial_state].sum())
    state["flipped"] ^= total_parity
    state["offset"] += len(text)

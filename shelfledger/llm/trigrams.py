"""Trigram inverted index and translation of regular expressions into Boolean trigram queries (based on Cox 2012).

A trigram is three UTF-8 bytes with ASCII letters lowercased. Queries act as a prefilter with no false negatives:
every text that matches the regex also satisfies its query. Patterns are parsed with Python's own regex parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from re import _parser
from typing import NamedTuple

import numpy as np

from shelfledger.llm.arrays import (
    ASCII_LOWER,
    RaggedArray,
    find,
    sliding_uint64,
    lengths_to_offsets,
    run_start_mask,
    find_runs,
    translate_bytes,
)

# Either a single trigram or an (operator, subqueries) pair.
Query = bytes | tuple[str, frozenset]

MATCH_ALL: Query = ("and", frozenset())

# Maximum number of exact strings to enumerate for a subexpression.
_MAX_EXACT_SET_SIZE = 16

_REPEAT_OPCODES = (_parser.MAX_REPEAT, _parser.MIN_REPEAT, _parser.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPCODES = (_parser.AT, _parser.ASSERT, _parser.ASSERT_NOT)


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a pattern matched with `re.ASCII`. Returns `MATCH_ALL` if no trigram is required."""
    return _as_query(_analyse(_parser.parse(pattern, re.ASCII)))


class Run(NamedTuple):
    """A run of `length` bytes, all flagged in `members`. Used to prefilter when a pattern has no selective trigram."""

    length: int
    members: bytes

    def occurs_in(self, text: np.ndarray) -> bool:
        return not self.length or b"\1" * self.length in text.tobytes().translate(
            self.members
        )


def find_required_run(pattern: str) -> Run:
    """Return the longest run of a small ASCII character class that every match must contain. The run may be empty."""
    length, members = 0, set()
    for opcode, args in _parser.parse(pattern, re.ASCII):
        if opcode in _REPEAT_OPCODES and args[0] > length:
            match_info = _analyse(args[2])
            if isinstance(match_info, set) and all(
                len(text) == 1 for text in match_info
            ):
                length, members = args[0], match_info
    return Run(length, bytes(bytes([byte]).lower() in members for byte in range(256)))


def _combine(operator: str, queries: Iterable[Query]) -> Query:
    operands = set()
    for query in queries:
        operands |= (
            query[1] if isinstance(query, tuple) and query[0] == operator else {query}
        )
    if operator == "or" and MATCH_ALL in operands:
        return MATCH_ALL
    return operands.pop() if len(operands) == 1 else (operator, frozenset(operands))


def _as_query(known: set[bytes] | Query) -> Query:
    if not isinstance(known, set):
        return known
    return _combine(
        "or",
        (
            _combine("and", (text[i : i + 3] for i in range(len(text) - 2)))
            for text in known
        ),
    )


def _analyse(elements: Iterable[tuple]) -> set[bytes] | Query:
    """Return the exact set of strings a sequence of regex elements can match if it is small, otherwise a query."""
    exact_set, conjuncts = {b""}, []
    for element in elements:
        match_info = _analyse_element(*element)
        if not isinstance(match_info, set):
            conjuncts, exact_set = [*conjuncts, exact_set, match_info], {b""}
        elif len(exact_set) * len(match_info) > _MAX_EXACT_SET_SIZE:
            conjuncts, exact_set = [*conjuncts, exact_set], match_info
        else:
            exact_set = {
                prefix + suffix for prefix in exact_set for suffix in match_info
            }
    return (
        _combine("and", map(_as_query, [*conjuncts, exact_set]))
        if conjuncts
        else exact_set
    )


def _analyse_element(opcode: object, args: object) -> set[bytes] | Query:
    if opcode is _parser.LITERAL:
        return {chr(args).encode(errors="surrogatepass").lower()}
    if opcode is _parser.RANGE and args[1] - args[0] < _MAX_EXACT_SET_SIZE:
        return _analyse_alternation(
            [
                _analyse_element(_parser.LITERAL, code_point)
                for code_point in range(args[0], args[1] + 1)
            ]
        )
    if opcode is _parser.IN:
        return _analyse_alternation([_analyse_element(*member) for member in args])
    if opcode is _parser.BRANCH:
        return _analyse_alternation([_analyse(branch) for branch in args[1]])
    # Skip groups with the Unicode flag, where case folding could extend beyond ASCII letters.
    if opcode is _parser.SUBPATTERN and not args[1] & re.UNICODE:
        return _analyse(args[-1])
    if opcode in _REPEAT_OPCODES:
        min_count, max_count, body = args
        if (min_count, max_count) == (0, 1):
            return _analyse_alternation([{b""}, _analyse(body)])
        required = _analyse(list(body) * min(min_count, _MAX_EXACT_SET_SIZE))
        return (
            required
            if min_count == max_count <= _MAX_EXACT_SET_SIZE
            else _as_query(required)
        )
    return {b""} if opcode in _ZERO_WIDTH_OPCODES else MATCH_ALL


def _analyse_alternation(alternatives: list[set[bytes] | Query]) -> set[bytes] | Query:
    if (
        all(isinstance(match_info, set) for match_info in alternatives)
        and len(set().union(*alternatives)) <= _MAX_EXACT_SET_SIZE
    ):
        return set().union(*alternatives)
    return _combine("or", map(_as_query, alternatives))


class TrigramIndex(NamedTuple):
    """Inverted index of sorted trigrams, each with a sorted posting list of the indices of texts that contain it."""

    trigrams: np.ndarray
    postings: RaggedArray
    texts: int

    @classmethod
    def of(cls, texts: RaggedArray) -> TrigramIndex:
        num_texts = len(texts.lengths)
        row_ids = texts.owners
        trigrams = (
            sliding_uint64(translate_bytes(texts.values, ASCII_LOWER)) & 0xFFFFFF
        ).view(np.int64)
        packed_keys = np.sort(
            (trigrams << 32 | row_ids)[:-2][row_ids[:-2] == row_ids[2:]]
        )
        packed_keys = packed_keys[run_start_mask(packed_keys)]
        starts, lengths = find_runs(packed_keys >> 32)
        postings = RaggedArray(
            packed_keys.astype(np.int32), lengths_to_offsets(lengths)
        )
        return cls((packed_keys[starts] >> 32).astype(np.int32), postings, num_texts)

    def search(self, query: Query) -> np.ndarray:
        """Return the indices of matching texts. An AND intersects postings shortest first and exits early on an empty one."""
        if query == MATCH_ALL:
            return np.arange(self.texts)
        if isinstance(query, bytes):
            [trigram_idx] = find(
                self.trigrams, np.array([int.from_bytes(query, "little")], np.int32)
            )
            return (
                self.postings.row(trigram_idx)
                if trigram_idx >= 0
                else self.postings.values[:0]
            )
        (operator, operands), posting_lists = query, []
        for row_ids in map(self.search, operands):
            if len(row_ids):
                posting_lists.append(row_ids)
            elif operator == "and":
                return row_ids
        if not posting_lists:
            return self.postings.values[:0]
        return reduce(
            np.intersect1d if operator == "and" else np.union1d,
            sorted(posting_lists, key=len),
        )

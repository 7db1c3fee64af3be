"""Credential detection and redaction using a trigram index.

The index is partitioned by document: each row is a *segment* of a few hundred kilobytes of text and its postings.
No shuffle is needed, posting lists do not grow with the corpus, and a stored index can be reused with new rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import ArrayType, StructType

from shelfledger.llm.arrays import (
    Batches,
    RaggedArray,
    decode_strings,
    slice_batches,
    to_ragged_bytes,
)
from shelfledger.llm.trigrams import (
    TrigramIndex,
    Query,
    Run,
    build_trigram_query,
    find_required_run,
)


class Rule(NamedTuple):
    """A regex rule for one kind of secret.

    Selects leftmost, non-overlapping matches of `pattern`, in ASCII mode, whose capture `group` has at least
    `min_chars` characters.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Match a private key through its END line, regardless of content. If that line is missing, match the headers and
# Base64 lines, the last of which may be short. Line breaks and slashes may be escaped, as inside a JSON string.
_BREAK = r"(?:\s|\\++[nr])++"
_BASE64 = r"(?:[A-Za-z0-9+/=]|\\/)"
_COMPLETE_KEY_BODY = r"(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,32}-----"
_KEY_HEADER = rf"{_BREAK}(?:Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]*+"
_TRUNCATED_KEY_BODY = rf"""(?:{_KEY_HEADER})*+(?:(?:{_BREAK})?{_BASE64}{{16,}}+)++(?:{_BREAK}{_BASE64}++(?![^\r\n\\"']))?"""

# Credentials in publicly documented formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----(?:{_COMPLETE_KEY_BODY}|{_TRUNCATED_KEY_BODY})?",
    ),
    Rule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]{1,128}:[^\s/@]{3,256}@"),
)

PLACEHOLDER = "[REDACTED]"

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_INDEX_COLUMNS = ("trigrams", "postings", "offsets")


def build_index(docs: DataFrame) -> DataFrame:
    """Index the `text` column of `docs`, returning one row per segment with its full `rows` and inverted index."""
    rows = docs.selectExpr("text", "struct(*) as row")
    schema = StructType().add("rows", ArrayType(rows.schema["row"].dataType))
    for name in _INDEX_COLUMNS:
        schema.add(name, "binary")
    return rows.mapInArrow(_index_segments, schema)


def search_index(
    index: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Return each indexed `row` as a struct, with its matched `spans` and `redacted` text (null if nothing matched).

    A rule's regex only runs on texts that pass two prefilters: its trigram query, if it has one,
    and a check for the longest run of characters that the pattern requires.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    runs = [find_required_run(rule.pattern) for rule in rules]
    schema = (
        StructType()
        .add("row", index.schema["rows"].dataType.elementType)
        .add("spans", ArrayType.fromDDL(_SPANS_SCHEMA))
    )
    search = partial(
        _search_segments,
        rules=rules,
        queries=queries,
        runs=runs,
        placeholder=placeholder,
    )
    return index.mapInArrow(search, schema.add("redacted", "string"))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """For each row of (`doc_id`, `text`), return `doc_id` and the `spans` of full matches, sorted by start, then rule.

    A span has a `kind`, a `start` and an exclusive `end` in code points; spans of different kinds may overlap.
    A null or empty text has no spans. Rows are searched independently, so null and duplicate ids are preserved.
    Texts are never truncated, and empty input gives empty output.
    """
    results = search_index(build_index(docs.select("doc_id", "text")), rules)
    return results.select("row.doc_id", "spans")


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret in `text` with `placeholder`, preserving all rows and columns.

    Overlapping spans share a single placeholder. A null text stays null.
    """
    results = search_index(build_index(docs), rules, placeholder)
    return results.select(
        col("row").withField("text", coalesce("redacted", "row.text")).alias("row")
    ).select("row.*")


def _index_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
    for segment in slice_batches(batches):
        index = TrigramIndex.of(to_ragged_bytes(segment["text"]))
        serialized = [
            [values.astype("<i4").tobytes()]
            for values in (index.trigrams, *index.postings)
        ]
        rows = pa.ListArray.from_arrays([0, len(segment)], segment["row"])
        yield pa.record_batch({"rows": rows, **dict(zip(_INDEX_COLUMNS, serialized))})


def _search_segments(
    batches: Batches,
    rules: Sequence[Rule],
    queries: Sequence[Query],
    runs: Sequence[Run],
    placeholder: str,
) -> Iterator[pa.RecordBatch]:
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    )
    for segment in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        rows = segment["rows"].flatten()
        trigrams, *postings = (
            np.frombuffer(segment[name][0].as_buffer(), "<i4")
            for name in _INDEX_COLUMNS
        )
        index = TrigramIndex(trigrams, RaggedArray(*postings), len(rows))
        texts, encoded = decode_strings(rows.field("text")), to_ragged_bytes(
            rows.field("text")
        )
        spans = [[] for _ in texts]
        for rule, pattern, query, run in zip(rules, patterns, queries, runs):
            for candidate in index.search(query).tolist():
                if not run.occurs_in(encoded.row(candidate)):
                    continue
                for match in pattern.finditer(texts[candidate]):
                    if len(match[rule.group] or "") >= rule.min_chars:
                        spans[candidate].append((rule.kind, *match.span()))
        sorted_spans = [
            sorted(row_spans, key=lambda span: span[1]) for row_spans in spans
        ]
        redacted = pa.array(
            map(partial(_redact_spans, placeholder=placeholder), texts, sorted_spans),
            pa.string(),
        )
        yield pa.record_batch(
            {
                "row": rows,
                "spans": pa.array(sorted_spans, spans_type),
                "redacted": redacted,
            }
        )


def _redact_spans(
    text: str, spans: list[tuple[str, int, int]], placeholder: str
) -> str | None:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*parts, text[cursor:]]) if spans else None

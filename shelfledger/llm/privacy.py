"""Redact personal data (PII), along with the quasi-identifiers that could re-identify it after masking.

Masking an address is of little use if the surname beside it occurs nowhere else. How much a term t discloses about
an entity c is estimated from the corpus, following Sánchez and Batet's C-sanitised model (2016):

    disclosure(c, t) = PMI(c; t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c)

The score is 0 for a term that is independent of the entity, and 1 for a term that never occurs without it. A term at
or above the threshold is replaced by its first generalisation that scores below it, or removed if there is none.

Counts cover every document. Texts are scanned twice and never shuffled: once for entities and their context words,
and once for the document frequencies of all terms, which each task pre-aggregates before the shuffle.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, expr, first, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfledger.llm import identifiers
from shelfledger.llm.arrays import Batches, decode_strings, slice_batches
from shelfledger.llm.corpus import documents, checkpoint_to_storage, text_digest
from shelfledger.operators.joins import listed, lookup
from shelfledger.session import release

BASE_KINDS = tuple(identifiers.PII_DETECTORS)

# Number of distinct terms a task buffers before flushing its partial counts. Affects only speed and memory.
HELD_TERMS = 300_000

_WORD = re.compile(r"\w+")
_FINDINGS_SCHEMA = """
    doc_id long,
    digest binary,
    spans array<struct<kind: string, start: int, end: int, replacement: string>>,
    entities array<long>,
    nearby array<struct<terms: array<string>, entities: array<long>, places: array<struct<start: int, end: int>>>>"""


@dataclass(frozen=True)
class PrivacyPolicy:
    """Configuration for which entities to protect and how strictly.

    Entities are e-mail and IP addresses, card and phone numbers, and any `protected_words`. A word *co-occurs* with
    an entity if it is inside a mention or within `window_words` of one. It is sanitised if its disclosure is at least
    `max_disclosure` and it co-occurs in at least `min_texts` distinct texts. Duplicate texts add no evidence, and
    without this minimum any rare word would appear to disclose an entity that is mentioned once.

    Words are generalised one level at a time using the `broader` taxonomy. A word not in the taxonomy is truncated to
    each length in `prefix_chars` in turn, so 90210 becomes 9021* or 90*. Words must be supplied in lower case, and
    are compared in lower case.
    """

    max_disclosure: float = 0.9
    min_texts: int = 3
    window_words: int = 10
    prefix_chars: tuple[int, ...] = (4, 2)
    protected_words: frozenset[str] = frozenset()
    broader: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not 0 < self.max_disclosure <= 1:
            raise ValueError(
                "disclosure is a share of an entity's information, above 0 and at most 1"
            )

    def terms(self, word: str) -> list[str]:
        """Return the word and its generalisations, most specific first."""
        if word not in self.broader:
            return [
                word,
                *(
                    f"{word[:length]}*"
                    for length in self.prefix_chars
                    if len(word) > length
                ),
            ]
        chain = [word]
        while (parent := self.broader.get(chain[-1], word)) not in chain:
            chain.append(parent)
        return chain

    def all_terms(self, words: set[str]) -> set[str]:
        """Return the union of `terms` over all the given words."""
        taxonomy_words = self.broader.keys() & words
        other_words = words - taxonomy_words
        prefixes = (
            {word[:length] + "*" for word in other_words if len(word) > length}
            for length in self.prefix_chars
        )
        return words.union(*prefixes, *map(self.terms, taxonomy_words))


def entity_id(kind: str, mention: str) -> int:
    """Hash a mention to the entity id used by `compute_disclosures`, so the report can omit the raw value."""
    entity_key = f"{kind}:{identifiers.normalize_identifier(kind, mention)}"
    return int.from_bytes(
        hashlib.blake2b(entity_key.encode(), digest_size=8).digest(), signed=True
    )


def compute_disclosures(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return the `disclosure` and row counts for each (`entity`, `term`) pair that co-occurs in at least `min_texts` texts."""
    findings = _extract_findings(docs, policy)
    return _score_disclosures(
        docs, findings.count(), _deduplicate_findings(findings), policy
    )


def find_personal_data(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return `doc_id` and the `spans` to redact for each (`doc_id`, `text`) row, ordered by kind and then by start.

    The kinds are email, ip, card and phone, then 'listed' for protected words, then 'generalised' and 'removed' for
    every unmasked occurrence of a word that discloses a nearby entity. A span has a `start` and an exclusive
    `end` in code points, and a `replacement`. Spans of different kinds may overlap.

    Null texts, empty texts and texts without entities have no spans. Texts are scanned in full, regardless of length.
    Null and duplicate ids are preserved, identical texts get identical spans, and empty input gives empty output.
    """
    return _detect_all_spans(docs, policy).select("doc_id", "spans")


def sanitise(docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()) -> DataFrame:
    """Replace the spans from `find_personal_data` in `text`, preserving all rows and columns. Null text stays null.

    Overlapping spans are merged and use the first span's replacement.
    """

    @arrow_udf("string")
    def redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_replace_spans, decode_strings(texts), spans.to_pylist()), pa.string()
        )

    detected = _detect_all_spans(docs, policy).where("digest is not null")
    spans_by_digest = detected.groupBy("digest").agg(first("spans").alias("spans"))
    rows = lookup(
        docs.select(text_digest(), struct("*").alias("row")), spans_by_digest, "digest"
    )
    # Send only the texts that need redaction to the Python UDF.
    text = coalesce(
        redact_texts(expr("nvl2(spans, row.text, null)"), "spans"), "row.text"
    )
    return rows.select(col("row").withField("text", text).alias("row")).select("row.*")


def _detect_all_spans(docs: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    findings = _extract_findings(docs, policy)
    unique_findings = _deduplicate_findings(findings)
    disclosures = _score_disclosures(docs, findings.count(), unique_findings, policy)
    context_spans = checkpoint_to_storage(
        _build_replacement_spans(
            unique_findings,
            disclosures.where(col("disclosure") >= policy.max_disclosure),
        )
    )
    release(unique_findings)
    # Most documents have no entity, and bypass the join.
    joined = lookup(findings.where("digest is not null"), context_spans, "digest")
    spans = joined.selectExpr(
        "doc_id", "digest", "nvl2(added, concat(spans, added), spans) as spans"
    )
    return spans.unionByName(findings.where("digest is null").select(spans.columns))


def _extract_findings(docs: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Extract each row's mention `spans`, `entities` and `nearby` words. `digest` is null for texts without mentions."""
    schema = StructType.fromDDL(_FINDINGS_SCHEMA)
    return checkpoint_to_storage(
        documents(docs).mapInArrow(
            partial(_scan_batches, policy=policy, layout=to_arrow_schema(schema)),
            schema,
        )
    )


def _deduplicate_findings(findings: DataFrame) -> DataFrame:
    first_values = [first(name).alias(name) for name in ("entities", "nearby")]
    return checkpoint_to_storage(
        findings.where("digest is not null")
        .groupBy("digest")
        .agg(count("*").alias("copies"), *first_values)
    )


def _entity_cooccurrences(unique_findings: DataFrame) -> DataFrame:
    """Return one row per text, `word`, co-occurring `entity` and generalisation `level`."""
    words = unique_findings.selectExpr("digest", "copies", "inline(nearby)")
    word_entities = words.selectExpr(
        "digest", "copies", "terms", "explode(entities) as entity"
    )
    return word_entities.selectExpr(
        "digest",
        "copies",
        "entity",
        "terms[0] as word",
        "posexplode(terms) as (level, term)",
    )


def _score_disclosures(
    docs: DataFrame, rows: int, unique_findings: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    pair_counts = (
        _entity_cooccurrences(unique_findings)
        .select("digest", "copies", "entity", "term")
        .distinct()
        .groupBy("entity", "term")
        .agg(count("*").alias("texts"), F.sum("copies").alias("joint_rows"))
        .where(col("texts") >= policy.min_texts)
    )
    mentions = unique_findings.selectExpr("explode(entities) as entity", "copies")
    entity_counts = mentions.groupBy("entity").agg(F.sum("copies").alias("entity_rows"))
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_terms, policy=policy), "term string, rows long"
    )
    term_counts = partial_counts.groupBy("term").agg(F.sum("rows").alias("term_rows"))
    # This form gives exactly 1 for a term that never occurs without the entity.
    # An entity present in every row carries no information, so it scores 0.
    disclosure_expr = f"coalesce(1 - try_divide(ln(term_rows / joint_rows), ln({rows:d} / entity_rows)), 0)"
    return lookup(
        lookup(pair_counts, entity_counts, "entity"), term_counts, "term"
    ).selectExpr(
        "entity",
        "term",
        f"{disclosure_expr} as disclosure",
        "texts",
        "joint_rows",
        "entity_rows",
        "term_rows",
    )


def _build_replacement_spans(
    unique_findings: DataFrame, unsafe_pairs: DataFrame
) -> DataFrame:
    """For each text with words that disclose an entity, return their replacement spans in the `added` column."""
    terms_by_word = listed(
        _entity_cooccurrences(unique_findings), unsafe_pairs, ["entity", "term"]
    ).groupBy("digest", "word")
    unsafe_words = terms_by_word.agg(
        F.min("level").alias("lowest"), F.max("level").alias("highest")
    ).where("lowest = 0")
    words = unique_findings.selectExpr("digest", "inline(nearby)").withColumn(
        "word", expr("terms[0]")
    )
    occurrences = words.join(unsafe_words, ["digest", "word"]).selectExpr(
        "digest", "get(terms, highest + 1) as safe", "inline(places)"
    )
    span_expr = "struct(nvl2(safe, 'generalised', 'removed') as kind, start, end, nvl(safe, '[REMOVED]') as replacement)"
    return occurrences.groupBy("digest").agg(
        expr(f"sort_array(collect_list({span_expr})) as added")
    )


def _scan_batches(
    batches: Batches, policy: PrivacyPolicy, layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        rows = []
        for doc_id, raw_text, text in zip(
            batch["doc_id"].to_pylist(), batch["text"], decode_strings(batch["text"])
        ):
            rows.append(
                row := {"doc_id": doc_id, "spans": _find_mentions(text, policy)}
            )
            if row["spans"]:
                digest = hashlib.sha256(raw_text.as_buffer()).digest()
                row.update(
                    _extract_entity_context(text, row["spans"], policy), digest=digest
                )
        yield pa.RecordBatch.from_pylist(rows, layout)


def _find_mentions(text: str, policy: PrivacyPolicy) -> list[tuple]:
    spans_by_kind = {
        kind: detect(text) for kind, detect in identifiers.PII_DETECTORS.items()
    }
    if policy.protected_words:
        spans_by_kind["listed"] = (
            word.span()
            for word in _WORD.finditer(text)
            if word[0].lower() in policy.protected_words
        )
    return [
        (kind, *span, f"[{kind.upper()}]")
        for kind, spans in spans_by_kind.items()
        for span in spans
    ]


def _extract_entity_context(
    text: str, mentions: list[tuple], policy: PrivacyPolicy
) -> dict[str, list]:
    """Return a text's entities and, for each context word, its terms, co-occurring entities and unmasked spans."""
    spans = [word.span() for word in _WORD.finditer(text)]
    words = [text[start:end].lower() for start, end in spans]
    entities = set()
    entities_by_word = defaultdict(set)
    masked_spans = set()
    for kind, start, end, _ in mentions:
        entities.add(entity := entity_id(kind, text[start:end]))
        start_idx = bisect_right(spans, start, key=lambda span: span[1])
        end_idx = bisect_left(spans, end, key=lambda span: span[0])
        masked_spans.update(
            span
            for span in spans[start_idx:end_idx]
            if start <= span[0] and span[1] <= end
        )
        for word in words[
            max(0, start_idx - policy.window_words) : end_idx + policy.window_words
        ]:
            entities_by_word[word].add(entity)
    spans_by_word = {word: [] for word in entities_by_word}
    for word, span in zip(words, spans):
        if word in spans_by_word and span not in masked_spans:
            spans_by_word[word].append(span)
    nearby = [
        (policy.terms(word), sorted(entities_by_word[word]), spans_by_word[word])
        for word in entities_by_word
    ]
    return {"entities": sorted(entities), "nearby": nearby}


def _count_terms(batches: Batches, policy: PrivacyPolicy) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies: the number of rows containing each term."""
    counts = Counter()

    def flush_counts() -> pa.RecordBatch:
        columns = {
            "term": pa.array(list(counts), pa.string()),
            "rows": pa.array(list(counts.values()), pa.int64()),
        }
        counts.clear()
        return pa.record_batch(columns)

    for batch in slice_batches(batches):
        for text in decode_strings(batch["text"]):
            counts.update(policy.all_terms(set(map(str.lower, _WORD.findall(text)))))
        if len(counts) >= HELD_TERMS:
            yield flush_counts()
    yield flush_counts()


def _replace_spans(text: str, spans: list[dict] | None) -> str | None:
    pieces, cursor = [], 0
    for span in sorted(spans or [], key=lambda span: span["start"]):
        if span["start"] >= cursor:
            pieces += [text[cursor : span["start"]], span["replacement"]]
        cursor = max(cursor, span["end"])
    return "".join([*pieces, text[cursor:]]) if spans else None

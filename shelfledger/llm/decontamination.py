"""Detect benchmark items in a corpus, including reformatted, lightly edited or partially quoted copies.

Items are indexed in blocks of bounded size. If the benchmark fits in one block, it is broadcast and the corpus is
searched without a shuffle. Otherwise the corpus is hash-partitioned into shards, and each shard is searched one
item block at a time. In both cases the number of corpus scans is independent of the number of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, pmod, sequence
from pyspark.sql.types import StructType

from shelfledger.llm import arrays, qgrams
from shelfledger.llm.arrays import Batches
from shelfledger.llm.corpus import documents, total
from shelfledger.session import get_shuffle_partitions

_MATCH_SCHEMA = (
    "doc_id long, item_id long, start long, end long, passages long, edits long"
)
_MATCH_COLUMNS = ("row", "item_id", "start", "end", "passages", "edits")
_SPACE = ord(" ")

# Below this shard size, the cost of rebuilding the item index outweighs the gain from another shard.
_SMALL_SHARD_BYTES = 4 << 20

# Maps normalized texts to `_MATCH_COLUMNS`. Item ids are indices into the block; offsets refer to the normalized texts.
MatchFinder = Callable[[arrays.RaggedArray], dict[str, np.ndarray]]

# Maps a slice of documents and its matches (dicts keyed by `_MATCH_COLUMNS`) to output batches.
MatchHandler = Callable[[pa.RecordBatch, list[dict]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class MatchConfig:
    """Matching rules for contamination detection.

    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space.
    An item's passages are its sliding windows of `passage_chars` characters (or the whole item, if shorter),
    plus all of its `passage_words`-word n-grams that are shorter than the window.
    A document matches an item if it contains a passage with at most `edit_percent` percent of its characters edited.
    Items shorter than `min_chars` must match exactly on word boundaries, and n-grams that short are skipped. Every item
    with at least one word is searched for, so exclude common phrases such as "yes" from the benchmark.

    `gram_chars`, `block_chars` (item text per index) and `shard_bytes` (document data that a task buffers when
    searching multiple blocks) affect only speed and memory.
    """

    passage_chars: int = 128
    edit_percent: int = 10
    min_chars: int = 32
    gram_chars: int = 8
    block_chars: int = 2_000_000
    passage_words: int = 13
    shard_bytes: int = 64 << 20

    def __post_init__(self):
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if (
            not len(lengths)
            or qgrams.min_shared_qgrams(
                lengths, self.budget(lengths), self.gram_chars
            ).min()
            < 1
        ):
            raise ValueError(
                "these edits could destroy every q-gram of a passage; choose shorter q-grams"
            )
        if self.passage_words < 1:
            raise ValueError("a passage needs at least one word")

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        return lengths * self.edit_percent // 100


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document row (`doc_id`, `text`) and distinct benchmark item (`item_id`, `text`) it matches.

    `start` and `end` (exclusive) are code point offsets spanning the best occurrence of each of the matched `passages`,
    with ties going to the first. The span excludes surrounding spaces and edited ends that extend past an excerpt.
    `edits` is the minimum edit distance among the longest matched passages. Null or empty texts never match. Null and
    duplicate ids pass through. Texts are never truncated, and the result is empty if either input is empty.
    """
    return _search_benchmark(
        documents(docs), benchmark, matching, _emit_matches, _MATCH_SCHEMA
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows whose `text` has no `find_contamination` match, preserving all columns."""
    return _search_benchmark(
        docs,
        benchmark,
        matching,
        _filter_uncontaminated,
        StructType().add("row", docs.schema),
    ).select("row.*")


def _search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig,
    outcome: MatchHandler,
    layout: str | StructType,
) -> DataFrame:
    broadcast = docs.sparkSession.sparkContext.broadcast
    rows = docs.selectExpr("struct(*) as row")
    items = (
        benchmark.selectExpr("cast(item_id as bigint)", "text")
        .filter("text != ''")
        .distinct()
    )
    search_kwargs = {
        "table": broadcast(qgrams.build_normalization_table()),
        "matching": matching,
        "outcome": outcome,
    }
    if total(items, "length(text)") <= matching.block_chars:
        return rows.mapInArrow(
            partial(
                _search_broadcast, items=broadcast(items.toArrow()), **search_kwargs
            ),
            layout,
        )
    return _build_shards(rows, items, matching.shard_bytes).mapInArrow(
        partial(_search_shard, **search_kwargs), layout
    )


def _build_shards(rows: DataFrame, items: DataFrame, shard_bytes: int) -> DataFrame:
    """Build partitions that each contain a subset of the rows followed by all items.

    Hashing the whole row spreads duplicate texts across shards.
    """
    total_bytes = total(rows, "octet_length(cast(row as string))")
    parallelism = min(
        get_shuffle_partitions(rows.sparkSession), total_bytes // _SMALL_SHARD_BYTES
    )
    num_shards = max(1, parallelism, math.ceil(total_bytes / shard_bytes))
    sharded_rows = rows.withColumn(
        "shard", pmod(F.hash(col("row").cast("string")), lit(num_shards))
    )
    replicated_items = items.repartition(num_shards).withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    combined = sharded_rows.unionByName(
        replicated_items, allowMissingColumns=True
    ).repartitionById(num_shards, "shard")
    return combined.sortWithinPartitions(isnull("row"))


def _search_broadcast(
    batches: Batches,
    items: Broadcast,
    table: Broadcast,
    matching: MatchConfig,
    outcome: MatchHandler,
) -> Iterator[pa.RecordBatch]:
    search = _build_searcher(items.value, table.value, matching)
    for docs in _iter_text_slices(batches):
        yield from outcome(docs, search(docs))


def _search_shard(
    batches: Batches, table: Broadcast, matching: MatchConfig, outcome: MatchHandler
) -> Iterator[pa.RecordBatch]:
    """Buffer the documents of a `_build_shards` partition, then index and search for its items one block at a time."""
    batches, buffered = iter(batches), []
    for batch in batches:
        if num_docs := len(batch) - batch["row"].null_count:
            buffered += [(docs, []) for docs in _iter_text_slices([batch[:num_docs]])]
        if num_docs < len(batch):
            batches = chain([batch[num_docs:]], batches)
            break
    for items in _iter_item_blocks(batches, matching.block_chars):
        search = _build_searcher(items, table.value, matching)
        for docs, matches in buffered:
            matches += search(docs)
    for docs, matches in buffered:
        yield from outcome(docs, matches)


def _iter_item_blocks(batches: Batches, block_chars: int) -> Iterator[pa.Table]:
    """Yield items in blocks of about `block_chars` characters, regardless of input batch boundaries."""
    pending = []
    for batch in batches:
        items = pa.Table.from_batches([*pending, batch.select(["item_id", "text"])])
        *full_blocks, last_block = arrays.split_by_weight(
            pc.utf8_length(items["text"]).to_numpy(), block_chars
        )
        yield from (items[block] for block in full_blocks)
        pending = items[last_block].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _iter_text_slices(batches: Batches) -> Iterator[pa.RecordBatch]:
    with_text = (
        pa.record_batch({"row": batch["row"], "text": batch["row"].field("text")})
        for batch in batches
    )
    return arrays.slice_batches(with_text, limit=4 * arrays.SLICE_BYTES)


def _build_searcher(
    items: pa.Table, table: np.ndarray, matching: MatchConfig
) -> Callable[[pa.RecordBatch], list[dict]]:
    """Index a block of items and return a search function whose matches use the original item ids and text offsets."""
    if not len(items):
        return lambda docs: []
    item_ids = items["item_id"].combine_chunks()
    normalized_items = qgrams.normalize_texts(
        [f"{text} " for text in arrays.decode_strings(items["text"].combine_chunks())],
        table,
    )[0]
    finders = [
        finder
        for build in (_build_fuzzy_finder, _build_exact_finder)
        if (finder := build(normalized_items, matching))
    ]

    def search(docs: pa.RecordBatch) -> list[dict]:
        normalized_docs, offset_map = qgrams.normalize_texts(
            arrays.decode_strings(docs["text"]), table
        )
        matches = [
            columns
            for find in finders
            if len((columns := find(normalized_docs))["row"])
        ]
        for columns in matches:
            columns["item_id"] = item_ids.take(columns["item_id"])
            columns["start"], columns["end"] = (
                offset_map[columns["start"]],
                offset_map[columns["end"] - 1] + 1,
            )
        return matches

    return search


def _build_fuzzy_finder(
    items: arrays.RaggedArray, matching: MatchConfig
) -> MatchFinder | None:
    """Build a fuzzy matcher for the items long enough to have passages, or return None if there are none."""
    passages, item_indices = _extract_passages(items, matching)
    if not len(item_indices):
        return None
    index = qgrams.PassageIndex(
        items, matching.budget(passages.lengths), matching.gram_chars, passages
    )
    is_item_prefix = passages.starts == items.offsets[item_indices]
    is_item_suffix = (
        passages.starts + passages.lengths == items.offsets[item_indices + 1] - 1
    )

    def find(normalized_docs: arrays.RaggedArray) -> dict[str, np.ndarray]:
        row, passage, start, end, edits = hits = index.search(normalized_docs)
        group_starts, counts = arrays.find_runs(row, item_indices[passage])
        best = np.lexsort(
            (edits, -passages.lengths[passage], item_indices[passage], row)
        )[group_starts]
        # Passages that overhang an excerpt use their edit budget on surrounding text, which is not part of the quote.
        start_intact, end_intact = index.intact_ends(normalized_docs, hits)
        start = np.where(
            start_intact | is_item_prefix[passage],
            start,
            np.repeat(start[best], counts),
        )
        end = np.where(
            end_intact | is_item_suffix[passage], end, np.repeat(end[best], counts)
        )
        start = start + (normalized_docs.values[start] == _SPACE)
        end = end - (normalized_docs.values[end - 1] == _SPACE)
        span = np.minimum.reduceat(start, group_starts), np.maximum.reduceat(
            end, group_starts
        )
        return dict(
            zip(
                _MATCH_COLUMNS,
                (
                    row[group_starts],
                    item_indices[passage[group_starts]],
                    *span,
                    counts,
                    edits[best],
                ),
            )
        )

    return find


def _build_exact_finder(
    items: arrays.RaggedArray, matching: MatchConfig
) -> MatchFinder | None:
    """Build an exact matcher for short items, padded with spaces to enforce word boundaries, or return None if there are none."""
    short_indices = np.flatnonzero(
        (items.lengths > 0) & (items.lengths <= matching.min_chars)
    )
    if not len(short_indices):
        return None
    chars, offsets = items.take(short_indices)
    padded_items = arrays.RaggedArray(
        np.insert(chars, offsets[:-1], _SPACE), offsets + np.arange(len(offsets))
    )
    index = qgrams.PassageIndex(
        padded_items,
        np.zeros(len(short_indices), np.int64),
        min(matching.gram_chars, padded_items.lengths.min()),
    )

    def find(normalized_docs: arrays.RaggedArray) -> dict[str, np.ndarray]:
        padded_docs = np.insert(
            normalized_docs.values, np.repeat(normalized_docs.offsets, 2)[1:-1], _SPACE
        )
        hits = index.search(
            arrays.RaggedArray(
                padded_docs,
                normalized_docs.offsets + 2 * np.arange(len(normalized_docs.offsets)),
            )
        )
        span = hits.start - 2 * hits.text, hits.end - 2 * hits.text - 2
        return dict(
            zip(
                _MATCH_COLUMNS,
                (
                    hits.text,
                    short_indices[hits.passage],
                    *span,
                    np.ones_like(hits.text),
                    hits.edits,
                ),
            )
        )

    return find


def _extract_passages(
    items: arrays.RaggedArray, matching: MatchConfig
) -> tuple[qgrams.Passages, np.ndarray]:
    """Return the passages and their item indices. Each normalized item must end in a space, which is excluded."""
    item_lengths = items.lengths - 1
    item_indices = items.owners
    window_lengths = np.minimum(item_lengths, matching.passage_chars)
    window_starts = arrays.concat_ranges(
        items.offsets[:-1],
        (item_lengths - window_lengths + 1) * (item_lengths >= matching.min_chars),
    )
    spaces = np.flatnonzero(items.values == _SPACE)
    ngram_ends = spaces[matching.passage_words - 1 :]
    ngram_starts = np.append(0, spaces + 1)[: len(ngram_ends)]
    ngram_items = item_indices[ngram_starts]
    ngram_lengths = ngram_ends - ngram_starts
    is_valid = (
        (ngram_items == item_indices[ngram_ends])
        & (ngram_lengths >= matching.min_chars)
        & (ngram_lengths < window_lengths[ngram_items])
    )
    starts = np.concatenate([window_starts, ngram_starts[is_valid]])
    lengths = np.concatenate(
        [window_lengths[item_indices[window_starts]], ngram_lengths[is_valid]]
    )
    order = np.argsort(starts, kind="stable")
    return qgrams.Passages(starts[order], lengths[order]), item_indices[starts[order]]


def _emit_matches(
    docs: pa.RecordBatch, matches: list[dict]
) -> Iterator[pa.RecordBatch]:
    for columns in matches:
        yield pa.record_batch(
            {"doc_id": docs["row"].field("doc_id").take(columns.pop("row")), **columns}
        )


def _filter_uncontaminated(
    docs: pa.RecordBatch, matches: list[dict]
) -> Iterator[pa.RecordBatch]:
    is_clean = np.ones(len(docs), bool)
    for columns in matches:
        is_clean[columns["row"]] = False
    yield docs.select(["row"]).filter(is_clean)

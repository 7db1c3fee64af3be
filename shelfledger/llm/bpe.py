"""Byte-level BPE encoding and decoding as Spark expressions, for rank files in the tiktoken format.

Text is pre-tokenized into words, and each word is encoded by applying merges to its bytes in rank order. Regex
matching and merging dominate the cost, so each task caches their results: one Arrow stage splits texts at boundaries
that no match can cross and dictionary-encodes the segments, and a second stage reassembles their token ids in text
order. Words are never shuffled or broadcast.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    bit_count,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    crc32,
    expr,
    flatten,
    from_json,
    get,
    instr,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)

from shelfledger.llm import arrays
from shelfledger.llm.corpus import documents
from shelfledger.session import apply_default_settings

Ranks = Mapping[bytes, int]

# Pre-tokenization regex used by the public 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text per task, words a task caches before resetting its cache, and words processed per block.
# These affect only speed and memory usage.
TASK_BYTES = 128 << 20
MAX_CACHED_WORDS = 2_000_000
BLOCK_WORDS = 1_000_000
_MIN_TASK_BYTES = 4 << 20
_SPLIT_BATCH_BYTES = 3 << 20

# Each task runs several Arrow stages, each buffering in both the JVM and Python. Applied only if unset in the session.
ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}

# For short words, a token pair is packed into one integer: its rank, followed by a bitmask of the bytes it spans.
_SHORT_WORD_BYTES = 37
_SPAN_BITS = _SHORT_WORD_BYTES + 1
_SPAN_MASK = (1 << _SPAN_BITS) - 1
_NO_MERGE = 1 << 62

# This byte never occurs in valid UTF-8, so it never takes part in a merge.
_PADDING = b"\xff"

_TOKENS_PER_MAP = 2

# Character classes. Values from `_BLANK` upward are whitespace; nothing is assumed about `_UNKNOWN` characters.
_LETTER, _DIGIT, _SIGN, _APOSTROPHE, _UNKNOWN, _BLANK, _BREAK = range(7)
_CHAR_CLASS_PATTERNS = {
    _LETTER: r"\p{L}",
    _DIGIT: r"\p{N}",
    _SIGN: r"(?!')[\p{P}\p{S}\p{M}]",
    _APOSTROPHE: "'",
    _BLANK: " ",
    _BREAK: r"[\t-\r]",
}

# For each character class, the classes that never follow it within a single match of `SPLIT_PATTERN`.
_BOUNDARY_CLASSES = {
    _LETTER: (_DIGIT, _SIGN, _APOSTROPHE, _BLANK, _BREAK),
    _DIGIT: (_LETTER, _SIGN, _APOSTROPHE, _BLANK, _BREAK),
    _SIGN: (_LETTER, _DIGIT, _BLANK, _BREAK),
    _APOSTROPHE: (_DIGIT, _BLANK, _BREAK),
    _BREAK: (_LETTER, _DIGIT, _SIGN, _APOSTROPHE),
}
_IS_BOUNDARY_PAIR = np.array(
    [pair % 8 in _BOUNDARY_CLASSES.get(pair // 8, ()) for pair in range(256)]
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file. Each line holds a base64-encoded token and its rank, which is also its token id."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, lines))
        }


def encode(
    docs: DataFrame,
    ranks: Ranks,
    *,
    pattern: str = SPLIT_PATTERN,
    remembered_words: int = MAX_CACHED_WORDS,
) -> DataFrame:
    """Tokenize (`doc_id`, `text`) rows, returning `doc_id` and its token `ids`, without special tokens.

    Null or empty text yields no tokens. Rows are encoded independently, so null and duplicate `doc_id` values pass
    through, and empty input yields empty output.
    Ties between pairs are broken leftmost first. Long words are split into chunks that no token can span; the cost
    of a chunk is its length times the number of distinct merges it needs.
    """
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(
            f"a byte-level vocabulary has a token for every byte, but {len(missing)} are missing"
        )
    if max(ranks.values()) >= _NO_MERGE >> _SPAN_BITS:
        raise ValueError(f"ranks must be below {_NO_MERGE >> _SPAN_BITS}")
    spark = apply_default_settings(docs.sparkSession, ARROW_SETTINGS)
    docs = documents(docs)
    partition_sizes = docs.groupBy(spark_partition_id()).agg(
        expr("sum(octet_length(text)) as size")
    )
    total_bytes, num_nonempty = partition_sizes.selectExpr(
        "coalesce(sum(size), 0)", "count(*)"
    ).first()
    num_tasks = max(spark.sparkContext.defaultParallelism, total_bytes // TASK_BYTES)
    # Shuffle the texts only when a few unsplittable input partitions would otherwise leave most cores idle.
    target_partitions = min(num_tasks, total_bytes // _MIN_TASK_BYTES)
    docs = (
        docs.repartition(target_partitions)
        if 2 * num_nonempty < target_partitions
        else docs.coalesce(num_tasks)
    )
    extract_words = partial(
        regexp_extract_all, regexp=lit(_to_java_pattern(spark, pattern)), idx=0
    )
    block_schema = "doc_ids array<long>, word_counts binary, numbers binary, known int, new array<binary>"

    def encode_segment(segment: Column) -> Column:
        return flatten(
            encode_words(
                extract_words(segment.cast("string")).cast("array<binary>"), ranks
            )
        )

    if pattern == SPLIT_PATTERN:
        blocks = docs.mapInArrow(
            partial(_dictionary_encode_segments, remembered=remembered_words),
            block_schema,
        )
        new_ids = transform("new", encode_segment)
    else:
        # Match boundaries of a custom pattern are not known in advance, so it must run over whole texts.
        words = docs.select("doc_id", extract_words("text").alias("words"))
        blocks = words.mapInArrow(
            partial(_dictionary_encode_words, remembered=remembered_words), block_schema
        )
        new_ids = encode_words(col("new"), ranks)
    return blocks.withColumn("new", new_ids).mapInArrow(
        _assemble_token_ids, "doc_id long, ids array<int>"
    )


def decode(ids: Column, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes. A null array stays null; a null or unknown id decodes to U+FFFD."""
    tokens = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = base64.b64encode(token).decode()
    # Casts between binary and string preserve the bytes, even when a token splits a multi-byte character.
    vocab = _large_literal(tokens, "array<binary>").cast("array<string>")
    return array_join(
        transform(ids, lambda token_id: get(vocab, token_id)), "", "\ufffd"
    ).cast("binary")


def encode_words(words: Column, ranks: Ranks) -> Column:
    """Return the token ids of each word in an array. Words must be non-empty UTF-8 byte strings."""
    # Spark map lookups are linear scans, so hash-partition the rank map into many small buckets.
    buckets = [{} for _ in range(len(ranks) // _TOKENS_PER_MAP)]
    for token, rank in ranks.items():
        if token == _PADDING or _PADDING not in token:
            buckets[zlib.crc32(token) % len(buckets)][token.hex().upper()] = rank

    is_monotonic = has_monotonic_merges(ranks)
    byte_pair_table = _build_byte_pair_table(ranks)

    def encode_with_table(rank_table: Column) -> Column:
        def lookup_rank(token: Column) -> Column:
            return rank_table[(crc32(token) % len(buckets)).cast("int")][F.hex(token)]

        def encode_chunk(chunk: Column) -> Column:
            short_ids = _let(
                concat(chunk, lit(_PADDING)),
                lambda padded: _merge_short_word(padded, lookup_rank),
            )
            return when(F.length(chunk) <= _SHORT_WORD_BYTES, short_ids).otherwise(
                _merge_long_word(chunk, lookup_rank, is_monotonic)
            )

        def encode_word(word: Column) -> Column:
            # As in tiktoken, a word that is already in the vocabulary is emitted as a single token.
            exact_match = when(lookup_rank(word).isNotNull(), array(lookup_rank(word)))
            chunks = when(F.length(word) <= _SHORT_WORD_BYTES, array(word)).otherwise(
                _split_at_merge_boundaries(word, byte_pair_table)
            )
            return exact_match.otherwise(flatten(transform(chunks, encode_chunk)))

        return transform(words, encode_word)

    return _let(
        _large_literal(buckets, "array<map<string, bigint>>"), encode_with_table
    ).cast("array<array<int>>")


def has_monotonic_merges(ranks: Ranks) -> bool:
    """Return True if no merge ever creates a lower-ranked pair, as holds for any BPE-trained vocabulary.

    Checking the tokens is sufficient: a violation in any word would also occur within the lower-ranked token alone.
    """
    for token in ranks:
        pieces, prev_rank = [token[pos : pos + 1] for pos in range(len(token))], -1
        while pairs := [
            (ranks[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(pieces))
            if a + b in ranks
        ]:
            rank, pos = min(pairs)
            if rank < prev_rank:
                return False
            pieces[pos : pos + 2], prev_rank = [pieces[pos] + pieces[pos + 1]], rank
    return True


def _build_byte_pair_table(ranks: Ranks) -> bytes:
    """Build a lookup table indexed by 16-bit byte pair: 1 if the bytes are adjacent in some token, else 0."""
    table = bytearray(1 << 16)
    for token in ranks:
        for first, second in pairwise(token):
            table[first << 8 | second] = 1
    return bytes(table)


def _split_at_merge_boundaries(word: Column, byte_pair_table: bytes) -> Column:
    """Split a word between any two bytes that are not adjacent in any token. No merge can cross such a boundary."""

    def is_chunk_end(pos: Column) -> Column:
        pair = conv(F.hex(substring(word, pos, lit(2))), 16, 10).cast("int")
        return (pos == F.length(word)) | (
            substring(lit(byte_pair_table), pair + 1, lit(1)) == lit(b"\0")
        )

    def split_at(ends: Column) -> Column:
        def extract_chunk(end: Column, index: Column) -> Column:
            prev_end = coalesce(get(ends, index - 1), lit(0))
            return substring(word, prev_end + 1, end - prev_end)

        return transform(ends, extract_chunk)

    return _let(F.filter(sequence(lit(1), F.length(word)), is_chunk_end), split_at)


def _merge_short_word(
    padded: Column, lookup_rank: Callable[[Column], Column]
) -> Column:
    """Encode a short word with one merge per step, looking up only the two pairs that overlap each merge.

    Entry i of the accumulator is the packed pair whose left piece ends at byte i; its span is empty once that pair
    has been merged. The minimum entry is the leftmost pair with the lowest rank.
    """

    def span_start(span: Column) -> Column:
        return bit_count(span.bitwiseXOR(span - 1))

    def pack_pair(token: Column, span: Column) -> Column:
        return coalesce(
            shiftleft(lookup_rank(token), _SPAN_BITS), lit(_NO_MERGE)
        ).bitwiseOR(span)

    def pack_span(span: Column) -> Column:
        return pack_pair(substring(padded, span_start(span), bit_count(span)), span)

    def merge_step(pairs: Column, _: Column) -> Column:
        def apply_merge(best_pair: Column, merged_span: Column) -> Column:
            def update_entry(entry: Column) -> Column:
                extended = _let(
                    entry.bitwiseAND(_SPAN_MASK).bitwiseOR(merged_span), pack_span
                )
                return (
                    when(entry.bitwiseAND(merged_span) == 0, entry)
                    .when(entry == best_pair, _NO_MERGE)
                    .otherwise(extended)
                )

            return when(
                best_pair < _NO_MERGE, transform(pairs, update_entry)
            ).otherwise(pairs)

        return _let(
            array_min(pairs),
            lambda best_pair: _let(
                best_pair.bitwiseAND(_SPAN_MASK), partial(apply_merge, best_pair)
            ),
        )

    def to_token_ids(pairs: Column) -> Column:
        def left_piece_id(entry: Column, index: Column) -> Column:
            piece = substring(
                substring(padded, 1, index + 1), span_start(entry), lit(_SPAN_BITS)
            )
            return when(entry != _NO_MERGE, lookup_rank(piece))

        return array_compact(transform(pairs, left_piece_id))

    def pack_byte_pair(pos: Column) -> Column:
        return pack_pair(
            substring(padded, pos, lit(2)),
            call_function("shiftleft", expr("3L"), pos - 1),
        )

    positions = sequence(lit(1), F.length(padded) - 1)
    return aggregate(
        positions, transform(positions, pack_byte_pair), merge_step, to_token_ids
    )


def _merge_long_word(
    word: Column, lookup_rank: Callable[[Column], Column], merge_all: bool
) -> Column:
    """Encode a long word by merging the lowest-ranked pair in each step: leftmost only, or everywhere if `merge_all`.

    The two are equivalent when `has_monotonic_merges` holds, and the vocabulary size then bounds the number of steps.
    """

    def make_state(pieces: Column, done: bool) -> Column:
        return struct(pieces.alias("pieces"), lit(done).alias("done"))

    def merge_step(state: Column, _: Column) -> Column:
        pieces = state["pieces"]

        def apply_merge(pair_ranks: Column, best_rank: Column) -> Column:
            # One mask character per pair. Where equal pairs overlap, as in "aaa", the replace keeps every other one.
            mask = array_join(
                transform(pair_ranks, lambda rank: when(rank == best_rank, "x")),
                "",
                ".",
            )
            selected = (
                replace(mask, lit("xx"), lit("x."))
                if merge_all
                else left(mask, instr(mask, "x"))
            )
            mask = concat(lit("."), selected).cast("binary")
            return when(best_rank.isNull(), make_state(pieces, True)).otherwise(
                make_state(_let(mask, merge_masked_pairs), False)
            )

        def merge_masked_pairs(mask: Column) -> Column:
            def update_piece(piece: Column, index: Column) -> Column:
                starts_pair, ends_pair = (
                    substring(mask, index + shift, lit(1)) == lit(b"x")
                    for shift in (2, 1)
                )
                return when(starts_pair, concat(piece, pieces[index + 1])).when(
                    ~ends_pair, piece
                )

            return array_compact(transform(pieces, update_piece))

        pairs = transform(
            pieces, lambda piece, index: concat(piece, get(pieces, index + 1))
        )
        next_state = _let(
            transform(pairs, lookup_rank),
            lambda ranks: _let(array_min(ranks), partial(apply_merge, ranks)),
        )
        return when(state["done"], state).otherwise(next_state)

    positions = sequence(lit(1), F.length(word))
    single_bytes = transform(positions, lambda pos: substring(word, pos, lit(1)))
    return aggregate(
        positions,
        make_state(single_bytes, False),
        merge_step,
        lambda state: transform(state["pieces"], lookup_rank),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so that it is evaluated once, no matter how often `body` references it."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def _large_literal(value: object, layout: str) -> Column:
    """Embed a large constant with schema `layout` as a single expression, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), layout)


def _to_java_pattern(spark: SparkSession, pattern: str) -> str:
    """Adapt a regex for Java: enable Unicode whitespace and add the letters and numbers too new for the JVM."""
    non_ascii_chars = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x40000)]))
    for category in (r"\p{L}", r"\p{N}"):
        chars_df = spark.createDataFrame(
            [("".join(regex.findall(f"{category}+", non_ascii_chars)),)],
            "members string",
        )
        missing = np.array(
            [
                *map(
                    ord,
                    chars_df.select(regexp_replace("members", category, "")).first()[0],
                )
            ],
            int,
        )
        starts, lengths = arrays.find_runs(missing - np.arange(len(missing)))
        ranges = "".join(
            rf"\x{{{low:x}}}-\x{{{low + length - 1:x}}}"
            for low, length in zip(missing[starts], lengths)
        )
        if ranges:
            # The leading range check short-circuits, so common characters skip the long list of ranges.
            pattern = pattern.replace(
                category,
                rf"[{category}[\x{{{missing[0]:x}}}-\x{{10ffff}}&&[{ranges}]]]",
            )
    return f"(?U){pattern}"


def _build_char_class_table() -> np.ndarray:
    """Build the character class lookup table for all code points that take up to three UTF-8 bytes."""
    classes = np.full(1 << 16, _UNKNOWN, np.uint8)
    characters = "".join(map(chr, range(1 << 16)))
    for char_class, class_pattern in _CHAR_CLASS_PATTERNS.items():
        for match in regex.finditer(f"(?:{class_pattern})+", characters):
            classes[match.start() : match.end()] = char_class
    return classes


_CHAR_CLASS_TABLE = _build_char_class_table()


def _classify_bytes(texts: arrays.RaggedArray) -> np.ndarray:
    """Return the character class of each byte. Four-byte characters and invalid UTF-8 are `_UNKNOWN`."""
    data, table = texts.values, _CHAR_CLASS_TABLE
    classes = arrays.translate_bytes(
        data, np.pad(table[:128], (0, 128), constant_values=_UNKNOWN)
    ).copy()
    is_continuation = np.append(data >> 6 == 2, [False, False])
    is_continuation[texts.offsets] = False
    lead_positions = np.flatnonzero((data >= 0xC0) & is_continuation[1:-1])
    for width, min_code_point in ((2, 0x80), (3, 0x800)):
        starts = lead_positions[
            (data[lead_positions] >> 7 - width == (2 << width) - 2)
            & is_continuation[lead_positions + width - 1]
        ]
        code_points = (data[starts] & 0x7F >> width).astype(np.int32)
        for offset in range(1, width):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        decoded_classes = np.where(
            code_points >= min_code_point, table[code_points], _UNKNOWN
        )
        for offset in range(width):
            classes[starts + offset] = decoded_classes
    return classes


def _split_segments(texts: arrays.RaggedArray) -> pa.Array:
    """Split each text into segments in which `SPLIT_PATTERN` finds the same matches as in the full text.

    A segment is a single match, unless an apostrophe or an unknown character prevents splitting adjacent matches.
    """
    classes = _classify_bytes(texts)
    is_start = np.zeros(len(classes) + 1, bool)
    is_start[texts.offsets] = True
    # Split off the last character of a whitespace run when non-whitespace follows it in the same text.
    is_start[:-2] |= (
        (classes[:-1] >= _BLANK) & (classes[1:] < _UNKNOWN) & ~is_start[1:-1]
    )
    is_start[1:-1] |= arrays.translate_bytes(
        classes[:-1] * 8 + classes[1:], _IS_BOUNDARY_PAIR
    )
    segment_offsets = np.flatnonzero(is_start)
    list_offsets = np.searchsorted(segment_offsets, texts.offsets).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, arrays.RaggedArray(texts.values, segment_offsets).as_binary()
    )


def _dictionary_encode_segments(
    batches: arrays.Batches, remembered: int
) -> Iterator[pa.RecordBatch]:
    """Split each `text` with `_split_segments` and pass the segments to `_dictionary_encode_words` as its words."""
    segmented_batches = (
        pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "words": _split_segments(arrays.to_ragged_bytes(batch["text"])),
            }
        )
        for batch in arrays.slice_batches(batches, limit=_SPLIT_BATCH_BYTES)
    )
    return _dictionary_encode_words(segmented_batches, remembered)


def _dictionary_encode_words(
    batches: arrays.Batches, remembered: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode words against a per-task cache, yielding one row per block of texts.

    `numbers` holds each word's dictionary index, and `new` holds the words appended after the `known` existing
    entries. The cache is reset once it reaches `remembered` words.
    """
    cache = pa.array([], pa.binary())
    for batch in batches:
        word_counts = batch["words"].value_lengths().to_numpy()
        for rows in arrays.split_by_weight(word_counts, min(BLOCK_WORDS, remembered)):
            cache = cache if len(cache) < remembered else cache[:0]
            words = batch["words"][rows].flatten().cast(pa.binary()).dictionary_encode()
            block_indices = (
                pc.index_in(cache, words.dictionary).fill_null(-1).to_numpy()
            )
            cache_indices = np.full(len(words.dictionary), -1, np.int32)
            cache_indices[block_indices[block_indices >= 0]] = np.flatnonzero(
                block_indices >= 0
            )
            new_words = words.dictionary.filter(cache_indices < 0)
            cache_indices[cache_indices < 0] = len(cache) + np.arange(len(new_words))
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(word_counts[rows])], batch["doc_id"][rows]
                    ),
                    "word_counts": [word_counts[rows].astype(np.int32).tobytes()],
                    "numbers": [cache_indices[words.indices.to_numpy()].tobytes()],
                    "known": pa.array([len(cache)], pa.int32()),
                    "new": pa.ListArray.from_arrays([0, len(new_words)], new_words),
                }
            )
            cache = pa.concat_arrays([cache, new_words])


def _assemble_token_ids(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    """Reassemble the token ids of each text. Expects one task's blocks in order, with `new` already tokenized."""
    cache = arrays.RaggedArray(np.zeros(0, np.int32), np.zeros(1, np.int64))
    for block in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        new_ids = arrays.to_ragged_numbers(block["new"].flatten())
        known_offsets = cache.offsets[: block["known"][0].as_py() + 1]
        values = np.concatenate([cache.values[: known_offsets[-1]], new_ids.values])
        cache = arrays.RaggedArray(
            values,
            np.concatenate([known_offsets, known_offsets[-1] + new_ids.offsets[1:]]),
        )
        cache_indices, word_counts = (
            np.frombuffer(block[name][0].as_buffer(), np.int32)
            for name in ("numbers", "word_counts")
        )
        ids_per_word = cache.take(cache_indices)
        ids_per_doc = arrays.RaggedArray(
            ids_per_word.values,
            ids_per_word.offsets[arrays.lengths_to_offsets(word_counts)],
        )
        yield pa.record_batch(
            {"doc_id": block["doc_ids"].flatten(), "ids": ids_per_doc.as_lists()}
        )

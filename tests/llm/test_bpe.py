import hashlib
import os
import random
import struct

import pytest
import regex
import tiktoken
from pyspark.sql.functions import col

from shelfledger.llm import bpe, queries
from tests.llm.support import create_df, sorted_rows, prose, ragged

TEXTS = [
    *(
        None,
        "",
        " ",
        "a",
        "\n\n  x \t\n",
        "don't I'LL we've",
        "12345 ½ ٣",
        "\0\x1c\x85\u00a0\u2003\ufeff a",
    ),
    *(
        "aaa",
        "aaaaaaa",
        "a" * 30_001,
        "=" * 999,
        " " * 777,
        "abab" * 400,
        "<|endoftext|>",
    ),
    *(
        "naïve e\u0301 Ünïcödé",
        "日本語のテキスト、한국어",
        "👩\u200d👩\u200d👧 🙂🙂",
        "a\u0870b \U0001e290c 1\U00016ac02",
    ),
    "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=3_000)),
    " ".join(
        "".join(random.Random(size).choices("aet", k=size % 40))
        for size in range(2_000)
    ),
    prose(1, 25_000),
]


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return queries.load_default_ranks()


@pytest.mark.parametrize(
    ("file", "remembered"), [(queries.RANK_FILE, 100_000), ("byte_bpe_50k.tiktoken", 9)]
)
def test_encode_matches_tiktoken_and_round_trips(spark, file, remembered):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], file))
    rows = [*enumerate(TEXTS), (3, "a"), (3, "b"), (None, "no id")]
    encoder = build_tiktoken_encoding(ranks)
    encoded_df = bpe.encode(
        create_df(spark, rows).coalesce(1), ranks, remembered_words=remembered
    )
    actual = encoded_df.withColumn(
        "text", bpe.decode(col("ids"), ranks).cast("string")
    ).collect()
    assert sorted_rows(actual) == sorted_rows(
        (i, encoder.encode_ordinary(t or ""), t or "") for i, t in rows
    )


def generate_random_texts(count):
    """Generate short synthetic texts that mix character classes and UTF-8 byte lengths."""
    rng = random.Random(0)
    characters = (
        "asl''  \n\t1.\x1c\x85\u00a0\u2003\u3000\u1680\u0301é½٣、日🙂\U0001e290"
    )
    return ["".join(rng.choices(characters, k=rng.randrange(9))) for _ in range(count)]


def test_split_segments_preserves_regex_matches():
    texts = generate_random_texts(50_000)
    pattern = regex.compile(bpe.SPLIT_PATTERN)
    for text, segments in zip(
        texts, bpe._split_segments(ragged(texts)).to_pylist(), strict=True
    ):
        assert [
            word for segment in segments for word in pattern.findall(segment.decode())
        ] == pattern.findall(text)
    plain_text = "Où, déjà?\n\nЭто 12 слов.  日本語、한국어"
    assert bpe._split_segments(ragged([plain_text])).to_pylist() == [
        [word.encode() for word in pattern.findall(plain_text)]
    ]


def test_only_custom_pattern_runs_regex_on_full_text(spark, ranks):
    # Synthetic byte sequences that are not valid UTF-8.
    invalid_utf8 = [
        b"a.\xc3",
        b"\xa9.b",
        b"a\xc1\xa1. \xe0\x83\xa9!",
        b"\xe6\x97 x \xff1",
        b"\xed\xa0\x80a",
    ]
    rows = list(
        enumerate([*invalid_utf8, *map(str.encode, generate_random_texts(2_000))])
    )
    docs = spark.createDataFrame(rows, "doc_id long, text binary").withColumn(
        "text", col("text").cast("string")
    )
    default_df, custom_df = (
        bpe.encode(docs, ranks, pattern=template.format(bpe.SPLIT_PATTERN))
        for template in ("{}", "(?:{})")
    )
    plans = [
        df._jdf.queryExecution().analyzed().toString() for df in (default_df, custom_df)
    ]
    assert ["regexp_extract_all(text" in plan for plan in plans] == [False, True]
    assert sorted_rows(default_df.collect()) == sorted_rows(custom_df.collect())


def test_merge_ranks_are_monotonic(ranks):
    """No merge creates a lower-ranked pair, so all pairs of the lowest rank can be merged in one step."""
    for token in ranks:
        pieces, applied_ranks = [token[i : i + 1] for i in range(len(token))], []
        while pairs := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(zip(pieces, pieces[1:]))
            if a + b in ranks
        ]:
            rank, pos = min(pairs)
            pieces[pos : pos + 2] = [pieces[pos] + pieces[pos + 1]]
            applied_ranks.append(rank)
        assert applied_ranks == sorted(applied_ranks)


def test_non_monotonic_ranks_match_tiktoken_for_short_and_long_words(spark, ranks):
    non_monotonic_ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aba": 256,
        b"ab": 257,
    }
    assert bpe.has_monotonic_merges(ranks) and not bpe.has_monotonic_merges(
        non_monotonic_ranks
    )
    rows = list(enumerate(["abab" + "z" * 33, "abab" + "z" * 34, "ab" * 200, "z" * 99]))
    expected = [
        (doc_id, build_tiktoken_encoding(non_monotonic_ranks).encode_ordinary(text))
        for doc_id, text in rows
    ]
    assert (
        sorted_rows(bpe.encode(create_df(spark, rows), non_monotonic_ranks).collect())
        == expected
    )


def test_long_random_word_is_encoded_in_short_parts(spark, ranks):
    word = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=200_000))
    docs = create_df(spark, [(0, word)])
    parts = docs.select(
        bpe._split_at_merge_boundaries(
            col("text").cast("binary"), bpe._build_byte_pair_table(ranks)
        ).alias("parts")
    ).first()[0]
    assert b"".join(parts) == word.encode() and max(map(len, parts)) < 1_000
    assert bpe.encode(docs, ranks).collect()[0].ids == build_tiktoken_encoding(
        ranks
    ).encode_ordinary(word)


def test_word_parts_skip_whole_token_lookup(spark):
    unreachable_token_ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"abc": 256
    }
    rows = list(enumerate(["abc", "abc" + "z" * 40]))
    expected = [
        (doc_id, build_tiktoken_encoding(unreachable_token_ranks).encode_ordinary(text))
        for doc_id, text in rows
    ]
    assert (
        sorted_rows(
            bpe.encode(create_df(spark, rows), unreachable_token_ranks).collect()
        )
        == expected
    )


def test_decode_handles_null_and_unknown_ids(spark, ranks):
    id_lists = [None, [], [ranks[b"a"], None, -1, 10**6], [ranks[b"\xc3"]]]
    ids_df = spark.createDataFrame(list(zip(id_lists)), "ids array<int>")
    actual = [
        row[0]
        for row in ids_df.select(bpe.decode(col("ids"), ranks).alias("bytes")).collect()
    ]
    assert actual == [None, b"", "a\ufffd\ufffd\ufffd".encode(), b"\xc3"]


def test_encode_handles_empty_input(spark, ranks):
    assert bpe.encode(create_df(spark, []), ranks).collect() == []


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="every byte"):
        bpe.encode(create_df(spark, []), {b"a": 0})


def test_token_digests_query_matches_tiktoken(spark, small, ranks):
    encoder = build_tiktoken_encoding(ranks)
    expected = []
    for doc_id, text in (
        queries.table(spark, small, "documents").select("doc_id", "text").collect()
    ):
        ids = encoder.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted_rows(queries.token_digests(spark, small).collect()) == sorted_rows(
        expected
    )

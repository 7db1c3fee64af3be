import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfledger.llm import bwt, queries
from shelfledger.llm.repeats import remove_repeats
from tests.llm.support import create_df, sorted_rows, prose, ragged


def brute_force_remove_repeats(rows, window=50):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - window + 1):
            min_doc_ids.setdefault(data[start : start + window], doc_id)
    for doc_id, data in encoded_rows:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and min_doc_ids[data[start : start + window]] < doc_id
            ):
                removed_mask[start : start + window] = True
        spans = [run.span() for run in re.finditer(b"\1+", removed_mask.tobytes())]
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~removed_mask
        ].tobytes()


def results(df):
    return sorted_rows(
        (doc_id, size, [*map(tuple, spans)], bytes(retained_bytes))
        for doc_id, size, spans, retained_bytes in df.collect()
    )


@pytest.fixture(scope="module")
def corpus():
    passage, window_text, long_text = (
        prose(1, 40),
        "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ!#$%&()*+,-./:",
        prose(2, 60_000),
    )
    texts = [
        *(
            f"<{window_text}>",
            f"[{window_text}]",
            f"{{{window_text[:49]}}}",
            window_text,
            f"{window_text}{window_text}",
            f"{window_text} {window_text}",
        ),
        *(
            f"{prose(seed, seed % 7)} {passage[seed:]} {prose(-seed, 9)}"
            for seed in range(10, 60)
        ),
        *(
            f"é{prose(3, 30)}é",
            f"©{prose(3, 30)}è",
            f"{prose(4, 30)} twice {prose(4, 30)}",
        ),
        *(
            prose(5, 30)[:40],
            prose(5, 30)[40:80],
            prose(5, 30),
            "a" * 60,
            "a" * 5000,
            "ab" * 900,
            "b" + "ab" * 30,
        ),
        *(
            long_text,
            long_text[1000:200_000] + long_text[:700],
            passage,
            passage,
            "\0" * 70,
            "x" + "\0" * 55,
            None,
            "",
            "ab",
            "ab",
        ),
    ]
    rows = list(enumerate(texts, start=-3))
    return [
        *reversed(rows),
        rows[8],
        (None, passage),
        (None, prose(6, 30)),
        (500, prose(6, 30)),
        (500, prose(6, 31)),
    ]


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(50, 1_000_000), (50, 200), (9, 20_000)]
)
def test_remove_repeats_matches_brute_force(spread, corpus, window, bucket_bytes):
    result_df = remove_repeats(
        create_df(spread, corpus), window=window, bucket_bytes=bucket_bytes
    )
    assert results(result_df) == sorted_rows(brute_force_remove_repeats(corpus, window))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_df(spark, [])).collect() == []


byte_strings = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"abcabcab"]), max_size=12
).map(b"".join)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(byte_strings, min_size=1, max_size=4), min_size=1, max_size=4),
    st.sampled_from([1, 3, 100]),
)
def test_bwt_merge_sorts_suffixes_and_computes_lcp(shards, depth):
    strings = [string for shard in shards for string in shard]
    merged = bwt.merge([bwt.compute_bwt(ragged(shard)) for shard in shards], depth)
    actual = [
        (strings[index][len(strings[index]) - length :], index)
        for index, length in zip(*merged[:2])
    ]
    expected = sorted(
        (string[start:], index)
        for index, string in enumerate(strings)
        for start in range(len(string) + 1)
    )
    prefixes = [suffix[:depth] for suffix, _ in expected]
    assert (actual if depth == 100 else sorted(actual)) == expected
    assert [suffix[:depth] for suffix, _ in actual] == prefixes
    assert merged.common.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]


def test_bwt_matches_textbook_example():
    last_column, [primary_index] = bwt.compute_bwt(ragged([b"banana"]))
    last_column[primary_index] = ord("$")
    assert last_column.tobytes() == b"annb$aa"


def test_query_matches_brute_force(spark, small):
    rows = queries.table(spark, small, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_remove_repeats(rows)
    ]
    assert sorted_rows(
        queries.repeated_passages(spark, small).collect()
    ) == sorted_rows(expected)

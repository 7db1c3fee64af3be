from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelfledger.llm import arrays, corpus
from tests.llm.support import create_df, prose, ragged


def word_keys(texts):
    return arrays.hash_words(texts, arrays.NON_SPACE_MASK)


@pytest.mark.parametrize("buckets", [8, 1_000])
def test_shuffle_size_is_about_twelve_bytes_per_key(buckets):
    batch = pa.record_batch(
        {"text_no": np.arange(200), "text": [prose(seed, 500) for seed in range(200)]}
    )
    assert (
        sum(
            packed.nbytes
            for packed in corpus._partition_keys([batch], word_keys, buckets)
        )
        < 13 * 200 * 500
    )


def test_counts_texts_per_key_across_text_id_pages(spread):
    text_ids = [
        0,
        1,
        16_383,
        16_384,
        16_385,
        65_536,
        1 << 33,
        (1 << 33) + 1,
        (5 << 33) + 40_000,
    ]
    rows = [
        (text_id, f"common {prose(i % 4, 30)} {prose(100 + i, 30)}")
        for i, text_id in enumerate(text_ids)
    ]
    text_ids_by_key = defaultdict(set)
    for text_id, text in rows:
        for key in word_keys(ragged([text])).values.view(np.int64).tolist():
            text_ids_by_key[key].add(text_id)
    texts = create_df(spread, rows, "text_no long, text string").selectExpr(
        "text_no", "text", "1 as n_bytes"
    )
    shared_keys_df = corpus.find_shared_keys(texts, word_keys, 1)
    shared_keys_df = shared_keys_df.selectExpr(
        "text_no", "inline(arrays_zip(keys, holders, lowest))"
    )
    expected = [
        (text_id, key, len(ids), min(ids))
        for key, ids in text_ids_by_key.items()
        for text_id in ids
    ]
    assert sorted(map(tuple, shared_keys_df.collect())) == sorted(
        row for row in expected if row[2] > 1
    )


def test_metadata_records_preserve_large_size_and_cap_omitted_count():
    records = corpus._pack_metadata_records(
        3, np.array([5, 1 << 40]), np.array([0, 1]), np.array([0, 1 << 30])
    )
    actual = corpus._count_texts_per_key(pa.table(records)).to_pydict()
    assert (actual["key"], actual["stands_for"]) == ([5, 1 << 40], [-1, -32_768])

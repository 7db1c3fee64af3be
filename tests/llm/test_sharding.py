import hashlib
import heapq
import random
import zlib
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from shelfledger.llm import queries
from shelfledger.llm.sharding import (
    assign_shards,
    assign_equal_size_groups,
    write_shards,
)
from tests.llm.support import create_df, sorted_rows


def reference_sharding(rows, shards):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    group_sizes = Counter()
    for _, data in encoded_rows:
        group_sizes[data] += len(data) + 8
    heap = [(0, shard) for shard in range(shards)]
    shard_by_text = {}
    for data in sorted(
        group_sizes,
        key=lambda data: (-group_sizes[data], hashlib.sha256(data).digest()),
    ):
        load, shard_by_text[data] = heap[0]
        heapq.heapreplace(heap, (load + group_sizes[data], shard_by_text[data]))
    return [
        (doc_id, zlib.crc32(data), len(data) + 8, shard_by_text[data])
        for doc_id, data in encoded_rows
    ]


def test_assign_shards_matches_sequential_greedy_scheduling(spread):
    rng = random.Random(0)
    texts = (
        [f"{i:03}é" * rng.randrange(12) for i in range(400)]
        + ["hot"] * 200
        + [None, "long" * 50_000]
    )
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    assignments = assign_shards(create_df(spread, rows), 7).collect()
    assert sorted_rows(
        (r.doc_id, r.text_crc32, r.size, r.shard) for r in assignments
    ) == sorted_rows(reference_sharding(rows, 7))
    for shard in range(7):
        slots = sorted(row.slot for row in assignments if row.shard == shard)
        assert slots == list(range(len(slots)))


@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=6),
    st.integers(1, 9),
    st.integers(1, 80),
)
def test_round_robin_assignment_matches_reference_heap(loads, group_size, num_groups):
    bulk_heap = sorted((load, shard) for shard, load in enumerate(loads))
    reference_heap = list(bulk_heap)
    rotations = list(assign_equal_size_groups(bulk_heap, group_size, num_groups))
    for rank in range(num_groups):
        start_rank, shard_order = max(
            rotation for rotation in rotations if rotation[0] <= rank
        )
        load, shard = reference_heap[0]
        assert shard_order[(rank - start_rank) % len(shard_order)] == shard
        heapq.heapreplace(reference_heap, (load + group_size, shard))
    assert sorted(bulk_heap) == sorted(reference_heap)


def test_many_equal_size_groups_are_assigned_in_few_steps():
    heap = [(shard**9, shard) for shard in range(24)]
    assert len(list(assign_equal_size_groups(heap, 9, 10**15))) < 60


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_df(spark, [])).collect() == []


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs_df = create_df(
        spark, [(2, "twin"), (1, "twin"), (1, "twin"), (None, "single"), (3, None)]
    )
    write_shards(docs_df, f"{tmp_path}/out", 2)
    written_rows = (
        spark.read.parquet(f"{tmp_path}/out")
        .select("shard", "slot", "doc_id", "text")
        .collect()
    )
    assert sorted_rows(written_rows) == [
        (0, 0, 1, "twin"),
        (0, 1, 1, "twin"),
        (0, 2, 2, "twin"),
        (1, 0, None, "single"),
        (1, 1, 3, ""),
    ]


def test_query_balances_bytes_across_shards(spark, test_data):
    assignments_df = queries.balanced_shards(spark, f"{test_data}/sf0.01")
    loads = [load for _, load in assignments_df.groupBy("shard").sum("size").collect()]
    assert len(loads) == 24
    assert max(loads) < 1.01 * min(loads)

"""Size-balanced sharding using longest-processing-time (LPT) scheduling, with duplicate texts co-located.

Groups of identical texts are assigned to the least-loaded shard, largest first. Groups of the same size are
interchangeable, so the scheduler only needs a histogram of group sizes. The histogram is small at any scale:
n distinct sizes require at least n * n / 2 bytes of data. The result is identical to scheduling each group
individually.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, desc, expr, first, octet_length, struct

from shelfledger.llm.arrays import Batches
from shelfledger.llm.corpus import documents, checkpoint_to_storage, text_digest
from shelfledger.operators.joins import lookup
from shelfledger.operators.sequencing import with_group_row_number

SHARDS = 24

# Bytes added to each row's text size to account for its ID.
ROW_OVERHEAD_BYTES = 8


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign each (`doc_id`, `text`) row to a shard and a slot within that shard.

    Returns `doc_id`, the text's `digest` and `text_crc32`, `size`, `shard` and `slot`. A row's size is its
    UTF-8 byte length plus `ROW_OVERHEAD_BYTES`. Rows with identical text, including duplicate rows, go to
    the same shard; null text is treated as empty. Equal-size groups are assigned in digest order, and load
    ties go to the lowest shard number. Shard loads differ by at most the size of the largest group.

    Slots are numbered from 0 within each shard, ordered by `doc_id` with nulls first. Texts are never
    truncated, and empty input produces empty output.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    row_size = octet_length("text").cast("long") + ROW_OVERHEAD_BYTES
    checksum = crc32(col("text").cast("binary")).alias("text_crc32")
    rows_df = checkpoint_to_storage(
        documents(docs).select(
            "doc_id", text_digest(), checksum, row_size.alias("size")
        )
    )
    groups_df = checkpoint_to_storage(
        rows_df.groupBy("digest").agg(F.sum("size").alias("load"))
    )

    histogram_df = (
        groups_df.groupBy("load")
        .count()
        .repartition(1)
        .sortWithinPartitions(desc("load"))
    )
    schedule_df = histogram_df.mapInArrow(
        partial(_schedule_groups, shards=shards),
        "load long, rotations array<struct<first: long, shards: array<int>>>",
    )
    # Force a sort-merge join: the schedule compresses so well that Spark would underestimate it and broadcast it.
    ranked_df = with_group_row_number(groups_df, "load", "digest", "rank").join(
        checkpoint_to_storage(schedule_df).hint("merge"), "load"
    )
    ranked_df = ranked_df.withColumn(
        "turns", expr("element_at(filter(rotations, turns -> turns.first <= rank), -1)")
    )
    shard_expr = (
        "turns.shards[cast((rank - turns.first) % size(turns.shards) as int)] as shard"
    )
    assigned_df = checkpoint_to_storage(
        rows_df.join(ranked_df.selectExpr("digest", shard_expr), "digest")
    )
    assigned_df = with_group_row_number(
        assigned_df, "shard", ["doc_id", "digest"], "slot"
    )
    return assigned_df.select("doc_id", "digest", "text_crc32", "size", "shard", "slot")


def write_shards(docs: DataFrame, output_dir: str, shards: int = SHARDS) -> None:
    """Write `slot`, `doc_id` and `text` to a new directory as `shard=N/*.parquet`, in slot order within each shard.

    A large shard is written by multiple tasks. As in `assign_shards`, null text becomes an empty string.
    """
    join_key = struct("doc_id", "digest").alias("key")
    texts_df = (
        documents(docs)
        .withColumn("digest", text_digest())
        .groupBy(join_key)
        .agg(first("text").alias("text"))
    )
    assigned_df = lookup(
        assign_shards(docs, shards).select(join_key, "shard", "slot", "doc_id"),
        texts_df,
        "key",
    ).drop("key")
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _schedule_groups(census: Batches, shards: int) -> Iterator[pa.RecordBatch]:
    heap = [(0, shard) for shard in range(shards)]
    rotations_type = pa.list_(
        pa.struct({"first": pa.int64(), "shards": pa.list_(pa.int32())})
    )
    for batch in census:
        size_counts = zip(batch["load"].to_pylist(), batch["count"].to_pylist())
        rotations = [
            list(assign_equal_size_groups(heap, size, count))
            for size, count in size_counts
        ]
        yield pa.record_batch(
            {"load": batch["load"], "rotations": pa.array(rotations, rotations_type)}
        )


def assign_equal_size_groups(
    heap: list[tuple[int, int]], group_size: int, num_groups: int
) -> Iterator[tuple[int, list[int]]]:
    """Assign `num_groups` equal-size groups to shards, updating the (load, shard) min-heap in place.

    Yields (first group index, shards) for each round-robin rotation. Shards within one group size of the
    minimum load receive groups round-robin until they catch up with the next shard, so any number of groups
    is assigned in a few iterations.
    """
    num_assigned = 0
    while num_assigned < num_groups:
        rotation = [heapq.heappop(heap)]
        min_load, min_shard = rotation[0]
        while (
            heap
            and len(rotation) < num_groups - num_assigned
            and heap[0] < (min_load + group_size, min_shard)
        ):
            rotation.append(heapq.heappop(heap))
        num_rounds = (num_groups - num_assigned) // len(rotation)
        if heap:
            num_rounds = min(
                num_rounds, max(1, (heap[0][0] - rotation[-1][0]) // group_size)
            )
        for load, shard in rotation:
            heapq.heappush(heap, (load + num_rounds * group_size, shard))
        yield num_assigned, [shard for _, shard in rotation]
        num_assigned += num_rounds * len(rotation)

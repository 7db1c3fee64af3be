"""Tests for bucket splitting in keyed tables and for syncing tables by their stored digests."""

from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from shelfledger import Locations
from shelfledger.jobs import keyed_tables
from shelfledger.operators.changes import put
from shelfledger.sources.buckets import get_bucket_id, key_bucket, row_hash
from shelfledger.sources.editions import KeyedTable
from tests.support import crash_at_publishing, frame, item, rows

LAYOUT, KEY = "name string, value int", ["name"]
SAMPLE_ROWS = [(f"k{n:03d}", n) for n in range(64)]


def upsert_rows(table, *records):
    updates_df = frame(table.spark, records, LAYOUT)
    return table.update(
        updates_df, lambda existing_df: put(existing_df, updates_df, KEY)
    )


@given(st.integers(-(2**63), 2**63 - 1), st.integers(1, 300), st.integers(0, 300))
def test_adding_buckets_only_splits_existing_buckets(
    key_hash, num_buckets, extra_buckets
):
    assert 0 <= get_bucket_id(key_hash, num_buckets) < num_buckets
    assert get_bucket_id(
        get_bucket_id(key_hash, num_buckets + extra_buckets), num_buckets
    ) == get_bucket_id(key_hash, num_buckets)
    assert get_bucket_id(key_hash, num_buckets + 1) in (
        get_bucket_id(key_hash, num_buckets),
        num_buckets,
    )


def test_spark_bucket_assignment_matches_python(spark):
    bucket_counts = [1, 2, 3, 16, 17, 31, 40]
    bucketed_df = spark.range(500).select(
        xxhash64("id"), *[key_bucket(col("id"), count) for count in bucket_counts]
    )
    assert all(
        buckets == [get_bucket_id(key_hash, count) for count in bucket_counts]
        for key_hash, *buckets in bucketed_df.collect()
    )


def test_row_hash_distinguishes_nested_nulls_and_microseconds(spark):
    df = spark.sql("""select inline(array(
            (array(1, null), map('a', 1), timestamp_micros(0)),
            (array(null, 1), map('a', 1), timestamp_micros(0)),
            (array(1, null), map('a', null), timestamp_micros(0)),
            (array(1, null), map('a', 1), timestamp_micros(1))))""")
    assert len(set(df.select(row_hash(df.columns)).collect())) == 4


def test_table_growth_rewrites_only_split_buckets(spark, tmp_path):
    table = KeyedTable(spark, tmp_path / "table").create(
        frame(spark, SAMPLE_ROWS[:16], LAYOUT), KEY, bucket_rows=1
    )
    upsert_rows(table, *SAMPLE_ROWS[16:62])
    assert (table.buckets, table.row_count) == (31, 62)
    upsert_rows(table, SAMPLE_ROWS[62])
    assert table.buckets == 32 and len([*tmp_path.glob("table/00000002/rows/*=*")]) <= 3
    reopened = KeyedTable(spark, tmp_path / "table")
    assert rows(reopened.read()) == SAMPLE_ROWS[:63]
    assert (
        rows(reopened.read(frame(spark, SAMPLE_ROWS[:63:7], LAYOUT)))
        == SAMPLE_ROWS[:63:7]
    )
    assert reopened.damaged_buckets() == []
    assert rows(KeyedTable(spark, tmp_path / "table", edition=0).fetch("k003")) == [
        SAMPLE_ROWS[3]
    ]
    with pytest.raises(ValueError, match="no edition 3"):
        KeyedTable(spark, tmp_path / "table", edition=3)

    # Deliberately corrupt a bucket by appending an extra row.
    [bucket_dir] = {
        Path(file.removeprefix("file://")).parent
        for file in reopened.fetch("k003").inputFiles()
    }
    frame(spark, [("k003", -1)], LAYOUT).write.mode("append").parquet(str(bucket_dir))
    assert [f"key_bucket={bucket}" for bucket in reopened.damaged_buckets()] == [
        bucket_dir.name
    ]


def test_incremental_sync_reads_only_changed_buckets(spark, tmp_path, monkeypatch):
    replica_only_rows = [(f"own{n}", n) for n in range(40)]
    source = KeyedTable(spark, tmp_path / "source").create(
        frame(spark, SAMPLE_ROWS, LAYOUT), KEY, bucket_rows=3
    )
    replica = KeyedTable(spark, tmp_path / "copy").create(
        frame(spark, [("k001", None), *SAMPLE_ROWS[2:], *replica_only_rows], LAYOUT),
        KEY,
    )
    assert (source.buckets, replica.buckets) == (22, 16)
    assert rows(replica.sync_from(source)) == [
        ("k000", "insert", None, (0,)),
        ("k001", "update", (None,), (1,)),
    ]
    upsert_rows(source, ("k007", -7))

    buckets_read = set()
    original_stored = KeyedTable._stored

    def track_bucket_reads(table, buckets):
        buckets_read.update(get_bucket_id(bucket, 16) for bucket in buckets)
        return original_stored(table, buckets)

    replica = KeyedTable(spark, tmp_path / "copy")
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_stored", track_bucket_reads)
        assert rows(replica.sync_from(source)) == [("k007", "update", (7,), (-7,))]
    assert len(buckets_read) == 1
    assert rows(replica.sync_from(source, delete=True), "name", "action") == sorted(
        (name, "delete") for name, _ in replica_only_rows
    )
    assert rows(replica.read()) == rows(source.read())


def test_sync_rejects_tables_with_different_keys(spark, tmp_path):
    empty_df = frame(spark, [], LAYOUT)
    by_name, by_value = (
        KeyedTable(spark, tmp_path / key).create(empty_df, [key])
        for key in empty_df.columns
    )
    with pytest.raises(ValueError, match="same key and columns"):
        by_name.sync_from(by_value)


def test_sync_resumes_after_crash_and_is_idempotent(spark, tables, tmp_path):
    def make_row(env, key, attrs, table="t"):
        return {**item(table, key, env=env), "attrs": attrs}

    export_rows = [
        make_row("live", "a", "old"),
        make_row("live", "a", "new"),
        make_row("live", "b", None),
        make_row("live", "c", "same"),
    ]
    export_rows += [
        make_row("staging", "a", "old"),
        make_row("staging", "c", "same"),
        make_row("staging", "own", "x"),
    ]
    data = tables(kv_export=[*export_rows, make_row("live", "a", "x", "live_only")])
    with crash_at_publishing("00000001"):
        keyed_tables.sync_stored_tables(spark, data, tmp_path)
    changes_df = keyed_tables.sync_stored_tables(spark, Locations(), tmp_path)
    assert rows(changes_df) == [
        ("t", "a", "", "update", "old", "new"),
        ("t", "b", "", "insert", None, None),
    ]
    assert keyed_tables.sync_stored_tables(spark, Locations(), tmp_path).isEmpty()
    assert KeyedTable(spark, tmp_path / "staging").row_count == 4

"""Tests for keyed table storage, incremental updates and hash-based table comparison."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, expr, input_file_name

from shelfledger import Locations
from shelfledger.functions.columns import differs
from shelfledger.jobs import keyed_tables, orders
from shelfledger.operators.changes import apply_changes, diff, put
from shelfledger.operators.hash_tree import HashTree
from shelfledger.plans import invoices
from shelfledger.session import apply_default_settings
from shelfledger.sources import bucketing
from shelfledger.sources.bucketing import register_bucketed_table
from shelfledger.sources.editions import KeyedTable
from shelfledger.sources.inputs import InputReader
from tests.support import (
    assert_matches_sql,
    crash_at_publishing,
    frame,
    item,
    read_json_output,
    line,
    read_output,
    rows,
)

LAYOUT = "name string, part int, value int"
KEY = ["name", "part"]


@pytest.fixture
def stored(spark, tmp_path):
    records = [(f"k{n}", part, n) for n in range(40) for part in range(2)]
    return KeyedTable(spark, tmp_path / "table").create(
        frame(spark, records, LAYOUT), KEY, bucket_rows=2
    )


def test_update_reads_and_writes_only_affected_buckets(spark, stored, tmp_path):
    [target_bucket] = {
        Path(file).parent.name for file in stored.fetch("k1").inputFiles()
    }
    other_files = [
        file
        for file in tmp_path.glob("table/*/rows/*/*.parquet")
        if file.parent.name != target_bucket
    ]
    assert len(other_files) > 15
    # Corrupt all other buckets so that reading any of them fails.
    for file in other_files:
        file.write_bytes(b"no longer Parquet")
    updates_df = frame(spark, [("k1", 0, 1), ("k1", 1, None), ("k1", 2, 5)], LAYOUT)
    changes_df = stored.update(
        updates_df, lambda current_df: put(current_df, updates_df, KEY)
    )
    assert rows(changes_df) == [
        ("k1", 1, "update", (1,), (None,)),
        ("k1", 2, "insert", None, (5,)),
    ]
    assert [
        bucket_dir.name for bucket_dir in tmp_path.glob("table/00000001/rows/*=*")
    ] == [target_bucket]
    assert rows(KeyedTable(spark, tmp_path / "table").fetch("k1")) == rows(updates_df)


def test_random_updates_match_dict_model_and_can_be_undone(spark, stored, tmp_path):
    rng, snapshots = Random(0), [rows(stored.read())]
    for _ in range(2):
        upserts = {
            (f"k{rng.randrange(60)}", rng.randrange(3)): rng.choice([None, 1])
            for _ in range(8)
        }
        deleted_keys = [f"k{n}" for n in rng.sample(range(40), 25)]
        updates_df = frame(
            spark, [(*key, value) for key, value in upserts.items()], LAYOUT
        )
        affected_keys_df = updates_df.select("name").union(
            frame(spark, list(zip([*deleted_keys, None])), "name string")
        )
        stored.update(
            affected_keys_df,
            lambda current_df: put(
                current_df.filter(~col("name").isin(deleted_keys)), updates_df, KEY
            ),
        )
        expected = {
            row[:2]: row[2] for row in snapshots[-1] if row[0] not in deleted_keys
        } | upserts
        snapshots.append(sorted((*key, value) for key, value in expected.items()))
        assert rows(KeyedTable(spark, tmp_path / "table").read()) == snapshots[-1]
    for version in (2, 1):
        stored.undo(version)
        assert rows(stored.read()) == snapshots[version - 1]


def test_net_changes_use_change_logs_and_restore_rolls_back_multiple_versions(
    spark, stored
):
    initial_rows = rows(stored.read())
    affected_keys_df = frame(spark, [("k1",), ("new",)], "name string")
    for new_rows in (
        [("k1", 0, 7), ("new", 0, 1), ("new", 1, 1)],
        [("k1", 0, 1), ("k1", 1, None), ("new", 1, 2)],
    ):
        stored.update(affected_keys_df, lambda _: frame(spark, new_rows, LAYOUT))
    net_changes_df = stored.changes_since(0)
    assert rows(net_changes_df) == [
        ("k1", 1, "update", (1,), (None,)),
        ("new", 1, "insert", None, (2,)),
    ]
    assert all("/changes/" in file for file in net_changes_df.inputFiles())
    assert rows(stored.changes_since(1)) == rows(stored.changes(2))
    assert (
        rows(stored.changes_since(2)) == []
        and stored.changes_since(2).columns == net_changes_df.columns
    )
    assert rows(stored.restore(0), "name", "part", "action") == [
        ("k1", 1, "update"),
        ("new", 1, "delete"),
    ]
    assert rows(stored.read()) == initial_rows and rows(stored.changes_since(0)) == []
    with pytest.raises(ValueError, match="no edition 4"):
        stored.changes_since(4)


def test_update_rejects_invalid_keys_and_stale_writer(spark, stored, tmp_path):
    affected_keys_df = frame(spark, [("k1",)], "name string")
    stale_writer = KeyedTable(spark, tmp_path / "table")
    for invalid_row in [("k1", 0, 9), ("k1", None, 9), ("k2", 7, 9)]:
        with pytest.raises(ValueError, match="null, repeated, or not among"):
            stored.update(
                affected_keys_df,
                lambda current_df: current_df.union(
                    frame(spark, [invalid_row], LAYOUT)
                ),
            )
    changes_df = diff(
        frame(spark, [("k1", 0, 9)], LAYOUT),
        stored.read(affected_keys_df),
        KEY,
        {"value": differs},
    )
    stored.update(
        affected_keys_df,
        lambda current_df: apply_changes(current_df, changes_df, KEY, ["value"]),
    )
    with pytest.raises(FileExistsError):
        stale_writer.update(affected_keys_df, lambda current_df: current_df.limit(0))
    assert rows(KeyedTable(spark, tmp_path / "table").fetch("k1"), "value") == [
        (1,),
        (9,),
    ]


def test_refreshing_orders_logs_each_net_change_once(spark, tables, tmp_path):
    def make_order_item(order, product, quantity, order_type="ARS", **attrs):
        return item(
            "order_items",
            order,
            product,
            store="s",
            requestedQuantity=quantity,
            stockOrderType=order_type,
            **attrs,
        )

    export = [
        make_order_item("o1", "same", 7),
        make_order_item("o1", "same", 2, note="kept"),
        make_order_item("o1", "more", 1),
    ]
    export += [
        make_order_item("o1", "gone", 1),
        make_order_item("o1", "manual", 1, "ars"),
        make_order_item("o2", "unlisted", 1),
    ]
    export += [{**make_order_item("o2", "garbled", 1), "attrs": "{"}]
    lines = [
        ("s", "o1", "same", "2.0"),
        ("s", "o1", "more", 9),
        ("s", "o1", "more", 3),
        ("s", "o2", "garbled", 0),
    ]
    lines += [("s", "o3", "new", 1), ("s", "o3", "bad", "some")]
    data = tables(kv_export=export)
    job_kwargs = {"listed_orders": [("s", "o1")] * 2 + [("t", "o2")], "lines": lines}
    with crash_at_publishing("00000001"):
        orders.refresh_replenishment_orders(spark, data, tmp_path, **job_kwargs)
    assert rows(
        orders.refresh_replenishment_orders(spark, data, tmp_path, **job_kwargs)
    ) == [
        ("o1", "gone", "delete", "s", 1, "ARS", None, None, None),
        ("o1", "more", "update", "s", 1, "ARS", "s", 3, "ARS"),
        ("o2", "garbled", "update", None, None, None, "s", 0, "ARS"),
        ("o3", "new", "insert", None, None, None, "s", 1, "ARS"),
    ]
    table_dir = tmp_path / "order_items"
    assert orders.refresh_replenishment_orders(
        spark, Locations(), table=str(table_dir), **job_kwargs
    ).isEmpty()
    assert read_output(spark, table_dir / "0*/changes", "count(*)") == [(4,)]
    assert read_output(
        spark, table_dir / "00000001/quarantine", "product_id", "reason"
    ) == [("bad", "bad_quantity")]
    remaining = rows(
        KeyedTable(spark, table_dir).fetch("o1"),
        "product_id",
        "contains(attrs, 'kept')",
    )
    assert remaining == [("manual", False), ("more", False), ("same", True)]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_tables_prune_buckets_and_join_without_shuffle(
    spread, small, tmp_path
):
    session = apply_default_settings(spread.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    output_dir = tmp_path / "it's here"
    summaries_df = keyed_tables.store_bucketed_invoices(session, small, output_dir)
    assert_matches_sql(summaries_df, "store_bucketed_invoices", small)

    def register_tables():
        job_dir = str(output_dir / "store_bucketed_invoices")
        return [
            register_bucketed_table(session, job_dir, name, key)
            for name, key in keyed_tables.INVOICE_KEYS.items()
        ]

    # Simulate a new Spark application whose catalog does not contain these tables.
    for table in register_tables():
        session.sql(f"drop table {table.name}")
    headers, lines = register_tables()
    plan = get_executed_plan(
        invoices.document_summaries(headers.bucketed, lines.bucketed)
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    doc_name, line_count = max(
        rows(summaries_df, "doc_name", "line_count"), key=lambda row: row[1]
    )
    [(target_file,)] = rows(
        lines.bucketed.filter(col("parent") == doc_name)
        .select(input_file_name())
        .distinct()
    )
    # Corrupt all other buckets so that reading any of them fails.
    for file in output_dir.glob("*/invoice_lines/*.parquet"):
        if file.name != Path(target_file).name:
            file.write_bytes(b"no longer Parquet")
    assert lines.fetch(doc_name).count() == line_count
    # Spark reports the selected buckets in the plan only when the scan keeps its bucketed partitioning.
    session.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    assert "SelectedBucketsCount: 1 out of 8" in get_executed_plan(
        lines.fetch(doc_name)
    )


def test_oversized_invoice_moves_to_overflow_with_its_header(spark, tables, tmp_path):
    data = tables(
        invoices=[{"doc_name": "hot"}, {"doc_name": "cold"}, {"doc_name": "empty"}],
        invoice_lines=[
            line(name, 1, 1, amount=2) for name in ["hot"] * 30 + ["cold", "lost"]
        ],
    )
    summaries_df = keyed_tables.store_bucketed_invoices(
        spark, data, tmp_path, bucket_rows=10
    )
    assert rows(summaries_df, "doc_name", "line_count", "line_total") == [
        ("cold", 1, 2),
        ("empty", 0, 0),
        ("hot", 30, 60),
    ]
    output_dir = tmp_path / "store_bucketed_invoices"
    assert read_output(spark, output_dir / "invoice_lines", "parent") == [
        ("cold",),
        ("lost",),
    ]
    assert (
        register_bucketed_table(
            spark, str(output_dir), "invoice_lines", ["parent", "idx", "line_id"]
        )
        .fetch("hot")
        .count()
        == 30
    )


def test_bucket_byte_limit_applies_regardless_of_row_count(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(bucketing, "BUCKET_BYTES", 25_000)
    names = [f"invoice{number}" for number in range(40)]
    lines = [
        line(name, 1, 1, item_code="x" * 10_000) for name in [*names, *["wide"] * 3]
    ]
    data = tables(
        invoices=[{"doc_name": name} for name in [*names, "wide"]], invoice_lines=lines
    )
    assert_matches_sql(
        keyed_tables.store_bucketed_invoices(spark, data, tmp_path),
        "store_bucketed_invoices",
        data,
    )
    assert int((tmp_path / "store_bucketed_invoices/_buckets").read_text()) == 18
    assert (
        read_output(
            spark, tmp_path / "store_bucketed_invoices/invoice_lines_overflow", "parent"
        )
        == [("wide",)] * 3
    )


def test_hash_tree_prunes_matching_ranges_before_join(spread):
    source_df = spread.range(40_000).selectExpr(
        "string(id % 2) as name", "string(id) as key", "'v' as text", "id as seq"
    )
    modified_text_expr = "case key when '2' then null when '4' then '' else text end"
    target_df = source_df.filter("key != '6'").withColumns(
        {"text": expr(modified_text_expr), "seq": -col("seq")}
    )
    tree = HashTree("name", ["key"], ["text"], "seq", HashTree.bits_for(20_000))
    leaves_df = tree.differing_leaves(tree.build(source_df), tree.build(target_df))
    source_rows, target_rows = (
        set(rows(tree.rows_in(df, leaves_df), "key", "text"))
        for df in (source_df, target_df)
    )
    assert tree.levels == [0, 8, 12] and leaves_df.count() == 3
    assert (
        source_rows - target_rows == {("2", "v"), ("4", "v"), ("6", "v")}
        and len(source_rows | target_rows) < 40
    )


@pytest.mark.parametrize("leaf_rows", [1, 10**9])
def test_applying_write_batches_matches_full_replication(
    spark, small, tmp_path, leaf_rows
):
    keyed_tables.replication_write_batches(spark, small, tmp_path, leaf_rows=leaf_rows)
    columns = ["table_name", "hash_key", "range_key", "attrs"]
    initial_df = InputReader(spark, small).table("kv_export").filter("env = 'staging'")
    staging = {row[:3]: row[3] for row in rows(initial_df, *columns)}
    requests = read_json_output(tmp_path / "replication_write_batches/outbox")
    for request in requests:
        for record in request["items"]:
            staging[request["table_name"], record["hash_key"], record["range_key"]] = (
                record["attrs"]
            )
    assert staging == {
        row[:3]: row[3]
        for row in rows(keyed_tables.replicate_tables(spark, small), *columns)
    }
    assert max(len(request["items"]) for request in requests) <= 25


def test_replication_compares_and_counts_only_latest_versions(spark, tables, tmp_path):
    def make_versions(key, live, staging, table="t"):
        versions_by_env = {"live": live, "staging": staging}
        return [
            {**item(table, key, env=env), "attrs": attrs}
            for env, versions in versions_by_env.items()
            for attrs in versions
        ]

    export = (
        make_versions("swapped", "ab", "ba")
        + make_versions("healed", "ab", "cb")
        + make_versions("null", [None], [None])
    )
    export += (
        make_versions("blank", [None], [""])
        + make_versions("new", "a", "")
        + make_versions("theirs", "", "a")
    )
    data = tables(
        kv_export=export
        + make_versions("k", "a", "", "live_only")
        + make_versions("k", "a", "b", "store_prices")
    )
    with crash_at_publishing("replication_write_batches"):
        keyed_tables.replication_write_batches(spark, data, tmp_path, batch_size=2)
    batches_df = keyed_tables.replication_write_batches(
        spark, data, tmp_path, batch_size=2, leaf_rows=1
    )
    assert rows(batches_df, "batch_no", "slot", "hash_key", "action", "attrs") == [
        (0, 0, "swapped", "replaced", "b"),
        (0, 1, "blank", "replaced", None),
        (1, 0, "new", "added", "a"),
    ]
    count_columns = ["table_name", "items_read", "items_equal", "items_put", "batches"]
    assert read_output(
        spark, tmp_path / "replication_write_batches/counts", *count_columns
    ) == [("t", 5, 2, 3, 2)]
    keyed_tables.replication_write_batches(
        spark, data, tmp_path / "all", put_equal=True
    )
    assert read_output(
        spark, tmp_path / "all/replication_write_batches/counts", *count_columns
    ) == [("t", 5, 2, 5, 1)]

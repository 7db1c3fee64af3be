import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from shelfledger import Locations
from shelfledger.cli import discover_jobs
from shelfledger.sources import increments
from shelfledger.sources.increments import IncrementStore, IncrementalTable
from shelfledger.sources.landing import land_files
from shelfledger.sources.lookups import LookupTable
from shelfledger.streaming import billing, picking, stock, uploads
from shelfledger.streaming.runner import StreamJob
from tests.support import (
    WAREHOUSE_TABLES,
    assert_matches_sql,
    crash_at_publishing,
    make_file_lines,
    frame,
    read_output,
    pick,
    rows,
    make_bin_row,
    make_voucher,
    write_table,
)

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


@pytest.fixture
def deliver(spark, tables, tmp_path):
    """Return a helper that appends a file to an input table, runs a job on all landed files and returns its result."""

    def append_and_run(job, table, new_rows, **static_tables):
        inbox = tmp_path / "inbox" / table
        write_table(inbox / f"{len(list(inbox.glob('*')))}.parquet", table, new_rows)
        input_dirs = {folder.name: folder for folder in inbox.parent.iterdir()}
        return job(spark, Locations(tables(**static_tables), **input_dirs), tmp_path)

    return append_and_run


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_recovers_from_crashes_before_and_after_publish(
    spark, small, tmp_path, name
):
    with crash_at_publishing("00000001"):
        STREAMING_JOBS[name](spark, small, tmp_path)
    assert IncrementStore(spark, tmp_path, name).published() == 1
    with crash_at_publishing("00000001", after=True):
        STREAMING_JOBS[name](spark, small, tmp_path)
    assert_matches_sql(STREAMING_JOBS[name](spark, small, tmp_path), name, small)
    assert IncrementStore(spark, tmp_path, name).published() == 3


def test_each_mispriced_line_is_alerted_exactly_once(spark, small, tmp_path):
    for _ in range(2):
        totals_df = billing.stream_price_audit(spark, small, tmp_path)
    alerts = rows(
        IncrementStore(spark, tmp_path, "stream_price_audit").read(
            billing.PRICE_ALERTS_TABLE
        ),
        "line_id",
    )
    assert (
        len(alerts) == len(set(alerts)) == rows(totals_df, "sum(wrong_lines)")[0][0] > 0
    )


def test_late_pick_revalidates_subsequent_picks(deliver):
    def run_batch(*picks):
        states_df = deliver(
            picking.stream_pick_validation, "picks", picks, **WAREHOUSE_TABLES
        )
        return rows(
            states_df, "accepted_picks", "wrong_destination", "last_seq", "destination"
        )

    other_store = {"item_request": "r2", "destination": "s2"}
    assert run_batch(pick(seq=5), pick(seq=6)) == [(2, 0, 6, "s1")]
    assert run_batch(pick(seq=7, **other_store)) == [(2, 1, 6, "s1")]
    assert run_batch(pick(seq=7, **other_store)) == [(2, 1, 6, "s1")]
    assert run_batch(pick(seq=1, **other_store)) == [(2, 2, 7, "s2")]


def test_late_pick_merges_two_sessions(deliver):
    def run_batch(*events):
        picks = [
            pick(seq=seq, picker="p", picked_at=f"2023-04-01 {time}")
            for seq, time in events
        ]
        return rows(
            deliver(picking.stream_picker_sessions, "picks", picks),
            "first_pick",
            "pick_count",
        )

    first_start = datetime(2023, 4, 1, 10)
    second_start = datetime(2023, 4, 1, 10, 30, 1)
    assert run_batch((1, "10:00:00"), (2, "10:15:00"), (3, "10:30:01")) == [
        (first_start, 2),
        (second_start, 1),
    ]
    assert run_batch((4, "10:20:00"), (1, "10:00:00")) == [(first_start, 4)]


def test_pick_joins_late_arriving_request(deliver, tmp_path):
    write_table(tmp_path / "inbox/item_requests/0.parquet", "item_requests", [])
    picks = [
        pick(seq=1, picked_at="2023-04-02 08:00:00"),
        pick(seq=2, picked_at="2023-04-02 08:00:00.000001"),
    ]
    request = {"doc_name": "r1", "creation": "2023-04-01 08:00:00"}
    assert deliver(picking.stream_request_pick_delay, "picks", picks).isEmpty()
    assert rows(
        deliver(picking.stream_request_pick_delay, "item_requests", [request])
    ) == [(1, "r1", None, 86400)]
    assert rows(deliver(picking.stream_request_pick_delay, "picks", picks)) == [
        (1, "r1", None, 86400)
    ]


def test_voucher_is_counted_once_when_resent_or_split_across_batches(
    spark, deliver, tmp_path
):
    def run_batch(*vouchers):
        lines = make_file_lines("movements", *vouchers)
        balances_df = deliver(
            stock.stream_bin_balances, "input_files", lines, bins=[make_bin_row("a", 5)]
        )
        return rows(balances_df, "vouchers", "balance")

    first_voucher = make_voucher("v1", ["-sk_in_shelf"], [("a", 2), ("binless", 1)])
    assert run_batch(first_voucher, make_voucher("v2", ["=sk_in_shelf"], [])) == [
        (1, 3)
    ]
    assert run_batch(
        first_voucher, make_voucher("v1", ["-sk_in_shelf"], [("a", 4)])
    ) == [(1, -1)]
    quarantined = read_output(
        spark, tmp_path / "stream_bin_balances/0*/quarantine", "reason"
    )
    assert quarantined == [("bad_operation",), ("no_bin",)]


def test_upsert_keeps_latest_order_line_when_out_of_order(deliver):
    def run_batch(seq, text):
        header, record = make_file_lines(
            "order_items", "store,order,product,quantity", text
        )
        return rows(
            deliver(
                uploads.stream_order_item_upserts,
                "input_files",
                [header, {**record, "seq": seq}],
            )
        )

    assert run_batch(20, "s,o,p,2") == [("o", "p", "s", 2, 20, 1)]
    assert run_batch(10, "s,o,p,1") == [("o", "p", "s", 2, 20, 2)]


def test_raw_files_are_landed_once_and_streamed_incrementally(spark, tmp_path):
    def run_batch(file_name, *records):
        (tmp_path / "inbox/order_items").mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox/order_items" / file_name).write_text(
            "\n".join(["store,order,product,quantity", *records])
        )
        data = Locations(input_files=land_files(spark, tmp_path / "inbox", tmp_path))
        return rows(
            uploads.stream_order_item_upserts(spark, data, tmp_path),
            "requested_quantity",
            "versions",
        )

    assert run_batch("monday 1.csv", "s,o,p,1", "s,o,p,some") == [(1, 1)]
    assert run_batch("friday.csv", "s,o,p,5") == [(5, 2)]
    assert read_output(
        spark, tmp_path / "stream_order_item_upserts/quarantine", "seq", "reason"
    ) == [(3, "bad_quantity")]


def test_continuous_stream_runs_until_stopped_and_preserves_session_conf(
    spark, small, tmp_path
):
    original_conf = spark.conf.getAll
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            billing.stream_daily_billing,
            spark,
            small,
            tmp_path,
            every="100 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        query.processAllAvailable()
        still_running = not future.done()
        query.stop()
    assert still_running and spark.conf.getAll == original_conf
    assert_matches_sql(future.result(), "stream_daily_billing", small)


def test_stream_restart_with_different_settings_is_rejected(spark, small, tmp_path):
    billing.stream_daily_billing(spark, small, tmp_path)
    with pytest.raises(FileExistsError, match="other settings"):
        billing.stream_daily_billing(spark, small, tmp_path, zone="UTC")


def test_out_of_range_timestamps_are_quarantined_without_failing_stream(
    spark, deliver, tmp_path
):
    start_times = [0, 1_680_000_000_000_000_000, -(2**63), None]
    lines = make_file_lines(
        "responses",
        *({"job": "j", "status": 500, "started_ms": start} for start in start_times),
        "{",
    )
    windows_df = deliver(uploads.stream_request_failure_alerts, "input_files", lines)
    assert rows(windows_df) == [("j", datetime(1970, 1, 1), 1, 1, False)]
    quarantined = read_output(
        spark, tmp_path / "stream_request_failure_alerts/quarantine", "seq", "reason"
    )
    assert quarantined == [
        (2, "impossible_time"),
        (3, "impossible_time"),
        (5, "unreadable"),
    ]


def test_state_store_uses_session_shuffle_partitions(spark, small, tmp_path):
    session = spark.newSession()
    num_partitions = spark.sparkContext.defaultParallelism + 1
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    billing.stream_daily_billing(session, small, tmp_path)
    assert (
        len(list(tmp_path.glob("*/checkpoints/increments/state/0/[0-9]*")))
        == num_partitions
    )


@pytest.mark.parametrize("name", ["stream_bin_balances", "stream_pick_validation"])
def test_bucketed_lookup_tables_are_built_once_and_preserve_results(
    spark, small, monkeypatch, name
):
    init_calls = []
    original_init = LookupTable.__init__
    monkeypatch.setattr("shelfledger.sources.lookups.BUCKET_ROWS", 25)
    monkeypatch.setattr(
        LookupTable, "__init__", lambda *args: init_calls.append(original_init(*args))
    )
    assert_matches_sql(STREAMING_JOBS[name](spark, small), name, small)
    assert len(init_calls) == (1 if name == "stream_bin_balances" else 3)


def test_bucketed_lookup_table_prunes_by_key_and_refreshes_on_file_change(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfledger.sources.lookups.BUCKET_ROWS", 2)
    write_table(
        tmp_path / "bins/0.parquet",
        "bins",
        [make_bin_row(code, 1) for code in "abcdefghijklmnopa"],
    )
    job = StreamJob(spark, Locations(bins=tmp_path / "bins"), tmp_path, "job", None)

    def lookup_bins(*codes):
        return job.lookup("bins", "item_code").covering(
            frame(spark, list(zip(codes)), "code string"), "code"
        )

    assert (
        rows(lookup_bins("a", None, "z")) == [("a",), ("a",)]
        and rows(lookup_bins()) == []
    )
    assert len({path.rpartition("/")[0] for path in lookup_bins("a").inputFiles()}) == 1
    write_table(tmp_path / "bins/1.parquet", "bins", [make_bin_row("z", 1)])
    assert rows(lookup_bins("z")) == [("z",)]


def test_static_lookups_are_cached_until_files_change(spark, tmp_path):
    write_table(tmp_path / "invoices/0.parquet", "invoices", [{"doc_name": "a"}])
    job = StreamJob(
        spark, Locations(invoices=tmp_path / "invoices"), tmp_path, "job", None
    )
    first_df, second_df = (
        job.prepared("invoices", lambda df: df.select("doc_name")) for _ in range(2)
    )
    assert first_df is second_df
    write_table(tmp_path / "invoices/1.parquet", "invoices", [{"doc_name": "b"}])
    assert rows(job.prepared("invoices", lambda df: df.select("doc_name"))) == [
        ("a",),
        ("b",),
    ]


@pytest.fixture
def lookups(monkeypatch):
    """Compact every two batches into tiny buckets and record the directories scanned by each table's latest lookup."""
    monkeypatch.setattr(increments, "COMPACT_EVERY", 2)
    monkeypatch.setattr(increments, "BUCKET_ROWS", 1)
    scanned_dirs = {}
    original_read = IncrementStore.read

    def read_and_record(tables, table, touching=None):
        result_df = original_read(tables, table, touching)
        if touching is not None:
            table_files = set(result_df.inputFiles()) - set(touching.inputFiles())
            scanned_dirs[table.name] = {path.split("/")[-2] for path in table_files}
        return result_df

    monkeypatch.setattr(IncrementStore, "read", read_and_record)
    return scanned_dirs


def day_bucket(day):
    return f"archive_bucket={(datetime(2023, 4, day) - datetime(1970, 1, 1)).days}"


def test_compaction_keeps_latest_rows_and_merges_archives(spark, tmp_path, lookups):
    table = IncrementalTable("totals", "key string, value int", key=("key",))
    store = IncrementStore(spark, tmp_path, "job")
    for changes in (
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 2)],
        [(None, 3), ("c", 3)],
        [],
        [("c", 4)],
    ):
        increment = store.begin()
        increment.publish(totals=increment.upsert(frame(spark, changes, table.schema)))
        store.compact(table)
    assert rows(store.read(table)) == [(None, 3), ("a", 2), ("b", 1), ("c", 4)]
    assert all(
        "/totals-0-3/" in path or "/00000004/" in path
        for path in store.read(table).inputFiles()
    )
    assert rows(store.read(table, touching=frame(spark, [(None,)], "key string"))) == [
        (None, 3)
    ]
    assert len(lookups["totals"] - {"totals"}) == 1


def test_key_lookup_cost_is_independent_of_archive_size(
    spark, tmp_path, lookups, monkeypatch
):
    monkeypatch.setattr(increments, "BUCKET_ROWS", 100)
    table = IncrementalTable("totals", "key bigint, value int", key=("key",))
    store = IncrementStore(spark, tmp_path, "job")
    for value, key_range in enumerate(
        [(0, 900), (900, 2000), (0, 0), (0, 0), (0, 250), (0, 0)]
    ):
        increment = store.begin()
        increment.publish(
            totals=increment.upsert(
                spark.range(*key_range).selectExpr("id as key", f"{value} as value")
            )
        )
        store.compact(table)
    bucket_counts = {
        archive.name: len([*archive.glob("rows/*=*")])
        for archive in (tmp_path / "job/archives").iterdir()
    }
    assert bucket_counts == {"totals-0-1": 20, "totals-0-3": 20, "totals-4-5": 3}
    result_df = store.read(table, touching=frame(spark, [(7,)], "key bigint"))
    assert (
        rows(result_df) == [(7, 4)]
        and spark.read.parquet(*result_df.inputFiles()).count() < 300
    )
    keys_df = frame(spark, [(249,), (250,), (1999,), (2000,), (None,)], "key bigint")
    assert rows(store.read(table, touching=keys_df)) == [(249, 4), (250, 0), (1999, 1)]


def test_archive_without_bucket_metadata_defaults_to_256_buckets(
    spark, tmp_path, lookups
):
    table = IncrementalTable("totals", "key string, value int", key=("key",))
    store = IncrementStore(spark, tmp_path, "job")
    for key in "ab":
        increment = store.begin()
        increment.publish(
            totals=increment.upsert(frame(spark, [(key, 1)], table.schema))
        )
    archive_df = spark.read.parquet(store.pattern(table)).withColumn(
        "archive_bucket", table.bucket(256)
    )
    archive_df.write.partitionBy("archive_bucket").parquet(
        str(tmp_path / "job/archives/totals-0-1/rows")
    )
    assert rows(store.read(table, touching=frame(spark, [("b",)], "key string"))) == [
        ("b", 1)
    ]
    assert [name.partition("=")[0] for name in lookups["totals"]] == ["archive_bucket"]


def test_voucher_split_across_batches_scans_one_ledger_bucket(deliver, lookups):
    for names, qty in (("abcdef", 1), ("ghijkl", 1), ("c", 2)):
        lines = make_file_lines(
            "movements",
            *(make_voucher(name, ["+sk_in_shelf"], [("a", qty)]) for name in names),
        )
        balances_df = deliver(
            stock.stream_bin_balances, "input_files", lines, bins=[make_bin_row("a", 0)]
        )
    assert rows(balances_df, "vouchers", "balance") == [(12, 14)]
    assert [name.partition("=")[0] for name in lookups["ledger"]] == ["archive_bucket"]


def test_late_pick_replays_one_history_bucket(deliver, lookups):
    warehouse = {
        **WAREHOUSE_TABLES,
        "containers": [{"doc_name": name} for name in "abcdef"],
    }
    late_picks = [pick(seq=1, container="c", item_request="r2", destination="s2")]
    for picks in (
        *(
            [pick(seq=base + ord(name), container=name) for name in "abcdef"]
            for base in (0, 100)
        ),
        late_picks,
    ):
        states_df = deliver(picking.stream_pick_validation, "picks", picks, **warehouse)
    assert rows(
        states_df.filter("wrong_destination > 0"), "container", "wrong_destination"
    ) == [("c", 2)]
    assert [name.partition("=")[0] for name in lookups["picks"]] == ["archive_bucket"]


def test_late_pick_scans_only_affected_session_day_buckets(deliver, lookups):
    def run_batch(*timestamps):
        picks = [
            pick(
                seq=int(ts[:2] + ts[3:5] + ts[6:]),
                picker="p",
                picked_at=f"2023-04-{ts}",
            )
            for ts in timestamps
        ]
        return rows(
            deliver(picking.stream_picker_sessions, "picks", picks),
            "first_pick",
            "pick_count",
        )

    run_batch("01 23:45", "02 00:10", "03 12:00")
    run_batch("04 23:55", "05 00:05")
    assert run_batch("01 23:58")[0] == (datetime(2023, 4, 1, 23, 45), 3)
    assert lookups["sessions"] == {day_bucket(1), day_bucket(2)}
    assert [count for _, count in run_batch("02 00:20", "04 23:40")] == [4, 1, 3]


def test_very_late_event_does_not_scan_intervening_day_buckets(
    deliver, lookups, tmp_path
):
    write_table(tmp_path / "inbox/picks/0.parquet", "picks", [])
    for days in (range(1, 5), range(5, 10)):
        requests = [
            {"doc_name": str(day), "creation": f"2023-04-0{day} 20:00"} for day in days
        ]
        deliver(picking.stream_request_pick_delay, "item_requests", requests)
    picks = [
        pick(seq=day, item_request=str(day), picked_at=f"2023-04-0{day + 1} 06:00")
        for day in (1, 8)
    ]
    assert (
        rows(deliver(picking.stream_request_pick_delay, "picks", picks), "wait_seconds")
        == [(36000,)] * 2
    )
    assert lookups["arrivals"] == set(map(day_bucket, (1, 2, 8, 9)))

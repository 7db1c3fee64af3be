import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from shelfledger import Locations
from shelfledger.jobs import keyed_tables, uploads
from tests.support import (
    crash_at_publishing,
    make_file_lines,
    item,
    read_output,
    rows,
    snapshot,
    tagged,
)


def test_interrupted_replication_resumes_with_unfinished_tables(
    spark, tables, tmp_path
):
    data = tables(
        kv_export=[
            *(item("rules", key, value=value) for key, value in (("a", 1), ("b", 2))),
            *(
                item("rules", key, env="staging", value=value)
                for key, value in (("b", 9), ("c", 3))
            ),
            *(
                item(table, "a", env=env)
                for table in ("../odd name", "secret")
                for env in ("live", "staging")
            ),
            item("live only", "a"),
        ]
    )
    output_dir = tmp_path / "replicate_tables"
    with crash_at_publishing("table-rules"):
        keyed_tables.replicate_tables(spark, data, tmp_path, exclude=["secret"])
    published_files = set(output_dir.glob("table-*/snapshot/part-*"))
    assert [path.parent.parent.name for path in published_files] == [
        "table-..%2Fodd%20name"
    ]

    replicated_df = keyed_tables.replicate_tables(
        spark, data, tmp_path, exclude=["secret"]
    )
    assert published_files < set(output_dir.glob("table-*/snapshot/part-*"))
    assert rows(replicated_df.filter("hash_key = 'a'"), "table_name", "action") == [
        ("../odd name", "replaced"),
        ("rules", "added"),
        ("secret", "kept"),
    ]
    values = {
        key: attrs["value"]["N"]
        for key, attrs in snapshot(spark, output_dir / "table-rules/snapshot").items()
    }
    assert values == {"a": "1", "b": "2", "c": "3"}
    assert read_output(
        spark,
        output_dir / "table-rules/counts",
        "rows_read",
        "rows_added",
        "rows_replaced",
    ) == [(2, 1, 1)]


def test_flattens_deeply_nested_json_lines_export(spark, tmp_path):
    nested = "leaf"
    for _ in range(40):
        nested = [{"in": nested}]
    attrs = tagged(
        {
            "deep": nested,
            "price": Decimal("10.50"),
            "gone": None,
            "on": True,
            "none": [],
            "nil": {},
        }
    )["M"]
    # The second record's JSON is intentionally truncated.
    records = [
        {"seq": 1, "table_name": "t", "attrs": {**attrs, "set": {"SS": ["x"]}}},
        {"seq": 2, "attrs": '{"a":'},
    ]
    (tmp_path / "export.jsonl").write_text("\n".join(map(json.dumps, records)))
    flattened_df = keyed_tables.unwrap_typed_attributes(
        spark, Locations(kv_export=tmp_path / "export.jsonl"), tmp_path
    )
    assert rows(flattened_df, "attr_path", "type_tag", "attr_value") == [
        ("deep" + "[0].in" * 40, "S", "leaf"),
        ("gone", "NULL", None),
        ("on", "BOOL", "true"),
        ("price", "N", "10.50"),
    ]
    assert read_output(
        spark, tmp_path / "unwrap_typed_attributes/quarantine", "seq", "reason"
    ) == [(2, "unreadable")]


def test_keyed_table_is_sorted_by_key_without_data_loss(spread, small, tmp_path):
    written_df = keyed_tables.write_keyed_table(spread, small, tmp_path)
    parts = [
        pq.read_table(part)
        for part in sorted(tmp_path.glob("write_keyed_table/table/part-*"))
    ]
    keys = [(row["parent"], row["idx"]) for part in parts for row in part.to_pylist()]
    assert len(parts) > 1 and keys == sorted(set(keys))
    quarantined = read_output(
        spread, tmp_path / "write_keyed_table/quarantine", "line_id"
    )
    assert sorted(rows(written_df, "line_id") + quarantined) == read_output(
        spread, f"{small}/invoice_lines.parquet", "line_id"
    )


def test_null_key_fails_without_publishing_output(spark, tables, tmp_path):
    with pytest.raises(Exception, match="parent"):
        keyed_tables.write_keyed_table(
            spark, tables(invoice_lines=[{"parent": None}]), tmp_path
        )
    assert not (tmp_path / "write_keyed_table").exists()


def test_malformed_lines_are_reported_with_line_numbers(spark, tables, tmp_path):
    data = tables(
        input_files=make_file_lines("customers", "a,b", '"1,2",3', "1", "", "1,2,", "1")
    )
    summary_df = uploads.validate_control_files(spark, data, tmp_path)
    assert rows(summary_df) == [("customers", "customers/a.csv", 2, 4, 1, 2, 1, 1)]
    malformed = read_output(
        spark, tmp_path / "validate_control_files/misshapen_lines", "line_no", "reason"
    )
    assert malformed == [(3, "short"), (5, "long"), (6, "short")]


def test_outcome_report_counts_retries_and_ignores_duplicate_lines(
    spark, tables, tmp_path
):
    fields = ("request_key", "status", "started_ms", "finished_ms")
    attempts = [
        ("a", 500, 0, 1000),
        ("a", 500, 0, 1000),
        ("a", 200, 5, 1015),
        ("b", 202, 9, 1),
    ]
    responses = [dict(zip(fields, attempt), job="order_item") for attempt in attempts]
    data = tables(input_files=make_file_lines("responses", *responses, "not JSON"))
    outcomes_df = uploads.request_outcome_report(spark, data, tmp_path)
    assert rows(outcomes_df) == [("order_item", 3, 1, 2, 2, 2, Decimal("1.01"))]
    output_dir = tmp_path / "request_outcome_report"
    assert read_output(spark, output_dir / "status_counts", "status", "requests") == [
        (200, 1),
        (202, 1),
        (500, 1),
    ]
    assert read_output(spark, output_dir / "failed_keys", "request_key") == [
        ("a",),
        ("b",),
    ]
    assert read_output(spark, output_dir / "quarantine", "line_text") == [("not JSON",)]
    assert rows(uploads.request_retry_worklist(spark, data), "request_key") == [("b",)]

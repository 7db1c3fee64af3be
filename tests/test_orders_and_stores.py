"""Tests for order and store jobs. All people, phone numbers and addresses are synthetic."""

from shelfledger import Locations
from shelfledger.jobs import orders
from tests.support import (
    make_file_lines,
    item,
    read_json_output,
    read_output,
    rows,
    snapshot,
    tagged,
)


def test_resumed_load_sends_fewer_requests_and_matches_full_load(
    spark, tables, tmp_path
):
    data = tables(
        kv_export=[
            item("order_items", "o", "p1", store="s", stockOrderType="MANUAL"),
            item("order_items", "o", "p9"),
        ],
        input_files=make_file_lines(
            "order_items", "header", "s,o,p1,2", "s,o,p2,many", "s,o,p2,3", "s,o,p2,4"
        ),
    )
    full_load_rows = rows(
        orders.load_replenishment_items(spark, data, tmp_path / "whole")
    )
    assert [(row[1], *row[3:]) for row in full_load_rows] == [
        ("p1", 2, "ARS", "replaced"),
        ("p2", 4, "ARS", "added"),
        ("p9", None, None, "kept"),
    ]
    assert (
        rows(orders.load_replenishment_items(spark, data, tmp_path / "resumed", skip=2))
        == full_load_rows
    )
    full_dir, resumed_dir = (
        tmp_path / run / "load_replenishment_items" for run in ("whole", "resumed")
    )
    assert read_output(spark, resumed_dir / "order_items") == read_output(
        spark, full_dir / "order_items"
    )
    assert read_output(spark, full_dir / "quarantine", "line_no", "reason") == [
        (3, "bad_quantity")
    ]
    assert len(read_json_output(full_dir / "requests")) == 2
    assert [
        (request["path"], request["body"])
        for request in read_json_output(resumed_dir / "requests")
    ] == [
        ("/store/s/order/o/item/p2", {"requestedQuantity": 4, "stockOrderType": "ARS"})
    ]


def test_purge_deletes_only_replenishment_items_of_listed_store(
    spark, tables, tmp_path
):
    existing_items = {
        "p1": ("s", "ARS"),
        "p2": ("s", "ars"),
        "p3": ("other", "ARS"),
        "p4": ("s", None),
    }
    data = tables(
        kv_export=[
            item("order_items", "o", p, store=s, stockOrderType=t)
            for p, (s, t) in existing_items.items()
        ]
    )
    listed_orders = [("s", "o"), ("s", "o"), (None, "o")]
    remaining = rows(
        orders.purge_replenishment_items(
            spark, data, tmp_path, listed_orders=listed_orders
        )
    )
    assert [row[1] for row in remaining] == ["p2", "p3", "p4"]
    output_dir = tmp_path / "purge_replenishment_items"
    assert read_json_output(output_dir / "requests") == [
        {
            "method": "DELETE",
            "path": "/store/s/order/o/items",
            "body": {"stockOrderType": "ARS"},
        }
    ]
    rerun_df = orders.purge_replenishment_items(
        spark,
        Locations(order_items=output_dir / "order_items"),
        listed_orders=listed_orders,
    )
    assert rows(rerun_df) == remaining


def test_limits_are_raised_but_never_lowered_or_created(spark, tables, tmp_path):
    data = tables(
        kv_export=[
            item(
                "rules",
                "STORE#1",
                "P",
                maxLimit={"value": 10, "unit": "case"},
                minLimit={"value": 1},
            ),
            item("rules", "STORE#2", "P", maxLimit={"value": 50}),
            item("rules", "STORE#3", "P"),
            item("rules", "ZONE#1", "P", maxLimit={"value": 10}),
        ]
    )
    limits_df = orders.raise_store_limits(
        spark, data, tmp_path, product_levels=["P"], floor=45
    )
    assert [limit for _, limit in rows(limits_df, "location_level", "max_limit")] == [
        45,
        50,
        None,
        10,
    ]
    rules_dir = tmp_path / "raise_store_limits/rules"
    expected_attrs = {
        "maxLimit": {"value": 45, "unit": "case"},
        "minLimit": {"value": 1},
    }
    assert snapshot(spark, rules_dir)["STORE#1"] == tagged(expected_attrs)["M"]
    rerun_df = orders.raise_store_limits(
        spark, Locations(rules=rules_dir), product_levels=["P"], floor=45
    )
    assert rerun_df.filter("raised").isEmpty()

"""Tests for the exact API requests that jobs build, and for jobs that repair links, duplicates and open requests."""

import json

import pytest

from shelfledger import Locations
from shelfledger.jobs import catalog, invoices
from tests.support import (
    alias,
    barcode,
    item,
    read_json_output,
    read_output,
    make_price_rows,
    rows,
    snapshot,
    tagged,
)

OUTBOX_TABLES = ("product_outbox", "variant_outbox", "item_outbox", "held")
API_RESPONSES = [
    ("product", "new", 200, "P"),
    ("variant", "002-5", 500, "wrong"),
    ("variant", "003-5", 200, "V"),
]


@pytest.fixture
def new_range(tables):
    """Build a catalog where a new product gets one reassigned and one new variant, and an existing one gets new variants."""
    variant_attrs = {"barcode": "001", "mrp": 5, "bundleQty": 1, "maxQty": 3}
    barcodes = [
        *barcode("001", "new", 1, 5),
        *barcode("002", "new", 1, 5),
        *barcode("003", "old", 1, 5),
    ]
    return tables(
        catalog_sources=[
            alias("new"),
            *barcodes,
            *barcode("004", "old", 1, 5),
            *barcode("005", "nobody", 1, 5),
        ],
        kv_export=[
            item("products", "p", erpId="old"),
            item("variants", "v", productId="p", erpId="001-5", **variant_attrs),
        ],
        item_master=[{"item_code": code} for code in ("001-5", "002-5", "003-5")],
    )


def test_requests_with_unresolved_ids_are_held(spark, new_range, tmp_path):
    requests_df = catalog.catalog_sync_outbox(spark, new_range, tmp_path)
    assert rows(requests_df.filter("method = 'POST'"), "erp_id", "path", "held") == [
        ("002-5", "/product/new-product:new/variant", True),
        ("003-5", "/product/p/variant", False),
        ("004-5", "/product/p/variant", False),
        ("new", "/product", False),
    ]
    assert rows(requests_df.filter("method = 'PUT' and held"), "path", "body") == [
        (
            "/api/resource/Item/001-5",
            '{"product_id_sp":"new-product:new","variant_id_sp":"v"}',
        ),
        (
            "/api/resource/Item/002-5",
            '{"product_id_sp":"new-product:new","variant_id_sp":"new-variant:002-5"}',
        ),
        (
            "/api/resource/Item/003-5",
            '{"product_id_sp":"p","variant_id_sp":"new-variant:003-5"}',
        ),
        ("/product/p/variant/v", '{"productId":"new-product:new"}'),
    ]
    output_dir = tmp_path / "catalog_sync_outbox/sync_requests"
    assert [
        len(read_json_output(output_dir / f"{entity}_outbox"))
        for entity in ("product", "variant", "item")
    ] == [1, 2, 0]
    assert len(read_json_output(output_dir / "held")) == 5
    assert read_output(spark, output_dir / "quarantine", "erp_id") == [("005-5",)]
    assert read_output(spark, output_dir / "without_item", "item_code") == [("004-5",)]


def test_responses_release_held_requests_and_failed_create_stays_unlinked(
    spark, new_range, tmp_path
):
    catalog.sync_whole_catalog(spark, new_range, tmp_path, replies=API_RESPONSES)
    output_dir = tmp_path / "sync_whole_catalog"
    links = read_output(
        spark,
        output_dir / "link_item_master/item_master",
        "item_code",
        "product_id_sp",
        "variant_id_sp",
    )
    assert links == [("001-5", "P", "v"), ("002-5", None, None), ("003-5", "p", "V")]
    paths = {
        name: sorted(
            request["path"]
            for request in read_json_output(output_dir / "sync_requests" / name)
        )
        for name in OUTBOX_TABLES
    }
    assert paths == {
        "product_outbox": [],
        "variant_outbox": [
            "/product/P/variant",
            "/product/p/variant",
            "/product/p/variant/v",
        ],
        "item_outbox": ["/api/resource/Item/001-5", "/api/resource/Item/003-5"],
        "held": ["/api/resource/Item/002-5"],
    }


def test_item_links_are_repaired_from_latest_app_variant(spark, tables, tmp_path):
    existing_links = {
        "kept": "v-kept",
        "linked": "",
        "relinked": "old",
        "unconfirmed": "gone",
        "unlinked": None,
    }
    variants = [
        item("variants", f"v-{code}", erpId=code, productId="p")
        for code in existing_links
        if code != "unconfirmed"
    ]
    data = tables(
        item_master=[
            {"item_code": code, "product_id_sp": "p", "variant_id_sp": link}
            for code, link in existing_links.items()
        ],
        kv_export=[
            *variants,
            item("variants", "w", erpId="unlinked"),
            item("variants", "x", erpId="?", productId="p"),
        ],
    )
    repaired_df = catalog.repair_item_links(spark, data, tmp_path)
    expected_links = ["v-kept", "v-linked", "v-relinked", "gone", None]
    assert rows(repaired_df, "item_code", "action", "variant_id_sp") == list(
        zip(existing_links, existing_links, expected_links)
    )
    output_dir = tmp_path / "repair_item_links"
    assert {
        request["path"]: request["body"]
        for request in read_json_output(output_dir / "outbox")
    } == {
        "/api/resource/Item/linked": {
            "product_id_sp": "p",
            "variant_id_sp": "v-linked",
        },
        "/api/resource/Item/relinked": {
            "product_id_sp": "p",
            "variant_id_sp": "v-relinked",
        },
    }
    assert read_output(spark, output_dir / "without_item", "item_code") == [("?",)]
    rerun_df = catalog.repair_item_links(
        spark, Locations(data, item_master=output_dir / "item_master")
    )
    assert set(rows(rerun_df, "action")) == {("kept",), ("unconfirmed",), ("unlinked",)}


def test_duplicates_merge_into_latest_product(spark, tables, tmp_path):
    data = tables(
        kv_export=[
            *(
                item("products", key, erpId=erp_id)
                for key, erp_id in zip("abcde", ("tea", "tea", "tea", "", ""))
            ),
            item("variants", "v", productId="a", mrp=1),
            *(
                item("order_items", order, product)
                for order, product in ("1a", "1b", "2a", "2c")
            ),
            *(item("rules", "all", level) for level in ("PRODUCT#b", "a")),
        ],
        item_master=[{"item_code": "001", "product_id_sp": "b"}],
    )
    assert rows(catalog.merge_duplicate_products(spark, data, tmp_path)) == [
        ("item_master", "001", "", "repoint", "b", "c"),
        ("order_items", "1", "a", "conflict", "a", "c"),
        ("order_items", "1", "b", "rekey", "b", "c"),
        ("order_items", "2", "a", "conflict", "a", "c"),
        ("products", "a", "", "delete", "a", "c"),
        ("products", "b", "", "delete", "b", "c"),
        ("rules", "all", "PRODUCT#b", "rekey", "b", "c"),
        ("variants", "v", "", "repoint", "a", "c"),
    ]
    output_dir = tmp_path / "merge_duplicate_products"
    assert snapshot(spark, output_dir / "products").keys() == set("cde")
    assert snapshot(spark, output_dir / "variants") == {
        "v": tagged({"productId": "c", "mrp": 1})["M"]
    }
    assert read_output(
        spark, output_dir / "order_items", "seq", "hash_key", "range_key"
    ) == [(8, "1", "c"), (10, "2", "c")]
    assert read_output(spark, output_dir / "rules", "range_key") == [
        ("PRODUCT#c",),
        ("a",),
    ]
    assert read_output(spark, output_dir / "quarantine", "seq") == [(7,), (9,)]
    merged_paths = {
        name: output_dir / name
        for name in ("products", "variants", "order_items", "rules", "item_master")
    }
    assert catalog.merge_duplicate_products(spark, Locations(**merged_paths)).isEmpty()


def test_tax_reversal_builds_draft_then_submit_requests(spark, tables, tmp_path):
    data = tables(price_list=make_price_rows("TAX-ADJ", 30, None))
    requests_df = invoices.tax_reversal_requests(
        spark, data, tmp_path, amounts=[('the "é"', "10.50")], warehouse="W"
    )
    draft_body = (
        '{"customer":"the \\"é\\"","is_return":1,"print_note_reference":null,"source_warehouse":"W",'
        '"do_not_submit":true,"items":[{"item_code":"TAX-ADJ","qty":-1}]}'
    )
    submit_body = '{"tcs":-10.5,"grand_total_new":-40.5,"rounded_grand_total":-40,"retail_grand_total":null}'
    assert rows(requests_df, "step", "operation", "body") == [
        (1, "create_draft", draft_body),
        (2, "submit", submit_body),
    ]
    outbox = read_json_output(tmp_path / "tax_reversal_requests/outbox")
    assert [request["body"] for request in outbox] == [
        json.loads(draft_body),
        json.loads(submit_body),
    ]

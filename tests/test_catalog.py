from decimal import Decimal

import pytest

from shelfledger import Locations
from shelfledger.jobs import catalog, catalog_loads, feeds
from tests.support import (
    alias,
    assert_matches_sql,
    barcode,
    crash_at_publishing,
    make_file_lines,
    item,
    read_json_output,
    read_output,
    rows,
    snapshot,
    tagged,
)


def make_replenishment_request(product_key, mx, visibility):
    return {
        "source_table": "alias_replenishment",
        "alias": product_key,
        "mx": mx,
        "visibility": visibility,
    }


def test_level_3_category_requires_level_2(spark, tables):
    data = tables(
        catalog_sources=[
            alias("1", cat_3="b"),
            alias("2", cat_2="a"),
            alias("3", cat_2="a", cat_3="b"),
        ]
    )
    assert rows(catalog.product_catalog(spark, data), "seq", "categories") == [
        (1, []),
        (2, ["a"]),
        (3, ["a", "b"]),
    ]


def test_bundle_sizes_and_order_limits(spark, tables, tmp_path):
    data = tables(
        catalog_sources=[
            *barcode("001", "price tiers", 6, 350, 351, 10.5),
            *barcode("002", "double arithmetic", 7, 100),
            make_replenishment_request("double arithmetic", 61.0, 0.0),
            *barcode("003", "half-known demand", 1, 400),
            make_replenishment_request("half-known demand", 90.0, None),
            make_replenishment_request("half-known demand", 2.2, 1.0),
            *barcode("004", "partly stocked", 2, 10),
            *barcode("005", "partly stocked", 9),
            *barcode("006", "empty bundle", 0, 10),
            *barcode("007", "unknown bundle", None, 10),
        ]
    )
    assert rows(
        catalog.variant_catalog(spark, data, tmp_path),
        "erp_id",
        "bundle_qty",
        "max_qty",
    ) == [
        ("001-10.5", 6, 18),
        ("001-350", 6, 18),
        ("001-351", 6, 6),
        ("002-100", 7, 60),
        ("003-400", 1, 3),
        ("004-10", 2, 6),
        ("007-10", None, None),
    ]
    assert read_output(
        spark, tmp_path / "variant_catalog/quarantine", "barcode", "reason"
    ) == [("006", "zero_bundle")]
    assert rows(
        catalog.variant_catalog(spark, data, whole_bundles=True).filter(
            "barcode = '002'"
        ),
        "max_qty",
    ) == [(56,)]


def test_mirror_products_patches_only_changed_fields(spark, tables, tmp_path):
    data = tables(
        catalog_sources=[
            alias("same", cat_2="moved"),
            alias("unbranded"),
            alias("new", "first"),
            alias("new", "last"),
        ],
        kv_export=[
            item("products", "p1", erpId="same", name="name", brand=""),
            item(
                "products",
                "p2",
                erpId="unbranded",
                name="name",
                brand="x",
                undeclared={"kept": [1]},
            ),
        ],
    )
    mirrored_df = catalog.mirror_products(spark, data, tmp_path)
    output_dir = tmp_path / "mirror_products"
    assert rows(mirrored_df, "erp_id", "name", "brand", "action") == [
        ("new", "last", None, "create"),
        ("same", "name", "", "keep"),
        ("unbranded", "name", None, "update"),
    ]
    assert sorted(
        (request["method"], request["path"], request["body"])
        for request in read_json_output(output_dir / "requests")
    ) == [
        (
            "POST",
            "/product",
            {"brand": None, "categories": [], "erpId": "new", "name": "last"},
        ),
        ("PUT", "/product/p2", {"brand": None}),
    ]
    assert read_output(spark, output_dir / "quarantine", "name", "reason") == [
        ("first", "superseded")
    ]
    expected_attrs = {
        "erpId": "unbranded",
        "name": "name",
        "brand": None,
        "undeclared": {"kept": [1]},
    }
    assert snapshot(spark, output_dir / "products")["p2"] == tagged(expected_attrs)["M"]

    rerun_df = catalog.mirror_products(
        spark, data, tmp_path / "again", target=output_dir / "products"
    )
    assert rows(rerun_df, "action") == [("keep",)] * 3
    assert read_output(
        spark, tmp_path / "again/mirror_products/products"
    ) == read_output(spark, output_dir / "products")


@pytest.fixture
def moved_variant(tables):
    variant_attrs = {
        "barcode": "001",
        "mrp": Decimal("10.50"),
        "bundleQty": 1,
        "maxQty": 3,
    }
    return tables(
        catalog_sources=[
            *barcode("001", "b", 1, 10.5),
            *barcode("002", "b", 1, 5),
            *barcode("003", "nobody", 1, 5),
        ],
        kv_export=[
            item("products", "p1", erpId="a"),
            item("products", "p2", erpId="b"),
            item("variants", "v", productId="p1", erpId="001-10.5", **variant_attrs),
            item("variants", "retired", productId="p1", erpId="999-1"),
        ],
        item_master=[
            {"item_code": "001-10.5", "product_id_sp": "p1", "variant_id_sp": "v"}
        ],
    )


def test_moved_variant_request_path_uses_previous_product_id(
    spark, moved_variant, tmp_path
):
    requests_df = catalog.variant_requests(spark, moved_variant, tmp_path)
    assert rows(requests_df.filter("method = 'PUT'"), "path", "body") == [
        ("/product/p1/variant/v", '{"productId":"p2"}')
    ]
    assert {"productId": "p2"} in [
        request["body"]
        for request in read_json_output(tmp_path / "variant_requests/outbox")
    ]


def test_mirror_variants_never_deletes_and_is_idempotent(
    spark, moved_variant, tmp_path
):
    changes_df = catalog.mirror_variants(spark, moved_variant, tmp_path)
    output_dir = tmp_path / "mirror_variants"
    assert rows(changes_df, "erp_id", "action") == [
        ("001-10.5", "update"),
        ("002-5", "create"),
        ("003-5", "reject"),
    ]
    assert read_output(spark, output_dir / "quarantine", "erp_id", "reason") == [
        ("003-5", "no_product")
    ]
    assert {"v", "retired"} < snapshot(spark, output_dir / "variants").keys()
    rerun_df = catalog.mirror_variants(
        spark, Locations(moved_variant, variants=output_dir / "variants")
    )
    assert rows(rerun_df, "action") == [("reject",)]


def test_link_item_master_quarantines_unmatched_variants(
    spark, moved_variant, tmp_path
):
    assert rows(catalog.link_item_master(spark, moved_variant, tmp_path)) == [
        ("001-10.5", "p2", "v", True)
    ]
    assert read_output(
        spark, tmp_path / "link_item_master/quarantine", "item_code", "reason"
    ) == [("002-5", "no_item")]


def test_catalog_sync_resumes_after_failure_and_is_idempotent(spark, small, tmp_path):
    stages_dir = tmp_path / "sync_whole_catalog"
    with crash_at_publishing("mirror_variants"):
        catalog.sync_whole_catalog(spark, small, tmp_path)
    first_stage_files = sorted(stages_dir.glob("mirror_products/*/part-*"))
    assert first_stage_files and not (stages_dir / "mirror_variants").exists()

    assert_matches_sql(
        catalog.sync_whole_catalog(spark, small, tmp_path), "sync_whole_catalog", small
    )
    assert sorted(stages_dir.glob("mirror_products/*/part-*")) == first_stage_files
    seq_values = read_output(spark, stages_dir / "mirror_variants/variants", "seq")
    assert len(set(seq_values)) == len(seq_values)

    synced_data = Locations(
        small,
        products=stages_dir / "mirror_products/products",
        variants=stages_dir / "mirror_variants/variants",
        item_master=stages_dir / "link_item_master/item_master",
    )
    assert set(rows(catalog.sync_whole_catalog(spark, synced_data), "action")) == {
        ("keep",)
    }


def test_initial_load_from_json_and_csv_files(spark, tmp_path):
    (tmp_path / "products").mkdir()
    (tmp_path / "products/1.json").write_text(
        '{"data": [{"erpId": "007", "name": "old"}, {"name": "keyless"}]}'
    )
    # The last line is intentionally truncated.
    (tmp_path / "products/2.json").write_text(
        '{"data": [{"erpId": "007", "name": "new"}]}\n{"data": [{"erpId"'
    )
    (tmp_path / "variants.csv").write_text(
        'mrp,alias,max_qty,barcode\n12.7 pcs,007,"1,200",0012\n5,7,1,3\n'
    )
    data = Locations(
        new_products_files=tmp_path / "products",
        new_variants_files=tmp_path / "variants.csv",
    )
    loaded_df = catalog_loads.first_load_variants(spark, data, tmp_path)

    assert rows(loaded_df, "alias", "barcode", "mrp", "max_qty", "status") == [
        ("007", "0012", Decimal("12.7"), 1, "created"),
        ("7", "3", 5, 1, "no_product"),
    ]
    products_dir = tmp_path / "first_load_products"
    variants_dir = tmp_path / "first_load_variants"
    assert read_output(spark, products_dir / "quarantine", "reason") == [
        ("no_erp_id",),
        ("superseded",),
        ("unreadable",),
    ]
    assert [
        request["body"]["name"]
        for request in read_json_output(products_dir / "requests")
    ] == ["new"]
    [(product_id,)] = read_output(spark, products_dir / "products", "product_id")
    assert [
        request["path"] for request in read_json_output(variants_dir / "requests")
    ] == [f"/product/{product_id}/variant"]
    assert read_output(
        spark,
        variants_dir / "report",
        "products_created",
        "variants_created",
        "variants_skipped",
    ) == [(1, 1, 1)]

    assigned_ids_df = catalog_loads.first_load_variants(
        spark, data, assigned_ids=[("007", "app-1"), ("7", "app-2")]
    )
    assert rows(assigned_ids_df, "alias", "product_id") == [
        ("007", "app-1"),
        ("7", None),
    ]


def test_upload_waves_start_with_latest_rows_and_use_separate_batches(spread, tables):
    data = tables(
        input_files=make_file_lines(
            "new_variants", "alias", "c", "a", "a", "a", "b", "b", '""'
        )
    )
    assert rows(
        catalog_loads.variant_upload_waves(spread, data, batch_size=3),
        "batch_no",
        "slot",
        "wave",
        "seq",
    ) == [
        (0, 0, 0, 5),
        (0, 1, 0, 7),
        (0, 2, 0, 2),
        (1, 0, 0, 8),
        (2, 0, 1, 4),
        (2, 1, 1, 6),
        (3, 0, 2, 3),
    ]


def test_patch_bundle_qty_preserves_other_attributes(spark, tables, tmp_path):
    data = tables(
        kv_export=[item("variants", "v", productId="p", bundleQty=1, barcode="001")],
        input_files=make_file_lines(
            "bundle_updates",
            "bundle_qty,id,product_id",
            "4,v,p",
            "6,v,p",
            "8.5,v,p",
            "9,v,other",
        ),
    )
    assert rows(catalog_loads.patch_bundle_qty(spark, data, tmp_path)) == [
        ("v", "p", 1, 6, True)
    ]
    output_dir = tmp_path / "patch_bundle_qty"
    assert snapshot(spark, output_dir / "variants") == {
        "v": tagged({"productId": "p", "bundleQty": 6, "barcode": "001"})["M"]
    }
    assert read_output(spark, output_dir / "quarantine", "line_no", "reason") == [
        (4, "bad_bundle_qty"),
        (5, "no_variant"),
    ]
    [request] = read_json_output(output_dir / "requests")
    assert request == {
        "method": "PUT",
        "path": "/product/p/variant/v",
        "body": {"bundleQty": 6},
    }


def test_show_all_products_sends_only_visibility_flags(spark, tables, tmp_path):
    flags = {"showInApp": True, "showInAppList": True}
    data = tables(
        kv_export=[
            item("products", "p1", name="tea", showInApp=False),
            item("products", "p2", **flags),
        ]
    )
    assert rows(
        catalog_loads.show_all_products(spark, data, tmp_path), "was_changed"
    ) == [(False,), (True,)]
    output_dir = tmp_path / "show_all_products"
    assert [
        request["body"] for request in read_json_output(output_dir / "requests")
    ] == [flags, flags]
    assert (
        snapshot(spark, output_dir / "products")["p1"]
        == tagged({"name": "tea", **flags})["M"]
    )


def test_sku_feeds(spark, tables, tmp_path):
    variants = [
        item("variants", f"v{n}", productId="p1", barcode=code)
        for n, code in enumerate(["9", None, "3", "9"])
    ]
    data = tables(
        kv_export=[
            item("products", "p1"),
            item("products", "p2"),
            *variants,
            item("variants", "orphan"),
        ]
    )
    assert rows(
        feeds.product_sku_feed(spark, data, tmp_path), "sku_code", "ean_number"
    ) == [("p1", "9,,3"), ("p2", "")]
    assert len(read_json_output(tmp_path / "product_sku_feed/feed")) == 2
    assert feeds.variant_sku_feed(spark, data, tmp_path).count() == len(
        read_json_output(tmp_path / "variant_sku_feed/feed")
    )
    assert read_output(
        spark, tmp_path / "variant_sku_feed/quarantine", "sku_code", "reason"
    ) == [("orphan", "no_product")]


def test_resumed_upload_includes_each_sku_exactly_once(spark, tables, tmp_path):
    data = tables(kv_export=[item("products", code, name=code) for code in "edcba"])
    batches_df = feeds.sku_upload_batches(
        spark, data, tmp_path, product_batch_size=2, product_batches_per_run=1
    )
    assert rows(batches_df, "run_no", "sku_codes") == [
        (0, ["e", "d"]),
        (1, ["c", "b"]),
        (2, ["a"]),
    ]
    last_batch = max(
        read_json_output(tmp_path / "sku_upload_batches/bodies"),
        key=lambda batch: batch["batch_no"],
    )
    expected_sku = {
        "sku_code": "a",
        "sku_desc": "a",
        "threshold_quantity": 1,
        "ean_number": "",
        "scan_picking": "Scanable",
    }
    assert last_batch["body"] == {"warehouse": "HUB-A", "skus": [expected_sku]}

    _, offset = read_output(
        spark, tmp_path / "sku_upload_batches/runs", "run_no", "next_skip"
    )[0]
    resumed_df = feeds.sku_upload_batches(spark, data, product_skip=offset)
    assert rows(resumed_df, "sku_codes", "next_skip") == [(["c", "b", "a"], 5)]


def test_crosswalk_export_round_trips_special_characters(spark, tables, tmp_path):
    codes = [
        "007",
        " padded ",
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        "\r",
        "back\\",
        "#茶😀",
        "NA",
        "null",
        " ",
        "\t",
    ]
    data = tables(
        kv_export=[
            item("variants", code, erpId=code, productId=code) for code in [*codes, ""]
        ]
    )
    exported_df = feeds.variant_crosswalk_export(spark, data, tmp_path)
    assert rows(exported_df) == [
        (None, None, ""),
        *sorted((code,) * 3 for code in codes),
    ]
    [part_file] = (tmp_path / "variant_crosswalk_export/crosswalk").glob("part-*")
    assert part_file.read_text().startswith("Item Code,Product Id,Variant Id\n")

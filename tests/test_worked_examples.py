"""Job tests with hand-computed expected results, covering nulls, ties and boundary values."""

from datetime import date
from decimal import Decimal

from shelfledger.jobs import (
    catalog,
    corrections,
    deliveries,
    invoices,
    keyed_tables,
    orders,
    picking,
    uploads,
)
from shelfledger.streaming import billing
from tests.support import (
    WAREHOUSE_TABLES,
    alias,
    barcode,
    make_file_lines,
    item,
    line,
    pick,
    make_price_rows,
    rows,
    make_bin_row,
)


def test_product_requests_and_change_counts(spark, tables):
    data = tables(
        catalog_sources=[
            *(
                alias("new", cat_2="a"),
                alias("renamed", "after", brands=""),
                alias("same", brands=""),
            ),
            *(
                *barcode("001", "same", 2, 5),
                *barcode("002", "same", 1, 5),
                *barcode("003", "new", 1, 5),
            ),
        ],
        kv_export=[
            item("products", "shadowed", erpId="renamed", name="after"),
            item("products", "p1", erpId="renamed", name="before"),
            item("products", "p2", erpId="same", name="name"),
            item(
                "variants",
                "v",
                productId="p1",
                erpId="001-5",
                barcode="001",
                mrp=5,
                bundleQty=2,
            ),
        ],
    )
    assert rows(catalog.product_requests(spark, data)) == [
        (
            "new",
            "POST",
            "/product",
            '{"brand":null,"categories":["a"],"erpId":"new","name":"name"}',
        ),
        ("renamed", "PUT", "/product/p1", '{"name":"after"}'),
    ]
    counts = rows(catalog.mirror_change_stats(spark, data))
    assert len(counts) == 14
    assert [count for count in counts if count[2]] == [
        *(("product", measure, 1) for measure in ("create", "name", "update")),
        *(
            ("variant", measure, 1)
            for measure in ("create", "maxQty", "productId", "reject", "update")
        ),
    ]


def test_catalog_audit_reports_every_integrity_violation_type(spark, tables):
    links = {
        "sound": ("p", "v1"),
        "stale": (None, "v2"),
        "dangling": ("p", "gone"),
        "unlinked": (None, ""),
    }
    data = tables(
        kv_export=[
            *(
                item("products", key, erpId=erp_id)
                for key, erp_id in (("twin", "a"), ("p", "a"), ("blank", ""))
            ),
            *(
                item("variants", key, erpId="sound", productId="p")
                for key in ("v0", "v1")
            ),
            item("variants", "v2", erpId="stale", productId="blank"),
            item("variants", "v3", erpId="unlinked", productId="gone"),
            item("variants", "v4"),
        ],
        item_master=[
            {"item_code": code, "product_id_sp": p, "variant_id_sp": v}
            for code, (p, v) in links.items()
        ],
    )
    assert rows(catalog.catalog_integrity_audit(spark, data)) == [
        ("dangling_link", "dangling"),
        ("duplicate_product", "twin"),
        ("duplicate_variant", "v0"),
        ("empty_product", "twin"),
        ("orphan_variant", "v3"),
        ("orphan_variant", "v4"),
        ("product_without_key", "blank"),
        ("stale_link", "stale"),
        ("unlinked_item", "unlinked"),
        ("variant_without_key", "v4"),
    ]


def test_aliases_cluster_transitively_by_shared_barcode(spark, tables):
    pairs = [
        ("1", "a"),
        ("1", "a"),
        ("1", "c"),
        ("2", "c"),
        ("2", "Z"),
        ("01", "lone"),
        (None, "x"),
        ("3", None),
    ]
    data = tables(
        catalog_sources=[row for code, key in pairs for row in barcode(code, key, 1)]
    )
    clusters = rows(catalog.product_alias_clusters(spark, data))
    assert clusters == [
        ("Z", "Z", 3, 2),
        ("a", "Z", 3, 2),
        ("c", "Z", 3, 2),
        ("lone", "lone", 1, 1),
    ]


def test_overbilled_items_are_ranked_net_of_returns(spark, tables):
    tied = [line("sale", 1, 11, item_code=code) for code in "fedcb"]
    offset = [line("sale", 9, 11, item_code="a"), line("return", -9, 11, item_code="a")]
    rounded = [
        line("sale", 0.5, 11.005, item_code="g"),
        line("sale", 0.5, 11.005, item_code="g"),
    ]
    ignored = [line("sale", None, 99, item_code="b"), line("?", 1, 99, item_code="b")]
    data = tables(
        invoices=[
            {"doc_name": name, "customer_name": "shop"} for name in ("sale", "return")
        ]
        + [{"doc_name": "?"}],
        invoice_lines=[*tied, *offset, *rounded, *ignored],
        price_list=[
            price for code in "abcdefg" for price in make_price_rows(code, 10, None)
        ],
    )
    ranked = rows(
        corrections.top_overbilled_items(spark, data),
        "item_rank",
        "item_code",
        "wrong_lines",
        "excess",
    )
    assert ranked == [
        (1, "g", 2, Decimal("1.01")),
        (2, "b", 1, 1),
        (3, "c", 1, 1),
        (4, "d", 1, 1),
        (5, "e", 1, 1),
    ]


def test_correction_summary_sums_rounded_document_totals(spark, tables):
    sales = [{"doc_name": name, "dsd_reference": "x"} for name in "ab"]
    shared_tables = {
        "invoice_lines": [line(name, 1, 10.005) for name in "ab"] + [line("c", -2, 12)]
    }
    shared_tables["price_list"] = make_price_rows("tea", 10, 15)
    expected_sales_row = ("invoices", 2, 2, Decimal("-20.02"), 20, Decimal("0.02"))
    summary_df = corrections.correction_summary(
        spark, tables(invoices=sales, **shared_tables)
    )
    assert rows(summary_df) == [("credit_notes", 0, 0, 0, 0, 0), expected_sales_row]
    summary_df = corrections.correction_summary(
        spark, tables(invoices=[{"doc_name": "c", "is_return": 1}], **shared_tables)
    )
    assert rows(summary_df) == [
        ("credit_notes", 1, 1, -20, 24, -4),
        ("invoices", 0, 0, 0, 0, 0),
    ]


def test_correction_chains_resolve_to_root_document(spark, tables):
    notes = {
        "a": "CN of [root]",
        "b": "SI of [a]",
        "c": "CN of [lost]",
        "loop": "CN of [loop]",
        "d": "SI of [loop]",
    }
    notes |= {"root": "CN of []", "padded": "CN of [a] ", "lower": "cn of [a]"}
    headers = [
        {"doc_name": name, "print_note_reference": f"Wrong Price Adjust {note}"}
        for name, note in notes.items()
    ]
    assert rows(
        corrections.correction_chain_roots(spark, tables(invoices=headers))
    ) == [
        ("a", "root", "root", 1, True),
        ("b", "a", "root", 2, True),
        ("c", "lost", "lost", 1, False),
        ("d", "loop", None, None, False),
        ("loop", "loop", None, None, False),
    ]


def test_reconciles_billed_and_delivered_quantities(spark, tables):
    delivered = [
        {"item_code": code, "qty": qty}
        for code, qty in (("tea", 2), ("tea", 3), (None, 1), ("rice", 4))
    ]
    overrides = {
        "a": {},
        "b": {},
        "return": {"is_return": 1},
        "draft": {"docstatus": 0},
    }
    billed = [
        ("a", "tea", 4),
        ("b", "tea", 1),
        ("a", None, 3),
        ("a", "salt", 1),
        ("a", "oil", None),
    ]
    billed += [("return", "rice", 4), ("draft", "rice", 4)]
    data = tables(
        delivery_notes=[
            {"doc_name": "n", "note_lines": delivered},
            {"doc_name": "m", "docstatus": 2},
        ],
        invoices=[
            {"doc_name": name, "delivery_challan": "n", **fields}
            for name, fields in overrides.items()
        ],
        invoice_lines=[
            line(parent, qty, 1, item_code=code) for parent, code, qty in billed
        ],
    )
    differences_df = deliveries.invoice_delivery_reconciliation(spark, data).drop(
        "doc_name", "customer_name"
    )
    assert rows(differences_df) == [
        (None, 1, 3, 2),
        ("rice", 4, 0, -4),
        ("salt", 0, 1, 1),
    ]


def test_invoice_documents_and_total_reconciliation(spark, tables):
    totals = {"right": (3, 0), "null": (None, 1), "bare": (0, 0)}
    data = tables(
        invoices=[
            {"doc_name": name, "grand_total": gross, "net_total": net}
            for name, (gross, net) in totals.items()
        ],
        invoice_lines=[
            *(line("right", None, 1, idx=idx, amount=1) for idx in (2, 1, 1)),
            *(line(name, 1, 1, net_amount=1) for name in ("null", "lost")),
        ],
    )
    documents = rows(
        invoices.invoice_documents(spark, data),
        "doc_name",
        "doc_lines.line_id",
        "doc_lines.qty",
    )
    assert documents == [
        ("bare", [], []),
        ("null", [4], [1]),
        ("right", [2, 3, 1], [None] * 3),
    ]
    assert rows(invoices.invoice_total_reconciliation(spark, data)) == [
        ("bare", "no_lines", 0, 0, 0, 0, 0),
        ("lost", "no_header", 1, None, 0, None, 1),
        ("null", "totals_differ", 1, None, 0, 1, 1),
    ]


def test_frequent_items_threshold_is_inclusive(spark, tables):
    codes = ["tea"] * 1995 + ["edge"] * 4 + ["rare"] + [None] * 500
    data = tables(invoice_lines=[line("any", 1, 1, item_code=code) for code in codes])
    assert rows(invoices.approx_frequent_items(spark, data)) == [
        ("edge", 4, 2000),
        ("tea", 1995, 2000),
    ]


def test_last_accepted_pick_overwrites_container_header(spark, tables):
    containers = [
        {"doc_name": name, "picker": "stored", "session_id": "stored"}
        for name in ("tote", "idle")
    ]
    picks = [
        pick(picker="a", session_id="1"),
        pick(picker=""),
        pick(seq=2, picker=""),
        pick(picker="c", sk_block="B"),
    ]
    data = tables(**{**WAREHOUSE_TABLES, "containers": containers}, picks=picks)
    headers_df = picking.container_headers_after_picks(spark, data)
    assert rows(
        headers_df,
        "doc_name",
        "destination",
        "picker",
        "session_id",
        "accepted_picks",
        "refused_picks",
    ) == [
        ("idle", None, "stored", "stored", 0, 0),
        ("tote", "s1", "", None, 2, 1),
    ]


def test_returns_items_for_listed_orders(spark, tables):
    data = tables(
        input_files=make_file_lines(
            "listed_orders",
            "store,order",
            "any,o1",
            "other,o1",
            "any, o2",
            "any,empty",
            "any,",
        ),
        kv_export=[
            item(
                "order_items",
                "o1",
                "p1",
                store="s",
                requestedQuantity=2.5,
                stockOrderType="ARS",
            ),
            item("order_items", "o1", "p2", store=7, requestedQuantity="3"),
            item("order_items", "o1", "p3", env="staging"),
            item("order_items", "o2", "p1"),
        ],
    )
    assert rows(orders.items_of_orders(spark, data)) == [
        ("o1", "p1", "s", 2.5, "ARS"),
        ("o1", "p2", None, None, None),
    ]


def test_shortfall_is_reported_only_when_demand_exceeds_shelf_stock(spark, tables):
    order_items = [
        ("o1", "short", 4),
        ("o2", "short", 2),
        ("o3", "short", -9),
        ("o1", "exact", 3),
        ("o1", "unknown", 1),
    ]
    products = {"a": "short", "b": "short", "c": "exact"}
    data = tables(
        kv_export=[
            *(
                item("order_items", *key, stockOrderType="ARS", requestedQuantity=qty)
                for *key, qty in order_items
            ),
            item(
                "order_items", "o4", "exact", stockOrderType="ars", requestedQuantity=5
            ),
        ],
        bins=[
            make_bin_row("a", 5, sk_reserved=5),
            make_bin_row("b", -4),
            make_bin_row("a", 9, "PICK-B"),
            make_bin_row("c", 3),
        ],
        item_master=[
            {"item_code": code, "product_id_sp": product}
            for code, product in products.items()
        ],
    )
    assert rows(orders.replenishment_shortfall(spark, data)) == [
        ("short", 2, 6, 5, 1),
        ("unknown", 1, 1, 0, 1),
    ]


def test_parses_document_and_optional_total_from_posting_responses(spark, tables):
    bodies = ["A | ok | Grand Total 12.50 | 9"] * 2 + [
        " B |  | 7",
        "C | ok | 1,200",
        "D|1",
        None,
    ]
    responses = [
        {"job": "invoice_post", "status": 200, "body": body} for body in bodies
    ]
    responses += [
        {"job": "invoice_post", "status": status, "body": "E"}
        for status in (500, 200.9, None)
    ]
    parsed_df = uploads.parse_posting_replies(
        spark, tables(input_files=make_file_lines("responses", *responses))
    )
    assert rows(parsed_df, "seq", "document", "grand_total") == [
        *((1, "A", 12.5), (2, "A", 12.5), (3, " B", 7)),
        *((4, "C", None), (5, "D|1", None), (6, None, None)),
    ]


def test_environment_drift_compares_parsed_json(spark, tables):
    attr_pairs = [
        ('{"a":{"S":"x"},"b":{"N":"1"}}', '{ "b": {"N": "1"}, "a": {"S": "x"} }'),
        ('{"b":{"N":"1"}}', '{"b":{"N":"1.0"}}'),
        ("{}", '{"a":{"NULL":true}}'),
        ("{", "{"),
        (None, "{}"),
    ]
    paired_items = [
        {**item("t", str(key), env=env), "attrs": attrs}
        for key, pair in enumerate(attr_pairs)
        for env, attrs in zip(("live", "staging"), pair)
    ]
    data = tables(
        kv_export=[
            *paired_items,
            item("t", "0", "other range"),
            item("drafts", "0", env="staging"),
        ]
    )
    assert rows(keyed_tables.environment_drift(spark, data)) == [
        ("drafts", 0, 1, 0, 0, 0),
        ("t", 1, 0, 2, 1, 2),
    ]


def test_commit_batches_are_ordered_by_code_point(spark, tables):
    excluded = [
        {"doc_name": "draft", "docstatus": 0},
        {"doc_name": "credit", "is_return": 1},
    ]
    data = tables(
        invoices=[
            *({"doc_name": name} for name in ("a", "B", "10", "9", "é")),
            *excluded,
        ]
    )
    batches = rows(invoices.invoice_commit_batches(spark, data, batch_size=2))
    assert batches == [(0, "10", "9", 2, 2), (1, "B", "a", 2, 4), (2, "é", "é", 1, 5)]


def test_billing_date_rolls_over_at_local_midnight(spark, tables):
    issued = [
        ("02 18:30:00", 0, 5),
        ("02 18:29:59", 0, None),
        ("02 18:30:00", 1, -2),
        ("01 18:30:00", 0, 7),
    ]
    headers = [
        {
            "doc_name": str(number),
            "creation": f"2023-04-{time}",
            "is_return": is_return,
            "grand_total": amount,
        }
        for number, (time, is_return, amount) in enumerate(issued)
    ]
    totals_df = billing.stream_daily_billing(
        spark, tables(invoices=[*headers, {"doc_name": "draft", "docstatus": 0}])
    )
    assert rows(totals_df) == [
        (date(2023, 4, 2), None, 2, 7, 0, 0),
        (date(2023, 4, 3), None, 1, 5, 1, -2),
    ]


def test_returns_match_latest_preceding_sale(spark, tables):
    def make_header(name, day, is_return=0, **columns):
        return {
            "doc_name": name,
            "customer_name": "s",
            "creation": f"2023-04-0{day}",
            "is_return": is_return,
            **columns,
        }

    headers = [
        make_header("early", 1, 1),
        make_header("first", 2),
        make_header("second", 3),
        make_header("back", 3, 1),
        make_header("late", 4),
    ]
    headers += [
        make_header("draft", 3, docstatus=0),
        make_header("fix", 3, print_note_reference="Wrong Price Adjust SI of [x]"),
    ]
    lines = [
        line("early", -1, 9),
        line("back", -3, 12.005),
        line("back", -5, None),
        line("first", 5, 10),
    ]
    lines += [
        line("second", 2, 11),
        line("late", 9, 1),
        line("draft", 9, 1),
        line("fix", 9, 1),
    ]
    matched_df = invoices.match_returns_to_sales(
        spark, tables(invoices=headers, invoice_lines=lines)
    )
    assert rows(
        matched_df,
        "line_id",
        "sale_line_id",
        "sale_rate",
        "string(excess_credit)",
        "net_qty",
    ) == [
        (1, None, None, None, -1),
        (2, 5, 11, "3.02", 3),
        (3, 5, 11, None, -2),
    ]

"""Generators for random test tables with a high rate of edge cases.

Keys are drawn from small pools with one hot key, so duplicates, ties, cycles and dangling foreign keys are common.
All names, numbers and malformed lines are synthetic.
"""

import csv
import io
import json
from datetime import datetime, timedelta
from random import Random

from shelfledger.plans.prices import PURCHASE_PRICE_LIST, RETAIL_PRICE_LIST
from shelfledger.schemas import STOCK_BUCKETS, HEADER_CSV_COLUMNS
from tests.support import make_file_lines, item, tagged

TEXTS = [
    "",
    " ",
    "tea",
    "Tea",
    "tea ",
    'say "hi", then',
    "back\\slash",
    "é",
    "é",
    "茶",
    "～",
    "😀",
    "#1",
    "NA",
]
NUMBERS = [
    "0",
    "1",
    "2",
    "7",
    "-3",
    " 4 ",
    "007",
    "2.5",
    "10.5",
    "11.5",
    "0.0005",
    "-0.0005",
    "1.23456789",
]
INVALID_NUMBERS = [
    "",
    "12 pcs",
    "12.7 pcs",
    "n/a",
    "1,200",
    "1e3",
    "+1",
    ".5",
    "5.",
    "1234567890123",
    "٣",
    "\t1",
]
QUANTITIES = [1, 1, 2, 3, 10, 0, -2, 0.125, 2.5]
PRICES = [10, 10, 10, 12, 10.005, 0, 350, 351.5]
WAREHOUSES = ["PICK-A", "PICK-B", "RETURNS-A"]

# UTC timestamps on the boundary of a local window, day, week or month.
BOUNDARY_TIMESTAMPS = [
    "2023-03-19 18:30",
    "2023-03-20 06:00",
    "2023-03-21 09:33:12.433",
    "2023-03-21 18:30",
    "2023-03-31 18:30",
    "2023-04-09 18:30",
    "2023-04-10 18:30",
]
OFFSET_SECONDS = [0, 0, -1e-6, 1e-6, 900, 1800, 3600, 3600.000001, 86400]


class RandomDataGenerator(Random):
    def key(self, prefix, pool_size):
        return f"{prefix}{0 if self.random() < 0.33 else self.randrange(pool_size)}"

    def dirty(self, value, *dirty_values):
        return self.choice([None, *dirty_values]) if self.random() < 0.1 else value

    def link(self, prefix, pool_size):
        """Return a foreign key that may be null, empty, whitespace-padded or unmatched."""
        return self.dirty(self.key(prefix, pool_size), "", f"{prefix}0 ", f"{prefix}?")

    def one(self, values):
        return self.dirty(self.choice(values))

    def number(self):
        return self.choice(NUMBERS if self.random() < 0.75 else INVALID_NUMBERS)

    def moment(self):
        boundary = self.choice(BOUNDARY_TIMESTAMPS[:2] + BOUNDARY_TIMESTAMPS)
        return datetime.fromisoformat(boundary) + timedelta(
            seconds=self.choice(OFFSET_SECONDS)
        )

    def some(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def item_code(self):
        return self.dirty(f"{self.key('b', 8)}-10", "", "TAX-ADJ")


def _generate_billing_tables(rng):
    def make_line():
        return {
            "item_code": rng.item_code(),
            "qty": rng.one(QUANTITIES),
            "rate": rng.one(PRICES),
            "retail_rate": rng.one(PRICES),
            "gst_percentage": rng.dirty(rng.choice([0, 5, 18]), -100),
        }

    invoices = [
        {
            "doc_name": f"i{n}",
            "customer_name": rng.link("c", 3),
            "creation": rng.moment(),
            "docstatus": rng.choice([0, 1, 1, 1, 1, 2]),
            "is_return": rng.choice([0, 0, 1]),
            "delivery_challan": rng.link("d", 40),
            "dsd_reference": rng.choice([None, "", " ", "x"]),
            "print_note_reference": rng.dirty(
                f"Wrong Price Adjust {rng.choice(['CN', 'SI', 'si'])} of [i{(n * n) % 131}]"
            ),
            "source_warehouse": rng.one(["HUB-A", "HUB-B"]),
            "net_total": rng.one(PRICES),
            "grand_total": rng.one(PRICES),
        }
        for n in range(120)
    ]
    lines = [
        make_line()
        | {
            "parent": rng.key("i", 70),
            "idx": rng.randrange(3),
            "amount": rng.one(PRICES),
            "net_amount": rng.one(PRICES),
        }
        for _ in range(200)
    ]
    line_templates = [make_line() for _ in range(2)]
    lines += [
        {"parent": f"i{n}", **rng.choice(line_templates)}
        for n in range(70, 125)
        for _ in range(rng.randint(1, 2))
    ]
    delivery_notes = [
        {
            "doc_name": f"d{n}",
            "customer_name": rng.link("c", 3),
            "creation": rng.moment(),
            "docstatus": rng.choice([0, 1, 1]),
            "grand_total": rng.one(PRICES),
            "recon_completed": rng.some(lambda: rng.one([0, 0, 1]), 3),
            "note_lines": rng.some(
                lambda: {
                    **make_line(),
                    "item_request": rng.link("r", 30),
                    "container": rng.link("t", 9),
                },
                3,
            ),
        }
        for n in range(60)
    ]
    price_list = [
        {
            "item_code": rng.item_code() or "TAX-ADJ",
            "list_name": rng.choice(
                [PURCHASE_PRICE_LIST, RETAIL_PRICE_LIST] * 4 + ["Old List"]
            ),
            "customer_name": rng.choice([None, None, "c0", "c1", ""]),
            "rate": rng.choice(PRICES),
        }
        for _ in range(90)
    ]
    return {
        "invoices": invoices,
        "invoice_lines": lines,
        "delivery_notes": delivery_notes,
        "price_list": price_list,
    }


def _generate_warehouse_tables(rng):
    def make_destination_fields():
        return {
            "destination": rng.choice([None, "", "s0", "s0", "s1"]),
            "sk_block": rng.choice([None, "", "A", "A", "B"]),
        }

    def make_pick(seq):
        barcode = rng.key("b", 8)
        text_columns = [
            "item_name",
            "destination_type",
            "destination_name",
            "container_status",
            "session_id",
        ]
        return {
            "seq": seq,
            "picked_at": rng.moment(),
            "container": rng.link("t", 9),
            "item": rng.dirty(f"{barcode}-10", "unknown"),
            "requested_product_code": rng.dirty(barcode, "b1"),
            "qty": rng.one(QUANTITIES),
            "picked": rng.one(QUANTITIES),
            "item_request": rng.link("r", 30),
            "picker": rng.link("picker", 3),
            "number_of_packages": rng.one([1, 2]),
            "express_checkout": rng.one(["1", "0", "1 "]),
            "item_mrp": rng.one(PRICES),
            **{name: rng.one(TEXTS) for name in text_columns},
            **make_destination_fields(),
        }

    picks = [make_pick(seq) for seq in rng.sample(range(-50, 10**12), 300)]
    return {
        "item_master": [
            {
                "item_code": f"b{n}-{mrp}",
                "variant_of": rng.dirty(f"b{n}", "") if n else "b0",
                "has_variants": int(n == 3),
                "gst_percentage": rng.one([5, 18]),
                "product_id_sp": rng.link("p", 12),
                "variant_id_sp": rng.link("v", 30),
            }
            for n in range(12)
            for mrp in (10, 12)
        ],
        "bins": [
            {
                "doc_name": f"{warehouse}/{n}",
                "warehouse": warehouse,
                "item_code": f"b{n}-10",
            }
            | {bucket: rng.one(QUANTITIES) for bucket in STOCK_BUCKETS}
            for warehouse in WAREHOUSES
            for n in rng.sample(range(9), 7)
        ],
        "item_requests": [
            {
                "doc_name": f"r{n}",
                "creation": rng.moment(),
                "destination": make_destination_fields()["destination"],
                "product_code": rng.link("b", 8),
                "qty": rng.one(QUANTITIES),
                "picking_status": rng.one(
                    [
                        "Picking Requested",
                        "Picking Requested",
                        "picking requested",
                        "Cancelled",
                    ]
                ),
                "picklist_name": rng.choice([None, None, "", "list"]),
                "tr_category": rng.one(TEXTS),
            }
            for n in range(40)
        ],
        "picks": picks + rng.choices(picks, k=30),
        "containers": [
            {
                "doc_name": f"t{n}",
                "availability_status": rng.one(["Free", "Picking"]),
                "container_weight": rng.one(QUANTITIES),
                "picker": rng.one(TEXTS),
                "container_lines": rng.some(
                    lambda: {
                        "qty": rng.one(QUANTITIES),
                        "item_request_ref": rng.link("r", 5),
                    },
                    4,
                ),
                **make_destination_fields(),
            }
            for n in range(11)
        ],
    }


def _generate_catalog_sources(rng):
    demand_values = [0.0, 2.2, 61.0, 90.0, -5.5, float("nan"), float("inf")]
    row_factories = {
        "alias_info": lambda: {"alias": rng.link("a", 14)}
        | {
            name: rng.one(TEXTS[:5])
            for name in ("alias_name", "cat_2", "cat_3", "brands")
        },
        "product_details": lambda: {
            "product_code": rng.dirty(f"b{rng.randrange(30)}", ""),
            "product_identifier": rng.dirty(f"a{rng.randrange(20)}", "", "😀", "～"),
            "picking_category": rng.one(TEXTS),
            "spa_bundle": rng.choice([None, 0, 1, 7]),
        },
        "stock_warehouse": lambda: {
            "product_code": rng.link("b", 30),
            "mrp": rng.one(PRICES),
            "selling_price": rng.one(PRICES),
            "category": rng.one(TEXTS),
        },
        "alias_replenishment": lambda: {
            "alias": rng.link("a", 20),
            "mx": rng.one(demand_values),
            "visibility": rng.one(demand_values),
        },
    }
    return [
        {"source_table": name, **row_factories[name]()}
        for name in rng.choices(list(row_factories), k=200)
    ]


def _generate_kv_export(rng):
    def make_person():
        return rng.dirty(
            {
                "id": rng.link("u", 8),
                "name": rng.one(TEXTS),
                "phoneNumber": rng.one(NUMBERS),
            },
            "nobody",
        )

    def make_nested_value(depth):
        if depth == 0:
            return rng.choice([None, True, False, 1.50, *TEXTS])
        return rng.choice(
            [
                rng.some(lambda: make_nested_value(depth - 1), 2),
                {name: make_nested_value(depth - 1) for name in ("M", "é x")},
            ]
        )

    def make_attributes(table):
        return {
            "products": lambda: {
                "erpId": rng.link("a", 14),
                "name": rng.one(TEXTS[:5]),
                "brand": rng.dirty(rng.choice(TEXTS[:5]), 5),
                "categories": rng.dirty(rng.some(lambda: rng.one(TEXTS), 2), "x"),
                "showInApp": rng.one([True, True, False, "true"]),
                "showInAppList": rng.one([True]),
            },
            "variants": lambda: {
                "productId": rng.link("p", 12),
                "erpId": rng.dirty(f"b{rng.randrange(20)}-10", *TEXTS),
                "barcode": rng.link("b", 3),
                "pickingCategory": rng.one(TEXTS),
                "mrp": rng.one([10, 10.0, "10"]),
                "sellingPrice": rng.one(PRICES),
                "bundleQty": rng.one([1, 7, 7.0]),
                "maxQty": rng.one([3, 21, 60]),
            },
            "inventory": lambda: {
                "itemCode": rng.item_code(),
                "availableQty": rng.one([1]),
                "reservedQty": rng.one([1]),
            },
            "order_items": lambda: {
                "store": rng.link("s", 3),
                "stockOrderType": rng.one(["ARS", "ARS", "ars"]),
                "requestedQuantity": rng.one(QUANTITIES),
            },
            "rules": lambda: {
                "maxLimit": rng.dirty({"value": rng.one([0, 39, 40, 41, "5", 1.5])}, 5),
                "minLimit": None,
            },
            "stores": lambda: {
                "name": rng.one(TEXTS),
                "areaManager": make_person(),
                "saeDetails": make_person(),
            },
            "partners": lambda: {
                "stores": rng.dirty(rng.some(lambda: rng.link("s", 9), 3))
            },
            "store_prices": lambda: {"price": rng.one(PRICES)},
            "drafts": lambda: {"tree": make_nested_value(rng.randrange(6))},
        }[table]()

    keys_by_table = {
        "products": [(f"p{n}", "") for n in range(12)],
        "variants": [(f"v{n}", "") for n in range(30)],
        "inventory": [
            (f"v{n}", hub) for n in range(0, 30, 2) for hub in ("HUB-A", "HUB-B")
        ],
        "order_items": [(f"o{n}", f"p{m}") for n in range(6) for m in range(0, 12, 2)],
        "rules": [
            (level, f"P{n}")
            for level in ("STORE#1", "STORE_GROUP#1", "store#1", "AREA#1")
            for n in range(6)
        ],
        "stores": [(f"s{n}", "") for n in range(14)],
        "partners": [(f"u{n}", "") for n in range(4, 12)],
        "store_prices": [("s0", f"v{n}") for n in range(5)],
        "drafts": [(f"x{n}", "") for n in range(12)],
    }
    items = []
    for table, table_keys in keys_by_table.items():
        for key in table_keys:
            attrs = make_attributes(table)
            if table != "drafts" and rng.random() < 0.95:
                items.append(item(table, *key, **attrs))
            if table != "partners" and rng.random() < 0.6:
                staging_attrs = rng.choice(
                    [attrs, dict(reversed(attrs.items())), make_attributes(table)]
                )
                items.append(item(table, *key, env="staging", **staging_attrs))
    for row in items:
        text = row["attrs"]
        row["attrs"] = rng.dirty(
            text,
            text[:-1],
            text + "}",
            text + " x",
            f"[{text}]",
            f" {text} ",
            "",
            "null",
            "{}",
        )
    return rng.sample(items, len(items))


def _generate_csv_files(rng):
    def make_order_lines():
        lines = {
            f"k{n}": tagged(rng.dirty({"itemRequest": rng.link("r", 40)}, "r1", {}))
            for n in range(rng.randrange(4))
        }
        return rng.dirty(json.dumps(lines), json.dumps(lines)[:-1], "[]")

    def make_location():
        lat, lng = rng.choice(
            [(17, 78), (17, 78), (89.9, 0), (0, 179.9), (0, -179.9), (-40, 10)]
        )
        offset = rng.choice([0, 0.1, rng.uniform(-0.11, 0.11)])
        return [
            rng.dirty(f"L{rng.randrange(60)}", *TEXTS),
            rng.dirty(f"{lat + offset:.6f}", "n/a"),
            f"{lng - offset:.6f}",
        ]

    def make_person():
        return [rng.one(TEXTS[:4]), rng.one(NUMBERS), rng.link("u", 8)]

    record_factories = {
        "bundle_updates": lambda: [rng.link("v", 30), rng.link("p", 2), rng.number()],
        "new_variants": lambda: [
            rng.link("a", 9),
            rng.one(NUMBERS),
            rng.one(TEXTS),
            *(rng.number() for _ in range(4)),
            "Bulk",
        ],
        "staff": lambda: [
            rng.one(TEXTS),
            rng.link("s", 16),
            *make_person(),
            *make_person(),
        ],
        "category_updates": lambda: [rng.link("b", 6), rng.one(TEXTS)],
        "containers_to_free": lambda: [rng.link("t", 5)],
        "customers": lambda: [rng.link("c", 2), rng.one(TEXTS)],
        "done_issues": lambda: [rng.link("q", 4)],
        "issues": lambda: [
            rng.link("q", 30),
            rng.dirty("app@stores.example", "x"),
            rng.link("p", 12),
            rng.one([*TEXTS, "[b0] x", "[b1] x"]),
        ],
        "limit_products": lambda: [rng.link("P", 4)],
        "listed_orders": lambda: [rng.link("s", 3), rng.link("o", 4)],
        "order_export": lambda: [make_order_lines(), "PLACED"],
        "order_items": lambda: [
            rng.link("s", 3),
            rng.link("o", 8),
            rng.link("p", 12),
            rng.number(),
        ],
        "putaway_lines": lambda: [rng.link("put", 9), rng.item_code(), rng.number()],
        "putaway_receipts": lambda: [rng.link("put", 5)],
        "road_distances": lambda: [
            rng.link("L", 12),
            f"L{rng.randrange(40)}",
            rng.dirty("OK", "NOT_FOUND"),
            rng.number(),
        ],
        "stock_reversals": lambda: [rng.item_code(), rng.number()],
        "store_locations": make_location,
        "tax_amounts": lambda: [rng.link("c", 4), rng.number()],
        "user_stores": lambda: [rng.link("s", 5), rng.one(TEXTS), rng.one(NUMBERS[:7])],
    }

    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(fields)
        return buffer.getvalue()

    rows = []
    for file_kind, make_record in record_factories.items():
        for name in "ab":
            header = list(
                HEADER_CSV_COLUMNS.get(file_kind, ["label"] * len(make_record()))
            )
            column_order = (
                rng.sample(range(len(header)), len(header))
                if file_kind in HEADER_CSV_COLUMNS
                else range(len(header))
            )
            if name == "b" and file_kind == "new_variants":
                header[-1] = "renamed"
            table = [
                [fields[index] for index in column_order]
                for fields in [header, *(make_record() for _ in range(30))]
            ]
            ragged_rows = [
                rng.dirty(fields, fields[:-1], [*fields, ""], [*fields, "extra"]) or []
                for fields in table[1:]
            ]
            rows += make_file_lines(
                file_kind, *map(to_csv_line, [table[0], *ragged_rows]), name=name
            )
    return rows


def _generate_other_files(rng):
    def make_product():
        return {
            "erpId": rng.link("a", 7),
            "name": rng.one(TEXTS),
            "categories": rng.dirty(rng.some(lambda: rng.one(TEXTS), 2)),
        }

    def make_leg():
        return {
            "operation": rng.one("+-"),
            "field": rng.dirty(rng.choice(STOCK_BUCKETS[3:5]), "x"),
        }

    def make_voucher():
        return {
            "voucher_type": rng.one(TEXTS),
            "voucher_doc": rng.link("m", 30),
            "warehouse": rng.one(WAREHOUSES),
            "posted_ms": rng.one([1000, 2000, 3000]),
            "legs": rng.dirty(rng.some(make_leg, 3)),
            "items": rng.dirty(
                rng.some(
                    lambda: rng.dirty(
                        {"item_code": rng.item_code(), "qty": rng.one(QUANTITIES)}
                    ),
                    5,
                )
            ),
        }

    def make_response():
        started_ms = 1_680_000_000_000 + rng.choice([-1, 0, 0, 0, 299_999, 300_000])
        return {
            "job": rng.one(["invoice_post", "order_item"]),
            "request_key": rng.link("k", 40),
            "status": rng.one([200, 200, 202, 500]),
            "body": rng.dirty(
                f"{rng.choice(TEXTS)} | made | Total {rng.number()}",
                "",
                "a | b",
                "a | b | 5 | 6",
                "a|b|1",
            ),
            "started_ms": rng.dirty(started_ms),
            "finished_ms": rng.dirty(
                started_ms + rng.choice([-5, 0, 5, 1005, rng.randrange(9999)])
            ),
        }

    def make_log_line():
        total_text = (
            f"[{rng.choice(TEXTS)}]: Grand Total = {rng.choice(['-1.5', '2', '0.004'])}"
        )
        message = rng.choice(
            [
                "Started",
                "started",
                f"Wrong items {rng.randrange(9)}",
                f"CN creation completed - {total_text}",
                f"Correct SI creation completed - {total_text}",
                "Completed in 1:02:03",
                "Completed in 0:00:01.250000 Total",
            ]
        )
        progress_line = (
            f"[{rng.link('i', 9)}] {rng.randint(1, 4)}/{rng.randint(3, 4)} | {message}"
        )
        return rng.choice(
            [progress_line] * 8 + ["", f"Total Excess Billed = {rng.number()}"]
        )

    def to_dirty_json_lines(documents):
        texts = [
            json.dumps(document, ensure_ascii=rng.random() < 0.5)
            for document in documents
        ]
        return [
            rng.dirty(text, text[:-2], text + ",", f"[{text}]") or ""
            for text in texts + rng.choices(texts, k=5)
        ]

    product_payloads = [
        {"data": rng.dirty(rng.some(lambda: rng.dirty(make_product()), 5))}
        for _ in range(6)
    ]
    return [
        *make_file_lines("new_products", *to_dirty_json_lines(product_payloads)),
        *make_file_lines(
            "movements", *to_dirty_json_lines(make_voucher() for _ in range(120))
        ),
        *make_file_lines(
            "responses", *to_dirty_json_lines(make_response() for _ in range(150))
        ),
        *[
            row
            for name in "abcdef"
            for row in make_file_lines(
                "run_log", *rng.some(make_log_line, 50), name=name
            )
        ],
    ]


def generate_edge_case_tables(seed):
    rng = RandomDataGenerator(seed)
    return {
        **_generate_billing_tables(rng),
        **_generate_warehouse_tables(rng),
        "catalog_sources": _generate_catalog_sources(rng),
        "kv_export": _generate_kv_export(rng),
        "input_files": _generate_csv_files(rng) + _generate_other_files(rng),
    }

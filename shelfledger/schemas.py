"""Explicit schemas for all inputs. Schema inference is never used, so codes keep their leading zeros."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = "decimal(18,6)"
QTY = "decimal(18,3)"
PERCENT = "decimal(5,2)"
MONEY_TOTAL = "decimal(28,6)"
QTY_TOTAL = "decimal(28,3)"
DOCUMENT_TOTAL = "decimal(28,2)"

# `docstatus` values: drafts are editable, submitted documents are in effect, and 2 means cancelled.
DRAFT = 0
SUBMITTED = 1

# The quantity columns of a bin, in the order that stock moves through them.
STOCK_BUCKETS = (
    "sk_inwarding",
    "sk_putaway_in_progress",
    "sk_hold_reverse_putaway_qty",
    "sk_in_shelf",
    "sk_reserved",
    "sk_picked",
    "sk_out_for_delivery",
    "discrepancy",
)
SHELF_BUCKET = "sk_in_shelf"

_CONTAINER_LINE_SCHEMA = f"""
    item string, item_name string, qty {QTY}, requested_qty {QTY}, requested_item_code string,
    item_request_ref string, number_of_packages int, second_check_mrp {MONEY}, verified_qty {QTY}"""

TABLE_SCHEMAS = {
    "invoices": f"""
        doc_name string, customer_name string, creation timestamp_ntz, docstatus int, is_return int,
        delivery_challan string, dsd_reference string, print_note_reference string,
        source_warehouse string, net_total {MONEY}, grand_total {MONEY}""",
    "invoice_lines": f"""
        line_id bigint, parent string, idx int, item_code string, qty {QTY}, rate {MONEY},
        retail_rate {MONEY}, gst_percentage {PERCENT}, amount {MONEY}, net_amount {MONEY}""",
    # The two retail totals are null until a note has been repriced.
    "delivery_notes": f"""
        doc_name string, customer_name string, creation timestamp_ntz, docstatus int, grand_total {MONEY},
        recon_completed array<int>,
        note_lines array<struct<item_code string, qty {QTY}, container string, item_request string,
                                rate {MONEY}, retail_rate {MONEY}, gst_percentage {PERCENT}>>,
        retail_net_total {MONEY}, retail_grand_total {MONEY}""",
    "price_list": f"price_id bigint, item_code string, list_name string, customer_name string, rate {MONEY}",
    "item_master": f"""
        item_code string, variant_of string, has_variants int, gst_percentage {PERCENT},
        product_id_sp string, variant_id_sp string""",
    "bins": "doc_name string, warehouse string, item_code string, "
    + ", ".join(f"{bucket} {QTY}" for bucket in STOCK_BUCKETS),
    "item_requests": f"""
        doc_name string, creation timestamp_ntz, destination string, product_code string, qty {QTY},
        picking_status string, picklist_name string, tr_category string""",
    "picks": f"""
        seq bigint, picked_at timestamp_ntz, container string, item string, requested_product_code string,
        item_name string, qty {QTY}, picked {QTY}, item_request string, destination_type string,
        destination string, destination_name string, container_status string, picker string,
        number_of_packages int, express_checkout string, source_warehouse string, sk_block string,
        item_mrp {MONEY}, session_id string""",
    "containers": f"""
        doc_name string, availability_status string, is_adhoc string, container_weight {QTY},
        categories_concatenated string, picker string, destination_type string, destination string,
        destination_name string, source_warehouse string, session_id string, sk_block string,
        container_lines array<struct<{_CONTAINER_LINE_SCHEMA}>>""",
    "container_lines": f"container string, line_no int, {_CONTAINER_LINE_SCHEMA}",
    "catalog_sources": f"""
        seq bigint, source_table string, alias string, alias_name string, cat_2 string, cat_3 string,
        brands string, product_code string, product_identifier string, picking_category string,
        spa_bundle bigint, mrp {MONEY}, selling_price {MONEY}, category string, mx double,
        visibility double""",
    "kv_export": "seq bigint, env string, table_name string, hash_key string, range_key string, attrs string",
    "input_files": "seq bigint, file_kind string, file_path string, line_no int, line_text string",
}

# Natural keys by table. Tables not listed here are keyed by their first column.
NATURAL_KEYS = {
    "bins": ("warehouse", "item_code"),
    "input_files": ("file_kind", "file_path", "line_no"),
    "invoice_lines": ("parent", "idx"),
    "kv_export": ("env", "table_name", "hash_key", "range_key"),
    "picks": ("seq",),
}

# CSV control files whose columns are read by position. Header names are ignored.
POSITIONAL_CSV_COLUMNS = {
    "assigned_ids": ("erp_id", "product_id"),
    "catalog_replies": ("entity", "erp_id", "status", "id"),
    "category_updates": ("product_code", "category"),
    "containers_to_free": ("doc_name",),
    "customers": ("name", "abbreviation"),
    "done_issues": ("name",),
    "issues": ("name", "raised_by", "product_id", "subject"),
    "limit_products": ("product_level",),
    "listed_orders": ("store", "order_id"),
    "order_export": ("order_lines", "state"),
    "order_items": ("store", "order_id", "product_id", "quantity"),
    "putaway_lines": ("parent", "item_code", "qty"),
    "putaway_receipts": ("parent",),
    "road_distances": ("source", "destination", "status", "km"),
    "route_pairs": ("source", "destination"),
    "stock_reversals": ("item_code", "qty"),
    "store_locations": ("location", "lat", "lng"),
    "tax_amounts": ("customer", "tcs"),
    "user_stores": ("store", "name", "phone"),
}

# CSV control files whose columns are read by header name, because column order can vary between files.
HEADER_CSV_COLUMNS = {
    "bundle_updates": ("id", "product_id", "bundle_qty"),
    "new_variants": (
        "alias",
        "barcode",
        "erpId",
        "mrp",
        "selling_price",
        "max_qty",
        "bundle_quantity",
        "picking_category",
    ),
    "staff": (
        "store_name",
        "store_id",
        "am",
        "am_ph",
        "am_id",
        "sae",
        "sae_ph",
        "sae_id",
    ),
}

JSON_LINES_SCHEMAS = {
    # Schema of one element of a document's `data` array.
    "new_products": "name string, erpId string, brand string, categories array<string>",
    "movements": f"""
        voucher_type string, voucher_doc string, warehouse string, posted_ms bigint,
        legs array<struct<operation string, field string>>,
        items array<struct<item_code string, qty {QTY}>>""",
    "responses": """
        job string, request_key string, status int, body string, started_ms bigint, finished_ms bigint""",
}

_TEXT = StringType()
_FLAG = BooleanType()
_WHOLE = LongType()
_PRICE = DecimalType(18, 6)
_QUANTITY = DecimalType(18, 3)
_LIMIT_TYPE = StructType([StructField("value", _WHOLE)])
_PERSON_TYPE = StructType(
    [StructField(name, _TEXT) for name in ("id", "name", "phoneNumber")]
)

# Non-key attributes of the store app's key-value tables.
ATTRIBUTE_TYPES = {
    "products": {
        "erpId": _TEXT,
        "name": _TEXT,
        "brand": _TEXT,
        "categories": ArrayType(_TEXT),
        "showInApp": _FLAG,
        "showInAppList": _FLAG,
    },
    "variants": {
        "productId": _TEXT,
        "erpId": _TEXT,
        "barcode": _TEXT,
        "pickingCategory": _TEXT,
        "mrp": _PRICE,
        "sellingPrice": _PRICE,
        "bundleQty": _WHOLE,
        "maxQty": _WHOLE,
    },
    "inventory": {
        "itemCode": _TEXT,
        "erpId": _TEXT,
        "availableQty": _QUANTITY,
        "reservedQty": _QUANTITY,
    },
    "order_items": {
        "store": _TEXT,
        "stockOrderType": _TEXT,
        "requestedQuantity": _QUANTITY,
    },
    "rules": {"maxLimit": _LIMIT_TYPE, "minLimit": _LIMIT_TYPE},
    "stores": {"name": _TEXT, "areaManager": _PERSON_TYPE, "saeDetails": _PERSON_TYPE},
    "partners": {"name": _TEXT, "stores": ArrayType(_TEXT)},
    "store_prices": {"price": _PRICE},
    "drafts": {"name": _TEXT, "ready": _FLAG},
}

CSV_KINDS = frozenset({*POSITIONAL_CSV_COLUMNS, *HEADER_CSV_COLUMNS})
FILE_KINDS = frozenset({*CSV_KINDS, *JSON_LINES_SCHEMAS, "run_log"})
INPUT_NAMES = frozenset(
    {*TABLE_SCHEMAS, *ATTRIBUTE_TYPES, *(f"{kind}_files" for kind in FILE_KINDS)}
)

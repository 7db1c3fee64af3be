"""Normalize outputs with nested lists into flat owner (parent) and entry (child) rows for pagination."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, lit

from shelfledger.functions.columns import deterministic_id
from shelfledger.functions.text import to_json_with_nulls, to_plain_number_struct
from shelfledger.operators.dedupe import keep_last
from shelfledger.operators.sequencing import batch_number, with_row_number
from shelfledger.plans import corrections, feeds, staff


class JsonLists(NamedTuple):
    """`owners` has one row per `owner` with a JSON `header`; `entries` has an `owner`, a `rank` and a JSON `text`."""

    owners: DataFrame
    entries: DataFrame


def sku_barcodes(
    products: DataFrame, variants: DataFrame, batch_size: int
) -> JsonLists:
    """Return each product's SKU with its upload batch number and distinct barcodes."""
    # The dropped array column is never computed: the optimizer prunes its aggregate.
    skus = with_row_number(
        keep_last(
            feeds.product_skus(products, variants).drop("ean_number"), "sku_code"
        ),
        "seq",
    )
    batched = skus.withColumn("batch_no", batch_number("position", batch_size)).drop(
        "seq", "position"
    )
    return JsonLists(
        _to_owner_rows(batched, "sku_code"),
        _to_entry_rows(feeds.sku_barcodes(variants), "sku_code", ["first_seen"]),
    )


def correction_items(lines: DataFrame, warehouse: str) -> JsonLists:
    """Return each correction document and its line items."""
    documents = corrections.correction_requests(lines, warehouse).drop("items")
    document_id = deterministic_id("correction", "doc_type", "original").alias(
        "document_id"
    )
    items = lines.select(
        document_id, "idx", "line_id", "item_code", "qty", "rate", "retail_rate"
    )
    return JsonLists(
        _to_owner_rows(documents, "document_id"),
        _to_entry_rows(items, "document_id", ["idx", "line_id"]),
    )


def user_stores(records: DataFrame, dial_code: str, role: str) -> JsonLists:
    """Return each new user and all the stores listed for them."""
    users = staff.store_users(records, dial_code, role).accepted.drop("stores")
    stores = records.select(
        concat(lit(dial_code), "phone").alias("phone_number"), "seq", "store"
    ).dropna()
    return JsonLists(
        _to_owner_rows(users, "phone_number"),
        _to_entry_rows(stores, "phone_number", ["seq"]),
    )


def partner_stores(stores: DataFrame, staff_sheet: DataFrame) -> JsonLists:
    """Return each person on the staff sheet and their assigned stores."""
    assignments = with_row_number(
        staff.assignments(staff.store_staff(stores, staff_sheet)),
        ["store_id", "partner_id"],
    )
    return JsonLists(
        _to_owner_rows(staff.named_people(staff_sheet), "partner_id"),
        _to_entry_rows(assignments, "partner_id", ["position"]),
    )


def _to_owner_rows(df: DataFrame, key: str) -> DataFrame:
    header_json = to_json_with_nulls(
        to_plain_number_struct(*[name for name in df.columns if name != key])
    )
    return df.select(col(key).alias("owner"), header_json.alias("header"))


def _to_entry_rows(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    entry_json = to_json_with_nulls(
        to_plain_number_struct(
            *[name for name in df.columns if name not in (key, *order_by)]
        )
    )
    sort_key = array(*order_by).cast("array<bigint>")
    return df.select(
        col(key).alias("owner"), sort_key.alias("rank"), entry_json.alias("text")
    )

"""Publish warehouse stock to the store-facing inventory and compute days of cover."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when

from shelfledger.functions.clock import in_window
from shelfledger.functions.columns import first_matching_label
from shelfledger.functions.numbers import total
from shelfledger.functions.text import (
    to_json_array,
    to_json_with_nulls,
    to_plain_number_struct,
)
from shelfledger.operators.changes import put
from shelfledger.operators.dedupe import keep_last
from shelfledger.operators.joins import lookup
from shelfledger.operators.nesting import collect_ordered_list
from shelfledger.operators.rejects import Split
from shelfledger.operators.sequencing import batch_number, with_row_number
from shelfledger.plans.invoices import filter_submitted, with_header_columns
from shelfledger.schemas import QTY_TOTAL, SHELF_BUCKET
from shelfledger.sources.keyvalue import upsert_items

_KEY = ["variant_id", "warehouse"]

# Maps inventory column names to attribute names in the key-value store.
_STORED_COLUMN_NAMES = {
    "variant_id": "hash_key",
    "warehouse": "range_key",
    "item_code": "itemCode",
    "erp_id": "erpId",
    "available_qty": "availableQty",
    "reserved_qty": "reservedQty",
}


def _select_inventory_columns(items: DataFrame) -> DataFrame:
    return items.select(*_STORED_COLUMN_NAMES.values()).toDF(*_STORED_COLUMN_NAMES)


def _warehouse_stock(bins: DataFrame, warehouse: str) -> DataFrame:
    """Select a warehouse's stock. `available_qty` is the full shelf quantity; the app gets reservations separately."""
    return bins.filter(col("warehouse") == warehouse).selectExpr(
        "item_code",
        "doc_name as erp_id",
        f"{SHELF_BUCKET} as available_qty",
        "sk_reserved as reserved_qty",
    )


def _links(item_master: DataFrame) -> DataFrame:
    return item_master.filter("variant_id_sp != ''").selectExpr(
        "item_code", "variant_id_sp as variant_id"
    )


def split_publishable_stock(
    bins: DataFrame, item_master: DataFrame, warehouse: str, warehouse_label: str
) -> Split:
    """Split a warehouse's bins into stock deduplicated by variant ID and rejected bins with no variant ID."""
    stock = _warehouse_stock(bins, warehouse)
    variant_ids = _links(item_master)
    publishable = keep_last(
        stock.join(variant_ids, "item_code"), "variant_id", "erp_id"
    ).withColumn("warehouse", lit(warehouse_label))
    unmatched = stock.join(variant_ids, "item_code", "left_anti").withColumn(
        "reason", lit("no_variant_id")
    )
    return Split(publishable, unmatched)


def assign_bin_batches(
    bins: DataFrame, item_master: DataFrame, warehouse: str, batch_size: int
) -> DataFrame:
    """Batch all of a warehouse's bins in name order, setting `reason` on bins that will not be written.

    Only the last bin per variant is written, so keys are unique and the batches can be sent in any order.
    """
    numbered_bins = with_row_number(
        _warehouse_stock(bins, warehouse).join(
            _links(item_master), "item_code", "left"
        ),
        "erp_id",
    )
    last_positions = numbered_bins.groupBy("variant_id").agg(
        expr("max(position) as last_position")
    )
    reason = first_matching_label(
        {
            "no_variant_id": "variant_id is null",
            "superseded": "position < last_position",
        }
    )
    with_reason = lookup(numbered_bins, last_positions, "variant_id").withColumn(
        "reason", reason
    )
    return with_reason.withColumn(
        "batch_no", batch_number("position", batch_size)
    ).drop("position", "last_position")


def build_write_batches(batched_bins: DataFrame, warehouse_label: str) -> DataFrame:
    """Return bin counts by outcome and a JSON array of items to write for each batch from `assign_bin_batches`."""
    attributes = {
        stored_name: name
        for name, stored_name in _STORED_COLUMN_NAMES.items()
        if name not in _KEY
    }
    item_json = to_json_with_nulls(
        to_plain_number_struct(
            variantId="variant_id", warehouse=lit(warehouse_label), **attributes
        )
    )
    return batched_bins.groupBy("batch_no").agg(
        expr("int(count(*)) as bin_count"),
        expr("int(count_if(reason = 'no_variant_id')) as unlinked"),
        expr("int(count_if(reason = 'superseded')) as superseded"),
        expr("int(count_if(reason is null)) as puts"),
        to_json_array(
            collect_ordered_list(when(isnull("reason"), item_json), "erp_id")
        ).alias("body"),
    )


def upsert_inventory(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the stored items and return the full inventory."""
    return put(_select_inventory_columns(items), updates, _KEY).selectExpr(
        *_STORED_COLUMN_NAMES, "action != 'kept' as published"
    )


def build_inventory_snapshot(
    stored_items: DataFrame, inventory: DataFrame
) -> DataFrame:
    published = with_row_number(inventory.filter("published"), _KEY, "seq")
    return upsert_items(
        stored_items, published.withColumnsRenamed(_STORED_COLUMN_NAMES), "inventory"
    )


def find_inventory_drift(
    items: DataFrame, bin_stock: DataFrame, warehouse_label: str
) -> DataFrame:
    """Return variants whose stock record in the app is missing, orphaned or stale."""
    quantities = "struct(available_qty as available, reserved_qty as reserved)"
    app_stock = (
        _select_inventory_columns(items)
        .filter(col("warehouse") == warehouse_label)
        .selectExpr("variant_id", f"{quantities} as app")
    )
    drift_checks = {
        "missing": "app is null",
        "orphan": "bin is null",
        "stale": "not bin <=> app",
    }
    return (
        bin_stock.selectExpr("variant_id", f"{quantities} as bin")
        .join(app_stock, "variant_id", "full")
        .withColumn("problem", first_matching_label(drift_checks))
        .filter("problem is not null")
        .selectExpr(
            "variant_id",
            "problem",
            "bin.available as bin_available",
            "bin.reserved as bin_reserved",
            "app.available as app_available",
            "app.reserved as app_reserved",
        )
    )


def days_of_cover(
    bins: DataFrame,
    invoices: DataFrame,
    lines: DataFrame,
    window: Sequence[str],
    zone: str,
) -> DataFrame:
    """Divide each item's shelf stock by its average daily net sales over a window of whole days."""
    start_date, end_date = map(date.fromisoformat, window)
    window_invoices = filter_submitted(invoices).filter(
        in_window("creation", window, zone)
    )
    net_sales = (
        with_header_columns(lines, window_invoices)
        .groupBy("item_code")
        .agg(expr("sum(qty) as sold"))
    )
    shelf_stock = bins.groupBy("item_code").agg(
        total(SHELF_BUCKET, QTY_TOTAL).alias("shelf_qty")
    )
    cover_expr = f"{(end_date - start_date).days} * double(greatest(shelf_qty, 0)) / double(sold)"
    return shelf_stock.join(net_sales, "item_code", "left").selectExpr(
        "item_code",
        "shelf_qty",
        "coalesce(sold, 0) as sold_qty",
        f"if(sold > 0, {cover_expr}, null) as days_of_cover",
    )

"""Store orders: automatic replenishment items and per-store order limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, zeroifnull
from pyspark.sql.types import LongType, StringType

from shelfledger.functions.columns import optimizer_barrier
from shelfledger.functions.numbers import number, total
from shelfledger.functions.tagged import tag, with_member
from shelfledger.functions.text import (
    parse_lossless_json,
    serialize_lossless_json,
    request,
    build_url_path,
)
from shelfledger.operators.changes import put
from shelfledger.operators.dedupe import keep_last
from shelfledger.operators.joins import flag_matching_keys, listed
from shelfledger.operators.rejects import Split, split_rejects
from shelfledger.schemas import QTY, QTY_TOTAL, SHELF_BUCKET
from shelfledger.sources.keyvalue import (
    KEY_COLUMNS,
    upsert_items,
    update_items,
    with_attributes,
    with_serialized_attrs,
)

# The order type for automatic replenishment, and the location level prefix of store rules.
REPLENISHMENT_ORDER_TYPE = "ARS"
STORE_LEVEL = "STORE"

ITEM_KEY = ["order_id", "product_id"]
ITEM_VALUE_COLUMNS = ["store", "requested_quantity", "stock_order_type"]

# Maps order item columns to their key or attribute names in the key-value snapshot.
_SNAPSHOT_COLUMN_MAP = {
    "order_id": "hash_key",
    "product_id": "range_key",
    "store": "store",
    "requested_quantity": "requestedQuantity",
    "stock_order_type": "stockOrderType",
}


def to_order_rows(items: DataFrame, *extra_columns: str) -> DataFrame:
    return items.select(*_SNAPSHOT_COLUMN_MAP.values(), *extra_columns).toDF(
        *_SNAPSHOT_COLUMN_MAP, *extra_columns
    )


def parse_replenishment_lines(records: DataFrame) -> Split:
    """Parse records into order items. Zero and negative quantities are accepted and left for the app to reject."""
    quantity = number("quantity", QTY)
    reject_conditions = {
        "no_store": "store is null",
        "no_order": "order_id is null",
        "no_product": "product_id is null",
        "bad_quantity": isnull(quantity),
    }
    valid, rejected = split_rejects(records, reject_conditions)
    return Split(
        valid.select(*ITEM_KEY, "store", quantity.alias("requested_quantity"), "seq"),
        rejected,
    )


def get_latest_lines(lines: DataFrame) -> DataFrame:
    return keep_last(lines, ITEM_KEY).withColumn(
        "stock_order_type", lit(REPLENISHMENT_ORDER_TYPE)
    )


def build_create_requests(lines: DataFrame) -> DataFrame:
    path = build_url_path(
        "store", col("store"), "order", col("order_id"), "item", col("product_id")
    )
    body = expr(
        "struct(requested_quantity as requestedQuantity, stock_order_type as stockOrderType)"
    )
    return lines.select("seq", *request("POST", path, body))


def upsert_order_lines(snapshot: DataFrame, lines: DataFrame) -> DataFrame:
    return upsert_items(
        snapshot, lines.withColumnsRenamed(_SNAPSHOT_COLUMN_MAP), "order_items"
    )


def remove_replenishment_items(snapshot: DataFrame, orders: DataFrame) -> DataFrame:
    """Remove the replenishment items of the given store orders from the snapshot."""
    orders = orders.withColumnRenamed("order_id", "hash_key")
    # Filter by order first so that only matching items have their attributes parsed.
    candidates = with_attributes(listed(snapshot, orders, "hash_key"), "order_items")
    to_delete = listed(
        candidates.filter(f"stockOrderType = '{REPLENISHMENT_ORDER_TYPE}'"),
        orders,
        ["store", "hash_key"],
    )
    return snapshot.join(to_delete.select("seq"), "seq", "left_anti")


def get_latest_items(snapshot: DataFrame) -> DataFrame:
    """Return the latest exported item per key, with its typed attributes and the raw `attrs`."""
    return to_order_rows(
        with_attributes(
            keep_last(snapshot.select(*KEY_COLUMNS, "seq", "attrs"), KEY_COLUMNS),
            "order_items",
        ),
        "attrs",
    )


def refresh_replenishment_items(
    items: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Delete the given store orders' replenishment items from `get_latest_items` output, then upsert `lines`."""
    to_delete = listed(
        items.filter(f"stock_order_type = '{REPLENISHMENT_ORDER_TYPE}'"),
        orders,
        ["store", "order_id"],
    )
    upserts = to_order_rows(
        with_serialized_attrs(
            lines.withColumnsRenamed(_SNAPSHOT_COLUMN_MAP), "order_items"
        ),
        "attrs",
    )
    return put(items.join(to_delete, ITEM_KEY, "left_anti"), upserts, ITEM_KEY)


def format_item_changes(changes: DataFrame) -> DataFrame:
    """Flatten a change log of `get_latest_items` rows into old and new columns for each attribute."""
    short_names = dict(zip(ITEM_VALUE_COLUMNS, ("store", "quantity", "type")))
    value_exprs = [
        f"{side}.{name} as {side}_{short_names[name]}"
        for side in ("old", "new")
        for name in ITEM_VALUE_COLUMNS
    ]
    return changes.selectExpr(*ITEM_KEY, "action", *value_exprs)


def build_delete_requests(orders: DataFrame) -> DataFrame:
    path = build_url_path("store", col("store"), "order", col("order_id"), "items")
    body = expr(f"struct('{REPLENISHMENT_ORDER_TYPE}' as stockOrderType)")
    return (
        orders.select("store", "order_id")
        .dropna()
        .distinct()
        .select(*request("DELETE", path, body))
    )


def find_shortfalls(
    order_items: DataFrame, bins: DataFrame, item_master: DataFrame
) -> DataFrame:
    """Return products whose requested replenishment quantity exceeds the shelf stock in the given bins."""
    demand = (
        order_items.filter(
            f"stock_order_type = '{REPLENISHMENT_ORDER_TYPE}' and requested_quantity > 0"
        )
        .groupBy("product_id")
        .agg(
            expr("count(*) as order_count"),
            total("requested_quantity", QTY_TOTAL).alias("requested_qty"),
        )
    )
    shelf_stock = (
        bins.filter(f"{SHELF_BUCKET} > 0")
        .join(item_master, "item_code")
        .groupBy(expr("product_id_sp as product_id"))
        .agg(total(SHELF_BUCKET, QTY_TOTAL).alias("shelf_qty"))
    )
    return (
        demand.join(shelf_stock, "product_id", "left")
        .withColumn("shelf_qty", zeroifnull("shelf_qty"))
        .withColumn(
            "shortfall", expr(f"cast(requested_qty - shelf_qty as {QTY_TOTAL})")
        )
        .filter("shortfall > 0")
    )


def raise_limits(rules: DataFrame, products: DataFrame, min_limit: int) -> DataFrame:
    """Return every rule with its old and new limit. Limits are never lowered or created."""
    limits = rules.selectExpr(
        "hash_key as location_level",
        "range_key as product_level",
        "maxLimit.value as old_limit",
    )
    should_raise = f"wanted and startswith(location_level, '{STORE_LEVEL}') and old_limit < {min_limit:d}"
    return (
        flag_matching_keys(limits, products, "product_level", "wanted")
        .withColumn("raised", expr(f"({should_raise}) is true"))
        .selectExpr(
            *limits.columns,
            f"if(raised, {min_limit:d}, old_limit) as max_limit",
            "raised",
        )
    )


def update_rule_snapshot(snapshot: DataFrame, limits: DataFrame) -> DataFrame:
    raised_limits = limits.filter("raised").selectExpr(
        "location_level", "product_level", "struct(max_limit as value)"
    )
    return update_items(
        snapshot, raised_limits.toDF(*KEY_COLUMNS, "maxLimit"), "rules", inside=True
    )


def select_rules_to_raise(
    snapshot: DataFrame, products: DataFrame, min_limit: int
) -> Split:
    """Split the given products' latest rules into those whose limit needs raising and those skipped, with a reason."""
    matched = listed(
        snapshot, products.selectExpr("product_level as range_key"), "range_key"
    )
    rules = with_attributes(
        keep_last(matched.select(*KEY_COLUMNS, "seq", "attrs"), KEY_COLUMNS), "rules"
    ).selectExpr(
        "hash_key as location_level",
        "range_key as product_level",
        "maxLimit.value as old_limit",
        "attrs",
    )
    reject_conditions = {
        "not_a_store": f"not startswith(location_level, '{STORE_LEVEL}')",
        "no_limit": "old_limit is null",
        "high_enough": f"old_limit >= {min_limit:d}",
    }
    return split_rejects(rules, reject_conditions)


def build_limit_requests(rules: DataFrame, min_limit: int) -> DataFrame:
    """Build a request `body` per rule. The app replaces the whole rule, so all but the limit is sent back unchanged."""
    overrides = {
        ("locationLevel",): tag(col("location_level"), StringType()),
        ("productLevel",): tag(col("product_level"), StringType()),
        ("maxLimit", "M", "value"): tag(lit(min_limit), LongType()),
    }
    rules = rules.withColumn("rule", optimizer_barrier(parse_lossless_json("attrs")))
    for path, value in overrides.items():
        rules = rules.withColumn("rule", with_member(col("rule"), path, value))
    return rules.select(
        "location_level",
        "product_level",
        "old_limit",
        serialize_lossless_json(col("rule")).alias("body"),
    )

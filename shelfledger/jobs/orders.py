"""Jobs for store orders and order limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfledger import defaults
from shelfledger.operators.changes import put
from shelfledger.operators.joins import listed
from shelfledger.operators.sequencing import with_row_number
from shelfledger.operators.unions import stacked
from shelfledger.plans import orders
from shelfledger.session import materialize
from shelfledger.sources.editions import KeyedTable
from shelfledger.sources.inputs import DataLocation, InputReader, Records
from shelfledger.sources.keyvalue import SNAPSHOT_COLUMNS, with_attributes
from shelfledger.sources.outputs import (
    JsonLinesOutput,
    OutputPath,
    Run,
    resolve_output_root,
)


def items_of_orders(
    spark: SparkSession, data: DataLocation, *, listed_orders: Records | None = None
) -> DataFrame:
    """Return all items of the listed orders. `listed_orders` is a path or a list of (store, order id)."""
    inputs = InputReader(spark, data)
    order_keys = inputs.records("listed_orders", listed_orders).selectExpr(
        "order_id as hash_key"
    )
    # Filter first, so that attributes are parsed only for the matching items.
    items = listed(inputs.snapshot("order_items"), order_keys, "hash_key")
    return orders.to_order_rows(with_attributes(items, "order_items"))


def load_replenishment_items(
    spark: SparkSession, data: DataLocation, out: OutputPath = None, *, skip: int = 0
) -> DataFrame:
    """Upsert automatic replenishment lines from CSV into the store orders; return all order items.

    Publishes them as `items` and as the next `order_items` snapshot, one create request for the latest record per key
    in `requests`, and rejected records in `quarantine`. To resume an upload, set `skip` to the number of records already
    sent: no requests are generated for them, and the output tables are unaffected.
    """
    inputs = InputReader(spark, data)
    run = Run(spark, out, "load_replenishment_items", inputs=inputs, skip=skip)
    if not run.published:
        records = inputs.records("order_items")
        lines, rejected = orders.parse_replenishment_lines(records)
        unsent_lines = latest_lines = run.save(
            "winners", orders.get_latest_lines(lines)
        )
        if skip:
            sent_records = with_row_number(records.select("seq"), "seq").filter(
                col("position") < skip
            )
            unsent_lines = latest_lines.join(sent_records, "seq", "left_anti")
        run.publish(
            items=put(
                orders.to_order_rows(inputs.items("order_items")),
                latest_lines,
                orders.ITEM_KEY,
            ),
            order_items=orders.upsert_order_lines(
                inputs.snapshot("order_items"), latest_lines
            ),
            requests=JsonLinesOutput(orders.build_create_requests(unsent_lines)),
            quarantine=rejected,
        )
    return run.read("items")


def purge_replenishment_items(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    listed_orders: Records | None = None,
) -> DataFrame:
    """Delete the automatic replenishment items of the listed orders; return the remaining order items.

    `listed_orders` is a path or a list of (store, order id). Publishes one delete request per order in
    `requests`, and the next `order_items` snapshot.
    """
    inputs = InputReader(spark, data)
    run = Run(
        spark,
        out,
        "purge_replenishment_items",
        inputs=inputs,
        listed_orders=listed_orders,
    )
    if not run.published:
        orders_to_purge = inputs.records("listed_orders", listed_orders)
        remaining = orders.remove_replenishment_items(
            inputs.snapshot("order_items"), orders_to_purge
        )
        run.publish(
            order_items=remaining.select(SNAPSHOT_COLUMNS),
            requests=JsonLinesOutput(orders.build_delete_requests(orders_to_purge)),
        )
    return orders.to_order_rows(with_attributes(run.read("order_items"), "order_items"))


def refresh_replenishment_orders(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    table: str | None = None,
    listed_orders: Records | None = None,
    lines: Records | None = None,
) -> DataFrame:
    """Purge the listed orders and upsert new replenishment lines in a persisted table; return the net changes.

    `table` is the directory of a `KeyedTable`, by default `<out>/order_items`; if it does not exist, it is initialized from
    the export. Only buckets with a listed or loaded order are read, and only changed buckets are written. Each run
    publishes one table version, with its `changes`, which `KeyedTable.undo` reverts, and rejected records in `quarantine`.
    """
    inputs = InputReader(spark, data)
    keyed_table = KeyedTable(
        spark, table or f"{resolve_output_root(spark, out)}/order_items"
    )
    if not keyed_table.exists:
        keyed_table.create(
            orders.get_latest_items(inputs.snapshot("order_items")), orders.ITEM_KEY
        )
    accepted, rejected = orders.parse_replenishment_lines(
        inputs.records("order_items", lines)
    )
    orders_to_purge = inputs.records("listed_orders", listed_orders)
    latest_lines = materialize(orders.get_latest_lines(accepted))
    changes = keyed_table.update(
        orders_to_purge.select("order_id").union(latest_lines.select("order_id")),
        lambda items: orders.refresh_replenishment_items(
            items, orders_to_purge, latest_lines
        ),
        orders.ITEM_VALUE_COLUMNS,
        quarantine=stacked(rejected, *inputs.broken_lines.values()),
    )
    return orders.format_item_changes(changes)


def raise_store_limits(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    product_levels: Records | None = None,
    floor: int = defaults.LIMIT_FLOOR,
) -> DataFrame:
    """Raise the store order limits for the listed products to at least `floor`; return every rule's limit.

    `product_levels` is a path or a list. Publishes the returned `limits` and the next `rules` snapshot.
    """
    inputs = InputReader(spark, data)
    run = Run(
        spark,
        out,
        "raise_store_limits",
        inputs=inputs,
        product_levels=product_levels,
        floor=floor,
    )
    if not run.published:
        products = inputs.records("limit_products", product_levels)
        limits = run.save(
            "limits", orders.raise_limits(inputs.items("rules"), products, floor)
        )
        run.publish(rules=orders.update_rule_snapshot(inputs.snapshot("rules"), limits))
    return run.read("limits")


def rule_limit_requests(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    product_levels: Records | None = None,
    floor: int = defaults.LIMIT_FLOOR,
) -> DataFrame:
    """Build the update requests that raise store order limits. Each contains the full rule with only its limit changed.

    `product_levels` is a path or a list. Publishes the `requests` table, a JSON Lines copy in `outbox`, and the
    listed products' other rules as `skipped`. No requests are sent.
    """
    inputs = InputReader(spark, data)
    run = Run(
        spark,
        out,
        "rule_limit_requests",
        inputs=inputs,
        product_levels=product_levels,
        floor=floor,
    )
    if not run.published:
        products = inputs.records("limit_products", product_levels)
        rules, skipped = orders.select_rules_to_raise(
            inputs.snapshot("rules"), products, floor
        )
        requests = run.save("requests", orders.build_limit_requests(rules, floor))
        run.publish(outbox=JsonLinesOutput(requests, verbatim="body"), skipped=skipped)
    return run.read("requests")


def replenishment_shortfall(
    spark: SparkSession, data: DataLocation, *, warehouse: str = defaults.PICK_WAREHOUSE
) -> DataFrame:
    """Return products whose replenishment demand, after loading the new lines, exceeds the warehouse's shelf stock."""
    inputs = InputReader(spark, data)
    latest_lines = orders.get_latest_lines(
        orders.parse_replenishment_lines(inputs.records("order_items")).accepted
    )
    items = put(
        orders.to_order_rows(inputs.items("order_items")), latest_lines, orders.ITEM_KEY
    )
    bins = inputs.table("bins").filter(col("warehouse") == warehouse)
    return orders.find_shortfalls(items, bins, inputs.table("item_master"))

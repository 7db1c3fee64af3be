"""Sync the store app's products and variants with the derived catalog. Nothing is deleted.

Each sync computes a *change set*, from which its API requests, next snapshot and statistics are derived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, expr, lit, struct, when

from shelfledger.functions.columns import differs, differs_nonblank, deterministic_id
from shelfledger.functions.text import request, build_sparse_body, build_url_path
from shelfledger.operators.changes import apply_changes, diff, put, update_from
from shelfledger.operators.dedupe import keep_last, superseded
from shelfledger.operators.joins import lookup
from shelfledger.operators.rejects import Split
from shelfledger.operators.unions import stacked
from shelfledger.sources.keyvalue import upsert_items, update_items

# Categories are curated in the app, so they are sent on creation and never compared.
PRODUCT_COMPARISONS = {"brand": differs_nonblank, "name": differs}
PRODUCT_BODY_FIELDS = ["brand", "categories", "erpId", "name"]

# Maps variant columns to the app's attribute names, in request body order.
VARIANT_ATTRIBUTES = {
    "barcode": "barcode",
    "bundle_qty": "bundleQty",
    "erp_id": "erpId",
    "max_qty": "maxQty",
    "mrp": "mrp",
    "picking_category": "pickingCategory",
    "product_id": "productId",
    "selling_price": "sellingPrice",
}
VARIANT_COLUMNS = {
    attribute: column for column, attribute in VARIANT_ATTRIBUTES.items()
}
VARIANT_COMPARISONS = {
    attribute: differs for attribute in VARIANT_COLUMNS if attribute != "erpId"
}

_VARIANT_ORDER_COLUMNS = ["alias", "picking_category"]

NEEDS_PRODUCT_ID = "action = 'create' or array_contains(changed, 'productId')"


def generate_product_id() -> Column:
    return deterministic_id("product", "erp_id")


def _resolve_variant_id() -> Column:
    return coalesce("variant_id", deterministic_id("variant", "erp_id"))


def _deduplicate_by_erp_id(items: DataFrame, *attributes: str) -> DataFrame:
    """Keep the last item in scan order for each non-null `erpId`."""
    return keep_last(
        items.filter("erpId is not null").select(
            "erpId", "seq", "hash_key", *attributes
        ),
        "erpId",
    )


def _build_upsert_request(
    collection_path: Column, resource_path: Column, attributes: list[str]
) -> list[Column]:
    """Build a POST with all attributes for a create, or a PUT with only the changed ones for an update."""
    is_create = expr("action = 'create'")
    return request(
        when(is_create, "POST").otherwise("PUT"),
        when(is_create, collection_path).otherwise(resource_path),
        build_sparse_body(
            attributes, when(is_create, lit(attributes)).otherwise(col("changed"))
        ),
    )


def get_latest_products(catalog: DataFrame) -> Split:
    """Split the catalog into the latest row per alias and the superseded rows."""
    latest = keep_last(catalog.drop("description"), "erp_id")
    return Split(latest, superseded(catalog, latest))


def diff_products(source: DataFrame, products: DataFrame) -> DataFrame:
    """Return the products to create and those whose name or brand needs updating."""
    target = _deduplicate_by_erp_id(products, *PRODUCT_COMPARISONS).withColumnRenamed(
        "erpId", "erp_id"
    )
    changes = diff(source, target, "erp_id", PRODUCT_COMPARISONS).filter(
        "action != 'keep'"
    )
    return changes.select(
        expr("stored.hash_key as stored_id"),
        coalesce("stored.hash_key", generate_product_id()).alias("product_id"),
        *source.columns,
        "action",
        "changed",
    )


def apply_product_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change set and return all products with the action taken on each."""
    existing = products.selectExpr(
        "hash_key as stored_id",
        "hash_key as product_id",
        "erpId as erp_id",
        "name",
        "brand",
        "categories",
    )
    return apply_changes(existing, changes, "product_id", list(PRODUCT_COMPARISONS))


def build_product_requests(changes: DataFrame) -> DataFrame:
    request_columns = _build_upsert_request(
        build_url_path("product"),
        build_url_path("product", col("product_id")),
        PRODUCT_BODY_FIELDS,
    )
    return changes.withColumn("erpId", col("erp_id")).select("erp_id", *request_columns)


def _apply_snapshot_changes(
    snapshot: DataFrame, changes: DataFrame, table: str
) -> DataFrame:
    updated = update_items(snapshot, changes.filter("action = 'update'"), table)
    return upsert_items(
        updated, changes.filter("action = 'create'"), table, after=snapshot
    )


def update_product_snapshot(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    renamed = changes.withColumnsRenamed({"product_id": "hash_key", "erp_id": "erpId"})
    return _apply_snapshot_changes(snapshot, renamed, "products")


def deduplicate_variants(catalog: DataFrame) -> DataFrame:
    """Keep one catalog row per item code: the last when ordered by alias and picking category."""
    return keep_last(catalog, "erp_id", _VARIANT_ORDER_COLUMNS)


def find_superseded_variants(catalog: DataFrame) -> DataFrame:
    """Return the rows dropped by `deduplicate_variants`. Only the few duplicated item codes are joined back."""
    sort_key = struct(*_VARIANT_ORDER_COLUMNS)
    key_stats = catalog.groupBy("erp_id").agg(
        F.max(sort_key).alias("best"), count("*").alias("rivals")
    )
    duplicates = lookup(
        catalog, key_stats.filter("rivals > 1"), "erp_id", "inner"
    ).filter(sort_key < col("best"))
    return duplicates.select(*catalog.columns, lit("superseded").alias("reason"))


def diff_variants(
    source: DataFrame, variants: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the variants to create, update or move to another product, and those rejected for having no product."""
    product_ids = _deduplicate_by_erp_id(products).selectExpr(
        "erpId as alias", "hash_key as product_id"
    )
    desired = lookup(source, product_ids, "alias").withColumnsRenamed(
        VARIANT_ATTRIBUTES
    )
    return (
        diff(
            desired,
            _deduplicate_by_erp_id(variants, *VARIANT_COMPARISONS),
            "erpId",
            VARIANT_COMPARISONS,
        )
        .withColumnsRenamed(VARIANT_COLUMNS)
        .selectExpr(
            "erp_id",
            "if(product_id is null, 'reject', action) as action",
            "if(product_id is null, array(), changed) as changed",
            "stored.hash_key as variant_id",
            "product_id",
            "stored.productId as old_product_id",
            "barcode",
            "mrp",
            "selling_price",
            "bundle_qty",
            "max_qty",
            "picking_category",
            "seq",
        )
        .filter("action != 'keep'")
    )


def find_orphan_variants(changes: DataFrame) -> DataFrame:
    return changes.filter("action = 'reject'").selectExpr(
        *VARIANT_ATTRIBUTES, "'no_product' as reason"
    )


def variant_requests(changes: DataFrame, *extra_columns: Column) -> DataFrame:
    """Build variant upsert requests. A moved variant has its old product ID in the path and the new one in the body."""
    collection_path = build_url_path(
        "product", coalesce("old_product_id", "productId"), "variant"
    )
    resource_path = concat(collection_path, build_url_path(col("variant_id")))
    renamed = changes.filter("action != 'reject'").withColumnsRenamed(
        VARIANT_ATTRIBUTES
    )
    request_columns = _build_upsert_request(
        collection_path, resource_path, list(VARIANT_COLUMNS)
    )
    return renamed.select(expr("erpId as erp_id"), *request_columns, *extra_columns)


def update_variant_snapshot(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    renamed = changes.withColumn("hash_key", _resolve_variant_id()).withColumnsRenamed(
        VARIANT_ATTRIBUTES
    )
    return _apply_snapshot_changes(snapshot, renamed, "variants")


def apply_variant_changes(
    variants: DataFrame, changes: DataFrame, products: DataFrame
) -> DataFrame:
    """Apply the change set and return all variants, with aliases from the already updated `products`."""
    existing = variants.withColumnsRenamed(VARIANT_COLUMNS).selectExpr(
        "hash_key as variant_id", *VARIANT_ATTRIBUTES
    )
    upserts = changes.filter("action != 'reject'").withColumn(
        "variant_id", _resolve_variant_id()
    )
    aliases = products.selectExpr("product_id", "erp_id as alias")
    return (
        put(existing, upserts, "variant_id")
        .join(aliases, "product_id", "left")
        .selectExpr(
            "if(action = 'added', null, variant_id) as stored_id",
            "variant_id",
            "product_id",
            "alias",
            "erp_id",
            "barcode",
            "mrp",
            "selling_price",
            "bundle_qty",
            "max_qty",
            "picking_category",
            "case action when 'added' then 'create' when 'replaced' then 'update' else 'keep' end as action",
        )
    )


def build_item_links(changes: DataFrame) -> DataFrame:
    """Return the product and variant IDs of created and moved variants, to write back to the item master."""
    created_or_moved = changes.filter(NEEDS_PRODUCT_ID)
    return created_or_moved.select("erp_id", "product_id", _resolve_variant_id()).toDF(
        "item_code", "product_id_sp", "variant_id_sp"
    )


def apply_item_links(item_master: DataFrame, links: DataFrame) -> Split:
    """Update the item master with the links, rejecting links that match no item."""
    unmatched = links.join(item_master, "item_code", "left_anti").withColumn(
        "reason", lit("no_item")
    )
    return Split(update_from(item_master, links, "item_code", "relinked"), unmatched)


def _count_changes(
    changes: DataFrame, entity: str, actions: list[str], fields: list[str]
) -> DataFrame:
    counts = changes.selectExpr(
        f"'{entity}' as entity",
        *[f"count_if(action = '{action}') as `{action}`" for action in actions],
        *[
            f"count_if(array_contains(changed, '{field}')) as {field}"
            for field in fields
        ],
    )
    return counts.unpivot("entity", [*actions, *fields], "measure", "n")


def compute_change_stats(
    product_changes: DataFrame, variant_changes: DataFrame
) -> DataFrame:
    """Count each action and each changed field in both change sets, including zero counts."""
    return stacked(
        _count_changes(
            product_changes, "product", ["create", "update"], list(PRODUCT_COMPARISONS)
        ),
        _count_changes(
            variant_changes,
            "variant",
            ["create", "update", "reject"],
            list(VARIANT_COMPARISONS),
        ),
    )

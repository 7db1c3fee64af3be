"""Convert the catalog to stock-keeping unit (SKU) feeds and upload batches for the warehouse system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json

from shelfledger.operators.nesting import collect_ordered_list, nest_children
from shelfledger.operators.rejects import Split, split_rejects
from shelfledger.operators.sequencing import batch_number, with_row_number

# Constant SKU field values, spelled the way the warehouse system expects them.
THRESHOLD_QUANTITY = 1
SCAN_PICKING = "Scanable"


def sku_barcodes(variants: DataFrame) -> DataFrame:
    return variants.groupBy(expr("productId as sku_code"), "barcode").agg(
        expr("min(seq) as first_seen")
    )


def product_skus(products: DataFrame, variants: DataFrame) -> DataFrame:
    """Build one SKU per product with its distinct barcodes in first-seen order. Null barcodes become empty strings."""
    skus = products.selectExpr("hash_key as sku_code", "name as sku_desc", "seq")
    return nest_children(
        skus, sku_barcodes(variants), "sku_code", "barcodes", "barcode", "first_seen"
    ).selectExpr(
        "sku_code",
        "sku_desc",
        f"{THRESHOLD_QUANTITY} as threshold_quantity",
        "array_join(barcodes, ',', '') as ean_number",
        f"'{SCAN_PICKING}' as scan_picking",
        "seq",
    )


def variant_skus(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Build one SKU per variant, with the product name as its description and `has_product` marking a match."""
    product_lookup = products.selectExpr(
        "hash_key as productId", "name", "true as found"
    )
    return variants.join(product_lookup, "productId", "left").selectExpr(
        "hash_key as sku_code",
        "name as sku_desc",
        f"{THRESHOLD_QUANTITY} as threshold_quantity",
        "barcode as ean_number",
        "mrp",
        "productId as product_id",
        "seq",
        "found is not null as has_product",
    )


def split_orphan_skus(skus: DataFrame) -> Split:
    """Split variant SKUs into accepted and rejected rows, rejecting those with no matching product."""
    accepted, rejected = split_rejects(skus, {"no_product": "not has_product"})
    return Split(accepted.drop("has_product"), rejected.drop("has_product"))


def build_upload_batches(
    skus: DataFrame,
    warehouse: str,
    batch_size: int,
    batches_per_run: int,
    skip: int = 0,
) -> DataFrame:
    """Batch a feed into request bodies in `seq` order, skipping the first `skip` SKUs.

    Pass a batch's `next_skip` as `skip` to resume the upload after that batch.
    """
    sku = struct(*[name for name in skus.columns if name != "seq"])
    batches = (
        with_row_number(skus, "seq")
        .filter(col("position") >= skip)
        .groupBy(batch_number(f"position - {skip:d}", batch_size).alias("batch_no"))
        .agg(
            collect_ordered_list(sku, "position").alias("skus"),
            expr("max(position) + 1 as next_skip"),
        )
    )
    body = struct(lit(warehouse).alias("warehouse"), "skus")
    return batches.select(
        "batch_no",
        batch_number("batch_no", batches_per_run).alias("run_no"),
        expr("skus.sku_code as sku_codes"),
        "next_skip",
        to_json(body, {"ignoreNullFields": "false"}).alias("body"),
    )


def resume_points(batches: DataFrame) -> DataFrame:
    """Return the batch count and the next run's starting offset for each feed and run."""
    return batches.groupBy("feed", "run_no").agg(
        expr("count(*) as batches"), expr("max(next_skip) as next_skip")
    )

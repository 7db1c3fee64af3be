"""Jobs that export the store app's catalog to downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfledger import defaults
from shelfledger.operators.unions import stacked
from shelfledger.plans import feeds
from shelfledger.session import run_concurrently
from shelfledger.sources.inputs import DataLocation, InputReader
from shelfledger.sources.outputs import CsvOutput, JsonLinesOutput, OutputPath, Run

CROSSWALK_LABELS = {
    "item_code": "Item Code",
    "product_id": "Product Id",
    "variant_id": "Variant Id",
}


def product_sku_feed(
    spark: SparkSession, data: DataLocation, out: OutputPath = None
) -> DataFrame:
    """Build one warehouse-system SKU per product, with all its barcodes in one field.

    Publishes the `skus` table and a JSON Lines copy in `feed`.
    """
    inputs = InputReader(spark, data)
    run = Run(spark, out, "product_sku_feed", inputs=inputs)
    if not run.published:
        skus = feeds.product_skus(inputs.items("products"), inputs.items("variants"))
        run.publish(feed=JsonLinesOutput(run.save("skus", skus.drop("seq"))))
    return run.read("skus")


def variant_sku_feed(
    spark: SparkSession, data: DataLocation, out: OutputPath = None
) -> DataFrame:
    """Build one warehouse-system SKU per variant, using the product name as its description.

    Publishes the SKUs as JSON Lines in `feed`, and variants with no matching product in `quarantine`.
    """
    inputs = InputReader(spark, data)
    run = Run(spark, out, "variant_sku_feed", inputs=inputs)
    if not run.published:
        variant_skus = run.save(
            "variants",
            feeds.variant_skus(inputs.items("variants"), inputs.items("products")),
        )
        skus, orphans = feeds.split_orphan_skus(variant_skus.drop("seq"))
        run.publish(feed=JsonLinesOutput(skus), quarantine=orphans)
    return feeds.split_orphan_skus(run.read("variants").drop("seq")).accepted


def sku_upload_batches(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    warehouse: str = defaults.HUB_WAREHOUSE,
    product_batch_size: int = defaults.SKU_BATCH_SIZE,
    product_batches_per_run: int = 100,
    product_skip: int = 0,
    variant_batch_size: int = 1,
    variant_batches_per_run: int = 1000,
    variant_skip: int = 0,
) -> DataFrame:
    """Batch both SKU feeds into request bodies and size-limited upload runs, skipping SKUs already uploaded.

    Publishes `batches`, their `bodies` as JSON Lines, and `runs` with the skip count for resuming after each run.
    """
    inputs = InputReader(spark, data)
    batch_config = {
        "product": (product_batch_size, product_batches_per_run, product_skip),
        "variant": (variant_batch_size, variant_batches_per_run, variant_skip),
    }
    run = Run(
        spark,
        out,
        "sku_upload_batches",
        inputs=inputs,
        warehouse=warehouse,
        pace=batch_config,
    )
    if not run.published:
        products = inputs.items("products")
        variants = inputs.items("variants")
        skus_by_feed = {
            "product": feeds.product_skus(products, variants),
            "variant": feeds.split_orphan_skus(
                feeds.variant_skus(variants, products)
            ).accepted,
        }

        def build_feed_batches(feed: str) -> DataFrame:
            saved_skus = run.save(f"{feed}_skus", skus_by_feed[feed])
            return feeds.build_upload_batches(
                saved_skus, warehouse, *batch_config[feed]
            ).select(lit(feed).alias("feed"), "*")

        batches = run.save(
            "batches",
            stacked(*run_concurrently(spark, build_feed_batches, skus_by_feed)),
        )
        bodies = JsonLinesOutput(
            batches.select("feed", "run_no", "batch_no", "body"), verbatim="body"
        )
        run.publish(bodies=bodies, runs=feeds.resume_points(batches))
    return run.read("batches").drop("body")


def variant_crosswalk_export(
    spark: SparkSession, data: DataLocation, out: OutputPath = None
) -> DataFrame:
    """Export item codes with the store app's product and variant ids as the CSV `crosswalk`, and read it back."""
    inputs = InputReader(spark, data)
    run = Run(spark, out, "variant_crosswalk_export", inputs=inputs)
    if not run.published:
        crosswalk = (
            inputs.items("variants")
            .select("erpId", "productId", "hash_key")
            .toDF(*CROSSWALK_LABELS)
        )
        run.publish(crosswalk=CsvOutput(crosswalk, CROSSWALK_LABELS))
    return run.read_csv("crosswalk", CROSSWALK_LABELS).fillna({"variant_id": ""})

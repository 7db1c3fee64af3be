"""Jobs that load new products into the store app and apply bulk updates to its catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfledger import defaults
from shelfledger.operators.unions import stacked
from shelfledger.plans import catalog_loads, control_files
from shelfledger.plans.mirror import VARIANT_ATTRIBUTES
from shelfledger.session import materialize
from shelfledger.sources.inputs import DataLocation, InputReader, Records, Source
from shelfledger.sources.keyvalue import update_items
from shelfledger.sources.outputs import (
    JsonLinesOutput,
    OutputPath,
    Run,
    resolve_output_root,
)


def first_load_products(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    batch_size: int = defaults.UPLOAD_BATCH_SIZE,
) -> DataFrame:
    """Load new products from JSON documents and assign their ids and upload batches.

    Publishes `products` and one create request per product in `requests`. Malformed documents and
    records that have no key or are superseded go to `quarantine`.
    """
    inputs = InputReader(spark, data)
    run = Run(spark, out, "first_load_products", inputs=inputs, batch_size=batch_size)
    if not run.published:
        parsed_products, malformed = inputs.new_products()
        products, rejected = catalog_loads.new_products(parsed_products, batch_size)
        run.publish(
            products=products,
            requests=JsonLinesOutput(catalog_loads.new_product_requests(products)),
            quarantine=stacked(rejected, malformed),
        )
    return run.read("products")


def first_load_variants(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    assigned_ids: Records | None = None,
) -> DataFrame:
    """Load the new products, then their variants from CSV, and return all variant records.

    Publishes `records` with their status, the created `variants` and their `requests`, variants with no matching
    product in `quarantine`, and a load `report`. If the app generated the product ids, pass them in `assigned_ids`
    as a path or a list of (alias, id). Products with no assigned id are then treated as not created.
    """
    inputs = InputReader(spark, data)
    output_root = resolve_output_root(spark, out)
    run = Run(
        spark,
        output_root,
        "first_load_variants",
        inputs=inputs,
        assigned_ids=assigned_ids,
    )
    if not run.published:
        products = first_load_products(spark, data, output_root)
        if assigned_ids is not None:
            products = catalog_loads.with_assigned_ids(
                products, inputs.records("assigned_ids", assigned_ids)
            )
        records = run.save(
            "records",
            catalog_loads.new_variants(inputs.records("new_variants"), products),
        )
        run.publish(
            variants=records.filter("status = 'created'").select(
                "seq", *VARIANT_ATTRIBUTES
            ),
            requests=JsonLinesOutput(catalog_loads.new_variant_requests(records)),
            quarantine=records.filter("status != 'created'").withColumnRenamed(
                "status", "reason"
            ),
            report=catalog_loads.load_report(products, records),
        )
    return run.read("records")


def import_multiline_files(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    issues: Source | None = None,
    products: Source | None = None,
) -> DataFrame:
    """Import multiline control files: CSV with line breaks in quoted fields, and pretty-printed JSON.

    `issues` and `products` are input directories. Publishes the `issues` and `products` tables, where `record_no`
    is the record's position within its file, and malformed documents in `quarantine`. Returns the key and text
    of every record.
    """
    inputs = InputReader(spark, data, issues_files=issues, new_products_files=products)
    run = Run(spark, out, "import_multiline_files", inputs=inputs)
    if not run.published:
        parsed_products, malformed = inputs.new_products()
        run.publish(
            issues=control_files.with_record_numbers(inputs.records("issues"), ["seq"]),
            products=control_files.with_record_numbers(
                parsed_products, ["seq", "place"]
            ),
            quarantine=malformed,
        )
    lineage_cols = ["file_path", "record_no"]
    issue_records = run.read("issues").selectExpr(
        "'issues'", *lineage_cols, "name", "subject"
    )
    product_records = run.read("products").selectExpr(
        "'new_products'", *lineage_cols, "erpId", "name"
    )
    return issue_records.union(product_records).toDF(
        "file_kind", *lineage_cols, "record_key", "record_text"
    )


def variant_upload_waves(
    spark: SparkSession,
    data: DataLocation,
    *,
    batch_size: int = defaults.UPLOAD_BATCH_SIZE,
) -> DataFrame:
    """Assign new variants to upload waves and batches, with at most one variant per product in each batch."""
    records = materialize(
        InputReader(spark, data).records("new_variants").select("seq", "alias")
    )
    return catalog_loads.schedule_upload_waves(records, batch_size)


def patch_bundle_qty(
    spark: SparkSession, data: DataLocation, out: OutputPath = None
) -> DataFrame:
    """Update variant bundle sizes from CSV corrections and return the old and new size of every variant.

    Publishes `bundle_sizes`, the update `requests`, and the updated `variants` snapshot. Records with an
    invalid value or no matching variant go to `quarantine`.
    """
    inputs = InputReader(spark, data)
    run = Run(spark, out, "patch_bundle_qty", inputs=inputs)
    if not run.published:
        records = inputs.records("bundle_updates")
        bundle_sizes = run.save(
            "bundle_sizes",
            catalog_loads.patch_bundles(inputs.items("variants"), records),
        )
        updates = bundle_sizes.filter("patched").selectExpr(
            "variant_id as hash_key", "bundle_qty as bundleQty"
        )
        run.publish(
            variants=update_items(inputs.snapshot("variants"), updates, "variants"),
            requests=JsonLinesOutput(catalog_loads.bundle_requests(bundle_sizes)),
            quarantine=catalog_loads.rejected_bundle_updates(records, bundle_sizes),
        )
    return run.read("bundle_sizes")


def show_all_products(
    spark: SparkSession, data: DataLocation, out: OutputPath = None
) -> DataFrame:
    """Make every product visible in the store app and its lists.

    Publishes the products as `shown`, the updated `products` snapshot, and `requests` that set only the
    two visibility flags.
    """
    inputs = InputReader(spark, data)
    run = Run(spark, out, "show_all_products", inputs=inputs)
    if not run.published:
        visible_products = run.save(
            "shown", catalog_loads.mark_products_visible(inputs.items("products"))
        )
        updates = catalog_loads.visibility_flags(visible_products.filter("was_changed"))
        run.publish(
            products=update_items(inputs.snapshot("products"), updates, "products"),
            requests=JsonLinesOutput(
                catalog_loads.visibility_requests(visible_products)
            ),
        )
    return run.read("shown")

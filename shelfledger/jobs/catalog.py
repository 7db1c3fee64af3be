"""Jobs that build the catalog and sync it to the store app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators.joins import listed, unlisted
from shelfledger.operators.unions import stacked
from shelfledger.plans import catalog, catalog_repairs, mirror, sync_requests
from shelfledger.session import materialize
from shelfledger.sources.inputs import DataLocation, InputReader, Records, Source
from shelfledger.sources.outputs import (
    JsonLinesOutput,
    OutputPath,
    Run,
    resolve_output_root,
)


def _derive_variants(inputs: InputReader, whole_bundles: bool = False) -> DataFrame:
    sources = map(
        inputs.catalog_source,
        ("product_details", "stock_warehouse", "alias_replenishment"),
    )
    return catalog.derive_variants(*sources, whole_bundles)


def _compute_product_changes(inputs: InputReader) -> DataFrame:
    source = mirror.get_latest_products(
        catalog.build_product_catalog(inputs.catalog_source("alias_info"))
    )
    return mirror.diff_products(source.accepted, inputs.items("products"))


def _compute_variant_changes(inputs: InputReader) -> DataFrame:
    source = mirror.deduplicate_variants(
        catalog.split_sellable_variants(_derive_variants(inputs)).accepted
    )
    return mirror.diff_variants(
        source, inputs.items("variants"), inputs.items("products")
    )


def _mirror_products(inputs: InputReader, out: OutputPath) -> Run:
    run = Run(inputs.spark, out, "mirror_products", inputs=inputs)
    if not run.published:
        source, superseded = mirror.get_latest_products(
            catalog.build_product_catalog(inputs.catalog_source("alias_info"))
        )
        products = inputs.items("products")
        changes = run.save("changes", mirror.diff_products(source, products))
        run.publish(
            products=mirror.update_product_snapshot(
                inputs.snapshot("products"), changes
            ),
            mirrored=mirror.apply_product_changes(products, changes),
            requests=JsonLinesOutput(mirror.build_product_requests(changes)),
            quarantine=superseded,
        )
    return run


def _mirror_variants(inputs: InputReader, out: OutputPath) -> Run:
    run = Run(inputs.spark, out, "mirror_variants", inputs=inputs)
    if not run.published:
        sellable, unsellable = catalog.split_sellable_variants(
            run.save("catalog", _derive_variants(inputs))
        )
        source = mirror.deduplicate_variants(sellable)
        superseded = mirror.find_superseded_variants(sellable)
        changes = mirror.diff_variants(
            source, inputs.items("variants"), inputs.items("products")
        )
        changes = run.save("changes", changes)
        run.publish(
            variants=mirror.update_variant_snapshot(
                inputs.snapshot("variants"), changes
            ),
            quarantine=stacked(
                mirror.find_orphan_variants(changes), superseded, unsellable
            ),
        )
    return run


def _link_item_master(
    inputs: InputReader, out: OutputPath, links: DataFrame, **settings: object
) -> Run:
    run = Run(inputs.spark, out, "link_item_master", inputs=inputs, **settings)
    if not run.published:
        items, unmatched_links = mirror.apply_item_links(
            inputs.table("item_master"), run.save("links", links)
        )
        run.publish(item_master=items, quarantine=unmatched_links)
    return run


def _mirror_products_and_variants(
    spark: SparkSession, data: DataLocation, stages_dir: str
) -> tuple[InputReader, Run, DataFrame]:
    """Mirror products, then variants. Return the inputs with updated products, the product run and the variant changes."""
    product_run = _mirror_products(InputReader(spark, data), stages_dir)
    inputs = InputReader(spark, data, products=product_run.path("products"))
    return inputs, product_run, _mirror_variants(inputs, stages_dir).read("changes")


def _build_sync_requests(
    inputs: InputReader,
    stages_dir: str,
    product_run: Run,
    changes: DataFrame,
    replies: Records | None,
) -> Run:
    run = Run(inputs.spark, stages_dir, "sync_requests", inputs=inputs, replies=replies)
    if not run.published:
        assigned_ids = sync_requests.assigned_ids(
            inputs.records("catalog_replies", [] if replies is None else replies)
        )
        variants = run.save(
            "changes",
            sync_requests.with_app_ids(
                changes, product_run.read("changes"), assigned_ids
            ),
        )
        links = sync_requests.build_app_item_links(variants)
        items = inputs.table("item_master")
        requests = sync_requests.build_sync_requests(
            product_run.read("changes"), variants, listed(links, items, "item_code")
        )
        requests = run.save("requests", requests)
        completed_creates = assigned_ids.selectExpr(
            *sync_requests.REQUEST_KEY, "'POST' as method"
        )
        ready_requests = unlisted(
            requests.filter("not held"), completed_creates, completed_creates.columns
        ).drop("held")
        outboxes = {
            f"{entity}_outbox": JsonLinesOutput(
                ready_requests.filter(f"entity = '{entity}'"), verbatim="body"
            )
            for entity in ("product", "variant", "item")
        }
        run.publish(
            **outboxes,
            held=JsonLinesOutput(requests.filter("held").drop("held"), verbatim="body"),
            quarantine=mirror.find_orphan_variants(changes),
            without_item=unlisted(links, items, "item_code"),
        )
    return run


def product_catalog(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return products with their category paths: one row per named alias row, including duplicates."""
    return catalog.build_product_catalog(
        InputReader(spark, data).catalog_source("alias_info")
    )


def variant_catalog(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    whole_bundles: bool = False,
) -> DataFrame:
    """Return sellable variants by barcode and MRP, with bundle size, order limit and selling price.

    Publishes `catalog`. Variants of products with a bundle size of 0 go to `quarantine`.
    """
    inputs = InputReader(spark, data)
    run = Run(spark, out, "variant_catalog", inputs=inputs, whole_bundles=whole_bundles)
    if not run.published:
        sellable, unsellable = catalog.split_sellable_variants(
            run.save("derived", _derive_variants(inputs, whole_bundles))
        )
        run.publish(catalog=sellable.drop("seq"), quarantine=unsellable)
    return run.read("catalog")


def mirror_products(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    source: Source | None = None,
    target: Source | None = None,
) -> DataFrame:
    """Upsert catalog products into the store app, updating names and brands; return all products.

    `source` and `target` locate the catalog sources and the app's export if they are not in `data`.
    Publishes `changes`, the corresponding `requests`, the updated `products` snapshot and the returned
    `mirrored` table. Superseded source rows go to `quarantine`.
    """
    return _mirror_products(
        InputReader(spark, data, catalog_sources=source, kv_export=target), out
    ).read("mirrored")


def mirror_variants(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    source: Source | None = None,
    target: Source | None = None,
) -> DataFrame:
    """Create, update or move the store app's variants to match the catalog; return the required changes.

    `source` and `target` locate the catalog sources and the app's export if they are not in `data`.
    Publishes the derived `catalog`, the `changes` and the updated `variants` snapshot. Orphaned,
    superseded and unsellable variants go to `quarantine`.
    """
    inputs = InputReader(spark, data, catalog_sources=source, kv_export=target)
    return _mirror_variants(inputs, out).read("changes").drop("seq")


def product_requests(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Build the create and partial update requests needed to sync the store app's products."""
    requests = mirror.build_product_requests(
        _compute_product_changes(InputReader(spark, data))
    )
    return requests.selectExpr("erp_id", "method", "path", "to_json(body) as body")


def variant_requests(
    spark: SparkSession, data: DataLocation, out: OutputPath = None
) -> DataFrame:
    """Build the create and partial update requests needed to sync the store app's variants.

    Publishes them as the `requests` table and as JSON Lines in `outbox`. No requests are sent.
    """
    inputs = InputReader(spark, data)
    run = Run(spark, out, "variant_requests", inputs=inputs)
    if not run.published:
        requests = mirror.variant_requests(_compute_variant_changes(inputs))
        requests = run.save(
            "requests",
            requests.selectExpr("erp_id", "method", "path", "to_json(body) as body"),
        )
        run.publish(outbox=JsonLinesOutput(requests, verbatim="body"))
    return run.read("requests")


def mirror_change_stats(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the creates, updates and per-field changes that mirroring the catalog would make."""
    inputs = InputReader(spark, data)
    return mirror.compute_change_stats(
        _compute_product_changes(inputs), _compute_variant_changes(inputs)
    )


def link_item_master(
    spark: SparkSession, data: DataLocation, out: OutputPath = None
) -> DataFrame:
    """Write the IDs of created and moved variants back to the item master; return every item's IDs.

    Publishes the `links` and the updated `item_master`. Variants with no matching item go to `quarantine`.
    """
    inputs = InputReader(spark, data)
    items = _link_item_master(
        inputs, out, mirror.build_item_links(_compute_variant_changes(inputs))
    ).read("item_master")
    return items.select("item_code", "product_id_sp", "variant_id_sp", "relinked")


def sync_whole_catalog(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    replies: Records | None = None,
) -> DataFrame:
    """Mirror products, then variants against the updated products, then item links; return all variants.

    Each stage publishes the same outputs as its standalone job, including the `catalog_sync_outbox` requests, so an
    interrupted sync resumes at the unfinished stage. If `replies` is given (see `catalog_sync_outbox`), items are
    linked to the app-assigned IDs, and items whose product or variant the app did not create are left unchanged.
    """
    stages_dir = f"{resolve_output_root(spark, out)}/sync_whole_catalog"
    inputs, product_run, changes = _mirror_products_and_variants(
        spark, data, stages_dir
    )
    app_links = sync_requests.build_app_item_links(
        _build_sync_requests(inputs, stages_dir, product_run, changes, replies).read(
            "changes"
        )
    )
    links = (
        mirror.build_item_links(changes)
        if replies is None
        else app_links.filter("not held").drop("held")
    )
    _link_item_master(inputs, stages_dir, links, replies=replies)
    return mirror.apply_variant_changes(
        inputs.items("variants"), changes, product_run.read("mirrored")
    )


def catalog_sync_outbox(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    replies: Records | None = None,
) -> DataFrame:
    """Build all requests for a full catalog sync, flagging those still waiting for an app-assigned ID as `held`.

    Publishes the `requests` table under `sync_requests`. Ready requests are written as JSON Lines to `product_outbox`,
    `variant_outbox` and `item_outbox`, and the rest to `held`. Orphaned variants go to `quarantine`,
    and links with no matching item go to `without_item`. No requests are sent.

    `replies` is a path or a list of (entity, erp_id, status, id). Rerun on the same inputs with a different `out` to
    release requests whose IDs have all been returned with status 200. Completed creates are excluded from the outboxes.
    """
    stages_dir = f"{resolve_output_root(spark, out)}/catalog_sync_outbox"
    inputs, product_run, changes = _mirror_products_and_variants(
        spark, data, stages_dir
    )
    return _build_sync_requests(inputs, stages_dir, product_run, changes, replies).read(
        "requests"
    )


def repair_item_links(
    spark: SparkSession, data: DataLocation, out: OutputPath = None
) -> DataFrame:
    """Link items to the IDs the store app actually assigned; return every item with the action taken.

    Publishes the updated `item_master` and one update request per changed item in `outbox`. Reports `unconfirmed`
    links, and app variants with no matching item in `without_item`. No requests are sent and no IDs are generated.
    """
    inputs = InputReader(spark, data)
    run = Run(spark, out, "repair_item_links", inputs=inputs)
    if not run.published:
        item_master = inputs.table("item_master")
        links = materialize(catalog_repairs.confirmed_links(inputs.items("variants")))
        items = run.save("items", catalog_repairs.relink_items(item_master, links))
        changed_items = items.filter("action in ('linked', 'relinked')")
        run.publish(
            item_master=items.select(item_master.columns),
            outbox=JsonLinesOutput(
                changed_items.select(
                    "item_code", *sync_requests.build_item_link_request()
                ),
                verbatim="body",
            ),
            unconfirmed=items.filter("action = 'unconfirmed'").select(
                "item_code", "product_id_sp", "variant_id_sp"
            ),
            without_item=unlisted(links, item_master, "item_code").select(
                "item_code", "app.*"
            ),
        )
    id_columns = ["product_id_sp", "variant_id_sp", "old_product_id", "old_variant_id"]
    return run.read("items").select("item_code", "action", *id_columns)


def merge_duplicate_products(
    spark: SparkSession, data: DataLocation, out: OutputPath = None
) -> DataFrame:
    """Merge duplicate products into the most recently created one; return every affected record.

    Publishes the `mapping` from superseded to surviving IDs, along with the updated `products`, `variants`,
    `order_items`, `rules` and `item_master`. Records whose new key already exists move to `quarantine` intact.
    """
    inputs = InputReader(spark, data)
    run = Run(spark, out, "merge_duplicate_products", inputs=inputs)
    if not run.published:
        snapshots = {
            name: inputs.snapshot(name)
            for name in ("products", "variants", *catalog_repairs.PRODUCT_KEY_PREFIXES)
        }
        items = inputs.table("item_master")
        id_mapping = run.save(
            "mapping", catalog_repairs.find_superseded_products(snapshots["products"])
        )
        steps = run.save(
            "steps", catalog_repairs.plan_merge_steps(id_mapping, snapshots, items)
        )
        run.publish(**catalog_repairs.apply_merge_steps(steps, snapshots, items))
    return run.read("steps")


def catalog_integrity_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find broken references and missing or duplicate business keys across products, variants and the item master."""
    inputs = InputReader(spark, data)
    return catalog.find_integrity_problems(
        inputs.items("products"), inputs.items("variants"), inputs.table("item_master")
    )


def product_alias_clusters(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find clusters of aliases that share barcodes, which causes their variants to keep moving between products."""
    return catalog.alias_clusters(
        InputReader(spark, data).catalog_source("product_details")
    )

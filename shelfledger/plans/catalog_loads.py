"""Bulk operations on the store app's catalog: load new products and variants, and update existing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, struct

from shelfledger.functions.numbers import (
    parse_leading_number,
    parse_leading_integer,
    parse_integer,
)
from shelfledger.functions.text import request, build_url_path
from shelfledger.operators.changes import update_from
from shelfledger.operators.dedupe import keep_last, superseded
from shelfledger.operators.joins import flag_matching_keys, lookup
from shelfledger.operators.rejects import Split, split_rejects
from shelfledger.operators.sequencing import (
    batch_number,
    with_row_number,
    with_group_row_number,
)
from shelfledger.operators.unions import stacked
from shelfledger.plans.mirror import (
    PRODUCT_BODY_FIELDS,
    VARIANT_ATTRIBUTES,
    VARIANT_COLUMNS,
    generate_product_id,
)
from shelfledger.schemas import MONEY


def new_products(raw_products: DataFrame, batch_size: int) -> Split:
    """Assign ids and upload batches to products from JSON documents, keeping the last record per `erpId`."""
    order_cols = ["seq", "place"]
    records = raw_products.selectExpr(
        *order_cols, "file_path", "erpId as erp_id", "name", "brand", "categories"
    )
    valid_df, missing_key_df = split_rejects(
        records, {"no_erp_id": "coalesce(erp_id, '') = ''"}
    )
    deduplicated_df = with_row_number(
        keep_last(valid_df.drop("file_path"), "erp_id", order_cols), order_cols
    )
    products = deduplicated_df.select(
        "erp_id",
        generate_product_id().alias("product_id"),
        "name",
        "brand",
        "categories",
        batch_number("position", batch_size).alias("batch_no"),
    )
    return Split(
        products,
        stacked(missing_key_df, superseded(valid_df, deduplicated_df, order_cols)),
    )


def new_product_requests(products: DataFrame) -> DataFrame:
    request_cols = request(
        "POST", build_url_path("product"), struct(*PRODUCT_BODY_FIELDS)
    )
    return products.withColumnRenamed("erp_id", "erpId").select(
        "batch_no", *request_cols
    )


def with_assigned_ids(products: DataFrame, assigned_ids: DataFrame) -> DataFrame:
    """Return the products that the app reports as created, with their app-assigned ids."""
    latest_ids = keep_last(
        assigned_ids.select("erp_id", "product_id", "seq").dropna(), "erp_id"
    ).drop("seq")
    return products.drop("product_id").join(latest_ids, "erp_id")


def new_variants(records: DataFrame, products: DataFrame) -> DataFrame:
    """Parse variant records and left join them to the new products. Numeric fields may have trailing text."""
    parsed_df = records.select(
        "seq",
        "alias",
        "barcode",
        expr("erpId as erp_id"),
        parse_leading_number("mrp", MONEY).alias("mrp"),
        parse_leading_number("selling_price", MONEY).alias("selling_price"),
        parse_leading_integer("max_qty").alias("max_qty"),
        parse_leading_integer("bundle_quantity").alias("bundle_qty"),
        "picking_category",
    )
    joined_df = parsed_df.join(
        products.selectExpr("erp_id as alias", "product_id"), "alias", "left"
    )
    status_expr = "if(product_id is null, 'no_product', 'created') as status"
    return joined_df.selectExpr(*parsed_df.columns, "product_id", status_expr)


def new_variant_requests(variants: DataFrame) -> DataFrame:
    request_cols = request(
        "POST",
        build_url_path("product", col("productId"), "variant"),
        struct(*VARIANT_COLUMNS),
    )
    return (
        variants.filter("status = 'created'")
        .withColumnsRenamed(VARIANT_ATTRIBUTES)
        .select("seq", *request_cols)
    )


def load_report(products: DataFrame, variants: DataFrame) -> DataFrame:
    return variants.selectExpr(
        "count_if(status = 'created') as variants_created",
        "count_if(status != 'created') as variants_skipped",
    ).withColumn("products_created", products.selectExpr("count(*)").scalar())


def schedule_upload_waves(records: DataFrame, batch_size: int) -> DataFrame:
    """Schedule batches with at most one variant per product, as the app cannot write a product's variants concurrently.

    Wave w takes one variant, in descending `seq` order, from each product with more than w variants, largest
    product first. Those products form a prefix of one global ranking, so a product has the same rank in every
    wave, and a wave has one batch per *leader* (the first product in a batch) that still has variants left.
    """
    # Wrap the alias in a struct to make the join key null-safe.
    variants = records.selectExpr("seq", "struct(alias) as product")
    waves = with_group_row_number(variants, "product", desc("seq"), "wave")
    variant_counts = variants.groupBy("product").agg(
        expr("count(*) as size"), expr("min(seq) as first_seq")
    )
    ranked_products = with_row_number(
        variant_counts, [desc("size"), "first_seq"], "place"
    ).withColumns(
        {
            "batch_in_wave": batch_number("place", batch_size),
            "slot": expr(f"int(place % {batch_size:d})"),
        }
    )
    # Distinct sizes sum to at most the row count n, so this list has fewer than sqrt(2n) entries.
    leaders = (
        ranked_products.filter("slot = 0")
        .groupBy("size")
        .count()
        .selectExpr("collect_list(struct(size, count))")
    )
    batch_offset = "aggregate(leaders, 0L, (sum, leader) -> sum + leader.count * least(leader.size, wave))"
    return (
        lookup(waves, ranked_products, "product", "inner")
        .withColumn("leaders", leaders.scalar())
        .selectExpr(
            "seq",
            "product.alias",
            "wave",
            f"{batch_offset} + batch_in_wave as batch_no",
            "slot",
        )
    )


def _parse_bundle_updates(records: DataFrame) -> DataFrame:
    return records.withColumnRenamed("id", "variant_id").withColumn(
        "size", parse_integer("bundle_qty")
    )


def patch_bundles(variants: DataFrame, records: DataFrame) -> DataFrame:
    """Return all variants with their old and new bundle sizes. Updates must match on both variant and product id."""
    join_keys = ["variant_id", "product_id"]
    latest_updates = keep_last(
        _parse_bundle_updates(records).select(*join_keys, "size", "seq").dropna(),
        join_keys,
    )
    current_variants = variants.selectExpr(
        "hash_key as variant_id",
        "productId as product_id",
        "bundleQty as old_bundle_qty",
        "bundleQty as bundle_qty",
    )
    return update_from(
        current_variants,
        latest_updates.selectExpr(*join_keys, "size as bundle_qty"),
        join_keys,
        "patched",
    )


def bundle_requests(patched_variants: DataFrame) -> DataFrame:
    path = build_url_path("product", col("product_id"), "variant", col("variant_id"))
    return patched_variants.filter("patched").select(
        *request("PUT", path, expr("struct(bundle_qty as bundleQty)"))
    )


def rejected_bundle_updates(
    records: DataFrame, patched_variants: DataFrame
) -> DataFrame:
    flagged_updates = flag_matching_keys(
        _parse_bundle_updates(records),
        patched_variants,
        ["variant_id", "product_id"],
        "matches",
    )
    reject_rules = {"bad_bundle_qty": "size is null", "no_variant": "not matches"}
    return split_rejects(flagged_updates, reject_rules).rejected.drop("size", "matches")


def mark_products_visible(products: DataFrame) -> DataFrame:
    """Mark all products as visible and flag those whose visibility changed."""
    return products.selectExpr(
        "hash_key as product_id",
        "erpId as erp_id",
        "name",
        "brand",
        "categories",
        "true as show_in_app",
        "true as show_in_app_list",
        "(showInApp and showInAppList) is not true as was_changed",
    )


def visibility_flags(visible_products: DataFrame) -> DataFrame:
    return visible_products.selectExpr(
        "product_id as hash_key",
        "show_in_app as showInApp",
        "show_in_app_list as showInAppList",
    )


def visibility_requests(visible_products: DataFrame) -> DataFrame:
    request_cols = request(
        "PUT",
        build_url_path("product", col("hash_key")),
        struct("showInApp", "showInAppList"),
    )
    return visibility_flags(visible_products).select(*request_cols)

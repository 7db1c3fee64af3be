"""Derive the sellable catalog from the analytical tables and validate its keys.

A *product* is identified by its alias. A *variant* is one barcode at one maximum retail price (MRP), and is
identified by the item code `barcode-mrp`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, explode, expr, lit

from shelfledger.functions.columns import all_matching_labels
from shelfledger.functions.numbers import format_plain_number
from shelfledger.operators.graph import connected_components
from shelfledger.operators.joins import flag_matching_keys, listed, lookup
from shelfledger.operators.rejects import Split, split_rejects
from shelfledger.operators.unions import stacked
from shelfledger.session import materialize

# Lower bound on a store's order limit: one bundle for high-priced variants, three for all others.
HIGH_PRICE_MRP_THRESHOLD = 350
HIGH_PRICE_BUNDLES = 1
DEFAULT_BUNDLES = 3


def build_product_catalog(alias_info: DataFrame) -> DataFrame:
    """Return one product per named alias row, keeping duplicates. `cat_3` is ignored when `cat_2` is null."""
    return alias_info.filter("alias is not null and alias_name is not null").selectExpr(
        "seq",
        "alias as erp_id",
        "alias_name as name",
        "'' as description",
        "if(cat_2 is null, array(), array_compact(array(cat_2, cat_3))) as categories",
        "brands as brand",
    )


def item_code(barcode_col: str, mrp_col: str) -> Column:
    """Build a variant's business key, such as '001-10.5'. The result is null if either part is null."""
    return concat(barcode_col, lit("-"), format_plain_number(mrp_col))


def _alias_demand(replenishment: DataFrame) -> DataFrame:
    finite_df = replenishment.filter(
        "abs(mx) < double('inf') and abs(visibility) < double('inf')"
    )
    return finite_df.selectExpr("alias", "greatest(mx, visibility) as demand")


def _order_limit(whole_bundles: bool) -> Column:
    bundles = "try_divide(double(ceil(coalesce(demand, 0))), bundle_qty)"
    # Use double arithmetic to preserve the limits stores already see: demand 61 in bundles of 7 gives 60.
    demand_qty = (
        f"floor({bundles}) * bundle_qty"
        if whole_bundles
        else f"floor({bundles} * bundle_qty)"
    )
    min_limit = f"if(mrp > {HIGH_PRICE_MRP_THRESHOLD}, {HIGH_PRICE_BUNDLES}, {DEFAULT_BUNDLES}) * bundle_qty"
    return expr(f"greatest({min_limit}, {demand_qty})")


def derive_variants(
    details: DataFrame,
    stock: DataFrame,
    replenishment: DataFrame,
    whole_bundles: bool = False,
) -> DataFrame:
    """Return one row per stocked barcode, MRP, alias and picking category.

    The bundle size is the largest among the product's stocked barcodes. The order limit covers the
    product's peak demand; `whole_bundles` rounds it down to a multiple of the bundle size. `seq` is
    shared by all rows of an item code and is distinct across item codes.
    """
    stock_prices = (
        stock.filter(
            "product_code is not null and mrp is not null and category is not null"
        )
        .groupBy(expr("product_code as barcode"), "mrp")
        .agg(expr("max(selling_price) as selling_price"), expr("min(seq) as seq"))
    )
    barcodes = (
        details.filter("product_code is not null and product_identifier is not null")
        .groupBy(
            expr("product_code as barcode"),
            expr("product_identifier as alias"),
            "picking_category",
        )
        .agg(expr("max(spa_bundle) as spa_bundle"))
    )
    products = (
        stacked(
            listed(barcodes, stock_prices, "barcode").select("alias", "spa_bundle"),
            _alias_demand(replenishment),
        )
        .groupBy("alias")
        .agg(expr("max(spa_bundle) as bundle_qty"), expr("max(demand) as demand"))
    )
    return lookup(barcodes.join(stock_prices, "barcode"), products, "alias").select(
        item_code("barcode", "mrp").alias("erp_id"),
        "alias",
        "picking_category",
        "barcode",
        "mrp",
        "selling_price",
        "bundle_qty",
        _order_limit(whole_bundles).alias("max_qty"),
        "seq",
    )


def split_sellable_variants(variants: DataFrame) -> Split:
    """Split variants into sellable and rejected rows, rejecting those with a bundle size of zero."""
    return split_rejects(variants, {"zero_bundle": "bundle_qty = 0"})


def alias_clusters(details: DataFrame) -> DataFrame:
    """Assign each alias to its connected component, where aliases are linked by shared barcodes."""
    valid_details = details.filter(
        "product_code is not null and product_identifier is not null"
    )
    barcode_aliases = valid_details.selectExpr(
        "product_code as barcode", "product_identifier as alias"
    ).distinct()
    # Link each alias to its barcode's minimum alias so the edge count stays linear for widely shared barcodes.
    barcode_owners = barcode_aliases.groupBy("barcode").agg(expr("min(alias) as owner"))
    edges = materialize(
        lookup(barcode_aliases, barcode_owners, "barcode").select("alias", "owner")
    )

    aliases = edges.groupBy("alias").agg(expr("count_if(alias = owner) as owned"))
    cluster_members = aliases.join(
        connected_components(edges).toDF("alias", "low"), "alias", "left"
    ).selectExpr("alias", "coalesce(low, alias) as cluster_alias", "owned")
    cluster_sizes = cluster_members.groupBy("cluster_alias").agg(
        expr("count(*) as aliases"), expr("sum(owned) as barcodes")
    )
    return lookup(cluster_members, cluster_sizes, "cluster_alias").select(
        "alias", "cluster_alias", "aliases", "barcodes"
    )


def _run_integrity_checks(
    df: DataFrame, subject_col: str, checks: dict[str, str]
) -> DataFrame:
    return df.select(
        explode(all_matching_labels(checks)).alias("problem"),
        expr(f"{subject_col} as subject"),
    )


def _with_last_seq(items: DataFrame) -> DataFrame:
    last_seq_by_key = (
        items.filter("erpId != ''").groupBy("erpId").agg(expr("max(seq) as last_seq"))
    )
    return lookup(items, last_seq_by_key, "erpId")


def find_integrity_problems(
    products: DataFrame, variants: DataFrame, item_master: DataFrame
) -> DataFrame:
    """Find missing or duplicate business keys and broken references between the three tables."""
    # Each table is joined several times, so materialize it to parse its attributes only once.
    products = materialize(products.selectExpr("hash_key as productId", "erpId", "seq"))
    variants = materialize(variants.select("hash_key", "productId", "erpId", "seq"))

    product_checks = {
        "product_without_key": "coalesce(erpId, '') = ''",
        "duplicate_product": "seq < last_seq",
        "empty_product": "not has_variant",
    }
    variant_checks = {
        "variant_without_key": "coalesce(erpId, '') = ''",
        "duplicate_variant": "seq < last_seq",
        "orphan_variant": "not has_product",
    }
    item_checks = {
        "unlinked_item": "coalesce(variant_id_sp, '') = '' and in_app",
        "dangling_link": "variant_id_sp != '' and linked is null",
        "stale_link": """variant_id_sp != '' and linked is not null
                         and not (linked.erpId <=> item_code and linked.productId <=> product_id_sp)""",
    }
    variants_by_id = variants.selectExpr(
        "hash_key as variant_id_sp", "struct(erpId, productId) as linked"
    )
    flagged_items = flag_matching_keys(
        item_master, variants.selectExpr("erpId as item_code"), "item_code", "in_app"
    )
    flagged_products = flag_matching_keys(
        _with_last_seq(products), variants, "productId", "has_variant"
    )
    flagged_variants = flag_matching_keys(
        _with_last_seq(variants), products, "productId", "has_product"
    )
    return stacked(
        _run_integrity_checks(flagged_products, "productId", product_checks),
        _run_integrity_checks(flagged_variants, "hash_key", variant_checks),
        _run_integrity_checks(
            flagged_items.join(variants_by_id, "variant_id_sp", "left"),
            "item_code",
            item_checks,
        ),
    )
